"""Test that results are deterministic when retried tasks produce rows in a different order."""

import pytest

from claimsift.llm import corpus, quality, repeats, sharding, simhash
from tests.support import assert_same_rows, inject_task_failures

OPERATORS = {
    "quality": lambda df, _: quality.filter_by_quality(
        df, quality.fit_language_references(df)
    ),
    "simhash": lambda df, _: simhash.drop_near_duplicates(df),
    "repeats": lambda df, _: repeats.deduplicate_passages(df),
    "mixing": lambda df, labels_df: corpus.fit_language_mixture(df, labels_df).apply(
        df
    ),
    "sharding": lambda df, _: sharding.assign_shards(df, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_deterministic_under_task_retries(spark, sample_dir, name):
    df = corpus.read_table(spark, sample_dir, "documents")
    labels_df = corpus.read_table(spark, sample_dir, "labels")
    assert_same_rows(
        OPERATORS[name](inject_task_failures(df), labels_df),
        OPERATORS[name](df, labels_df),
    )
