"""Test fixed-size sampling and the stratified train/test split."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, least, lit

from claimsift.operators.sampling import draw_fixed_size_samples, stratified_split
from claimsift.queries import learning
from claimsift.schemas import LABEL
from tests.support import assert_same_rows, records, read_stored_records


@pytest.fixture
def population(spark):
    """Return 400,000 rows, of which the last 150,000 are identical."""
    capped_id = least("id", lit(250_000))
    label = (capped_id % 25 == 1).cast("int")
    return spark.range(400_000).select(capped_id.alias("n"), label.alias("label"))


def training_population(data_dir):
    columns = ("claim_id", "claim_amount", "processing_timestamp")
    return [
        {**{name: row[name] for name in columns}, "is_fraud": row[LABEL]}
        for row in read_stored_records(data_dir, "warehouse_claims")
        if row[LABEL] in (0, 1) and row["patient_age"] is not None
    ]


def test_samples_have_exact_sizes_and_include_duplicates_proportionally(population):
    samples_df = draw_fixed_size_samples(
        population, [0, 1, 5_000, 399_999, 500_000], seed=42
    )
    duplicate_fraction = avg((col("n") == 250_000).cast("int"))
    stats_df = samples_df.groupBy("sample_limit").agg(F.count("*"), duplicate_fraction)
    summary = {row[0]: row[1:] for row in stats_df.collect()}
    assert {limit: size for limit, (size, _) in summary.items()} == {
        1: 1,
        5_000: 5_000,
        399_999: 399_999,
        500_000: 400_000,
    }
    assert summary[5_000][1] == pytest.approx(150 / 400, abs=2 / math.sqrt(5_000))


def test_sample_depends_on_seed_but_not_row_order(population):
    def draw_sample(df, seed):
        return sorted(
            row["n"] for row in records(draw_fixed_size_samples(df, [300], seed))
        )

    reordered_df = population.orderBy(desc("n")).repartition(3)
    assert (
        draw_sample(population, 42)
        == draw_sample(reordered_df, 42)
        != draw_sample(population, 43)
    )


def test_split_is_unbiased_and_independent_of_row_order(population):
    distinct_df = population.distinct()
    first_df, second_df = (
        stratified_split(df, "label", 0.2, seed=42).filter("split_name = 'test'")
        for df in (distinct_df, distinct_df.repartition(5))
    )
    assert first_df.exceptAll(second_df).isEmpty()
    assert first_df.agg(F.count("*"), avg("n")).first() == (
        50_000,
        pytest.approx(125_000, rel=0.01),
    )


def test_split_query_holds_out_a_fifth_of_each_class(spark, data_dir):
    expected = training_population(data_dir)
    split_df = learning.stratified_split(spark, data_dir)
    assert_same_rows(split_df.drop("split_name"), expected)
    holdout_counts = Counter(
        row["is_fraud"] for row in records(split_df) if row["split_name"] == "test"
    )
    class_counts = Counter(row["is_fraud"] for row in expected)
    assert holdout_counts == {
        label: round(count / 5) for label, count in class_counts.items()
    }


def test_sample_query_draws_without_replacement(spark, data_dir):
    population_counts = Counter(
        tuple(row.values()) for row in training_population(data_dir)
    )
    sampled_rows = [
        tuple(row.values())
        for row in records(learning.sample_training_rows(spark, data_dir))
    ]
    for limit in learning.SAMPLE_SIZES:
        sample_counts = Counter(row[1:] for row in sampled_rows if row[0] == limit)
        assert sample_counts.total() == min(limit, population_counts.total())
        assert sample_counts <= population_counts
