"""Test seed-and-extend substring deduplication against a brute-force n-gram comparison."""

import random

import pytest

from claimsift.llm import queries, repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, records


def reference_substring_dedup(rows, length):
    def get_ngrams(doc_id, text):
        tokens = words(text) if doc_id is not None else []
        return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        ngram_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in ngram_starts for offset in range(length)}
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed
        ]
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        spans = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
        yield {"doc_id": doc_id, "repeats": spans, "text": remaining_words}


def assert_dedup_matches_reference(spark, rows, length=50, anchor_words=10):
    input_df = with_clashing_columns(documents(spark, rows), "seed", "cut", "repeats")
    actual = records(repeats.find_and_remove_repeats(input_df, length, anchor_words))
    assert_same_rows(
        [{**row, "text": words(row["text"])} for row in actual],
        reference_substring_dedup(rows, length),
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, sample_dir, "documents")
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("alphabet", "length", "anchor_words"), [("ab", 12, 3), ("abc", 7, 7)]
)
def test_handles_small_vocabulary_with_shared_anchors(
    spark, alphabet, length, anchor_words
):
    rng = random.Random(length)
    texts = (" ".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(120))
    assert_dedup_matches_reference(
        spark, [(rng.randrange(100), text) for text in texts], length, anchor_words
    )


def test_deduplicates_passages_fully_shared_only_by_later_documents(spark, as_if_large):
    rng = random.Random(0)
    passage = prose("shared", 140).split()

    def make_text_with_excerpt(n):
        start = rng.randrange(70)
        excerpt = passage[start : start + rng.choice([49, 50, 51, 70])]
        return " ".join([prose(n, n % 5), *excerpt, prose(-n, n % 7)])

    assert_dedup_matches_reference(
        spark, [(n, make_text_with_excerpt(n)) for n in range(300)]
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[100_000:].replace(" was ", "\n\t"),
    ]
    rows = [
        *enumerate(texts),
        (None, long_text[:900]),
        (None, prose(5, 60)),
        (90, prose(5, 60)),
    ]
    rows += [(91, prose(6, 60))] * 3 + [(91, "again " * 60 + "x " + "again " * 49)]
    rows += [(-4, "again " * 50)]
    assert_dedup_matches_reference(spark, rows)


def test_dedup_preserves_whitespace_and_other_columns(spark):
    passage = prose(1, 50)
    unchanged_rows = [(1, f" {passage}\n"), (4, None), (5, ""), (None, passage)]
    before = [*unchanged_rows, (2, f"A  title\n{passage} the\tend\n"), (3, passage)]
    after = [*unchanged_rows, (2, "A  title\nthe\tend\n")]
    input_df, expected_df = (
        with_clashing_columns(documents(spark, rows)) for rows in (before, after)
    )
    assert_same_rows(repeats.deduplicate_passages(input_df), expected_df)


def test_handles_empty_input(spark):
    assert repeats.deduplicate_passages(documents(spark, [])).isEmpty()
