"""Test quality filters against a pure-Python reference implementation and labelled data."""

import math
from collections import Counter

import pytest

from claimsift.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    executed_plan,
    only,
    records,
    read_stored_records,
)

CLEAN_DOCS = [
    (n, prose(n, 60 + 7 * n, lang), lang) for n, lang in enumerate(["en", "de"] * 20)
]


def reference_counts(doc_id, text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(tokens),
        "word_chars": sum(len(word.decode()) for word in tokens),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    }


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_language_references(documents(spark, CLEAN_DOCS))


def test_sample_documents_match_reference_counts_and_labels(spark, sample_dir):
    assessed_df = queries.quality_verdicts(spark, sample_dir)
    docs = read_stored_records(sample_dir, "documents")
    expected = [reference_counts(row["doc_id"], row["text"]) for row in docs]
    assert_same_rows(assessed_df.select(*expected[0]), expected)
    assert not any(
        node in executed_plan(assessed_df) for node in ("Python", "Arrow", "Join")
    )

    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in records(assessed_df.filter("NOT base_failed"))
    }
    labels = [
        row
        for row in read_stored_records(sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    positives, negatives = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert sum(positives) > 0.99 * len(positives) and sum(negatives) < 0.15 * len(
        negatives
    )


def test_handles_edge_case_rows(spark, references):
    texts = [*EDGE_CASE_TEXTS, prose(0, 150_000), prose(1, 40) * 3]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    assessed_df = quality.assess_quality(
        with_clashing_columns(documents(spark, rows), "kept"), references
    )
    expected = [reference_counts(*row) for row in rows]
    assert_same_rows(assessed_df.select(*expected[0]), expected)
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_rejects_low_quality_text_and_keeps_prose(spark, references):
    text = prose("fresh", 200)
    # Deliberately corrupted variants of a synthetic text.
    cases = {
        (text, "en"): True,
        (text, "EN-gb"): True,
        (text, "de"): True,
        (text + " " + prose("other", 200, "de"), "en"): True,
        (text.upper(), "en"): False,
        (text.replace(" ", "### "), "en"): False,
        (" ".join(word for word in text.split() if len(word) > 4), "en"): False,
        (" ".join(text.upper().split()[:12]), "en"): True,
        (text, "xx"): True,
        (text.upper(), "xx"): False,
    }
    df = documents(spark, [(n, *case) for n, case in enumerate(cases)])
    assert collect_column(
        quality.assess_quality(df, references).orderBy("doc_id"), "kept"
    ) == [*cases.values()]


@pytest.mark.parametrize("strays", [5, 30])
def test_rejects_spam_despite_similar_spam_under_another_language_tag(spark, strays):
    # Build synthetic keyword lists by removing stop words from prose.
    keyword_lists = [
        " ".join(w for w in prose(n, 200).split() if len(w) > 4)
        for n in range(strays + 1)
    ]
    spam_rows = [(100 + n, text, "und") for n, text in enumerate(keyword_lists[1:])]
    references = quality.fit_language_references(
        documents(spark, CLEAN_DOCS + spam_rows)
    )
    df = documents(spark, [(1, keyword_lists[0], "en"), (2, keyword_lists[0], "xx")])
    assert collect_column(quality.assess_quality(df, references), "kept") == [
        False,
        False,
    ]


def test_computes_jensen_shannon_distance(spark):
    reference = quality.LanguageReference(
        "en", [0.5, 0, 0.5, 0, 0, 0], ["a"], [1.0, 0.0]
    )
    result = only(
        quality.assess_quality(documents(spark, [(1, "a b ", "en")]), [reference])
    )
    assert result["char_distance"] == pytest.approx(math.sqrt(0.5))
    assert result["word_distance"] == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )


def test_duplicates_do_not_bias_language_references(spark):
    spam_row = (99, "BUY now " * 40, "en")
    baseline, with_duplicates = (
        quality.fit_language_references(documents(spark, CLEAN_DOCS + [spam_row] * n))
        for n in (1, 500)
    )
    assert baseline == with_duplicates and baseline[1].words[0] == "the"


def test_near_duplicates_do_not_bias_language_references(spark):
    # Synthetic spam documents that differ only in the last word.
    spam_rows = [(100 + n, "BUY now " * 40 + str(n), "en") for n in range(500)]
    references = quality.fit_language_references(
        documents(spark, CLEAN_DOCS + spam_rows)
    )
    assert references[1].words[0] == "the"
    clean_df = documents(spark, CLEAN_DOCS)
    assert_same_rows(quality.filter_by_quality(clean_df, references), clean_df)


def test_filter_leaves_valid_rows_unchanged(spark, references):
    valid_rows = [
        (None, CLEAN_DOCS[0][1], None),
        CLEAN_DOCS[1],
        CLEAN_DOCS[1],
        (7, prose(0, 100_000), "en"),
    ]
    input_df, expected_df = (
        with_clashing_columns(documents(spark, rows), "kept", "language")
        for rows in ([*valid_rows, *enumerate(EDGE_CASE_TEXTS)], valid_rows)
    )
    assert_same_rows(quality.filter_by_quality(input_df, references), expected_df)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        quality.fit_language_references(empty_df) == []
        and quality.assess_quality(empty_df, []).isEmpty()
    )
