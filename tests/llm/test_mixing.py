"""Test domain posteriors against held-out labels and sampling rates against a least-squares fit."""

from collections import Counter

import numpy as np
import pytest

from claimsift.llm import corpus, queries
from claimsift.llm.domains import DomainClassifier, fit_classifier
from claimsift.llm.mixing import fit_mixture
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dataframe,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, records, read_stored_records

LANGUAGES = ["en"] * 6 + ["de"] * 3 + ["es"]
ROWS = [(n, prose(n, 50 + n % 70, lang), lang) for n, lang in enumerate(LANGUAGES * 60)]
EQUAL_WEIGHTS = {"en": 1, "de": 1, "es": 1}


def labels(spark, rows):
    return make_dataframe(spark, "doc_id long, domain string", rows)


def totals(plan):
    tokens_by_domain = Counter()
    for row in plan:
        tokens = row["rate"] * row["n_rows"] * row["n_tokens"]
        tokens_by_domain.update(
            {domain: tokens * prob for domain, prob in row["posterior"]}
        )
    return tokens_by_domain


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [(doc_id, lang) for doc_id, _, lang in ROWS[:200]] + [
        (None, "en"),
        (1, None),
    ]
    return fit_classifier(
        documents(spark, ROWS), labels(spark, examples), max_examples=150
    )


def test_sample_plan_meets_targets_and_classifies_unlabelled_documents(
    spark, sample_dir
):
    plan = records(queries.mixing_rates(spark, sample_dir))
    docs_by_id = {
        row["doc_id"]: row for row in read_stored_records(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["n_tokens"] for row in plan} == {
        doc_id: len(words(row["text"])) for doc_id, row in docs_by_id.items()
    }
    total_tokens = sum(row["n_tokens"] for row in plan)
    shares = {domain: tokens / total_tokens for domain, tokens in totals(plan).items()}
    assert shares == pytest.approx(
        {**corpus.TARGET_WEIGHTS, corpus.JUNK_DOMAIN: 0}, abs=0.002
    )

    labelled_ids = {row["doc_id"] for row in read_stored_records(sample_dir, "labels")}
    predictions = [
        (
            max(row["posterior"], key=lambda entry: entry[1])[0],
            docs_by_id[row["doc_id"]]["lang"],
        )
        for row in plan
        if row["doc_id"] not in labelled_ids
    ]
    assert (
        np.mean(
            [pred == lang for pred, lang in predictions if pred != corpus.JUNK_DOMAIN]
        )
        > 0.95
    )


def test_bilingual_text_splits_posterior_between_languages(spark, classifier):
    text = f"{prose('first', 320, 'de')} {prose('second', 640, 'en')}"
    (result,) = records(classifier.posteriors(documents(spark, [(1, text)])))
    assert result["posterior"] == pytest.approx([1 / 3, 2 / 3, 0], abs=0.01)


def test_resampled_corpus_matches_target_weights(spark, classifier):
    df = documents(spark, ROWS)
    mixed_df = fit_mixture(df, classifier, EQUAL_WEIGHTS, total_tokens=30_000).apply(df)
    tokens_by_lang = Counter()
    for row in records(mixed_df):
        tokens_by_lang[row["lang"]] += len(words(row["text"]))
    assert tokens_by_lang == pytest.approx(
        dict.fromkeys(EQUAL_WEIGHTS, 10_000), rel=0.2
    )


@pytest.mark.parametrize("weights", [{"en": 4, "de": 3, "es": 2}, {"es": 1}])
def test_rates_are_optimal_with_soft_posteriors_even_if_infeasible(
    spark, classifier, weights
):
    soft_classifier = DomainClassifier(
        classifier.domains, classifier.log_probabilities, passage_words=1
    )
    mixture = fit_mixture(
        documents(spark, ROWS), soft_classifier, weights, max_rate=3.0
    )
    plan = records(mixture.plan)
    assert totals(plan) == pytest.approx(mixture.expected)
    assert all(0 <= row["rate"] <= 3 for row in plan)

    posteriors = np.array([[prob for _, prob in row["posterior"]] for row in plan])
    tokens = posteriors * np.array([row["n_tokens"] for row in plan])[:, None]
    targets = np.array([*mixture.wanted.values()])
    available = tokens.sum(0)
    rates = np.ones(len(plan))
    for _ in range(20_000):
        rates = np.clip(
            rates + posteriors @ ((targets - rates @ tokens) / available), 0, 3
        )
    assert [*mixture.expected.values()] == pytest.approx(
        rates @ tokens, abs=0.003 * available.sum()
    )


def test_underrepresented_domain_meets_target(spark, classifier, caplog):
    df = documents(spark, [row for row in ROWS if row[2] != "es" or row[0] < 100])
    mixture = fit_mixture(df, classifier, EQUAL_WEIGHTS)
    assert totals(records(mixture.plan)) == pytest.approx(mixture.wanted, rel=0.005)
    assert "Domain" not in caplog.text


def test_logs_missed_target(spark, classifier, caplog):
    fit_mixture(documents(spark, ROWS), classifier, EQUAL_WEIGHTS, max_rate=1.0)
    assert "Domain es gets" in caplog.text


def test_handles_edge_case_rows(spark, classifier, as_if_large):
    edge_cases = [
        (1000 + n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)])
    ]
    rows = (
        ROWS[:50]
        + edge_cases
        + [(None, ROWS[9][1])] * 3
        + [ROWS[7], (7, "another text")]
    )
    df = with_clashing_columns(documents(spark, rows), "copies", "rate", "col")
    mixture = fit_mixture(df, classifier, {**EQUAL_WEIGHTS, "unknown": 5})
    plan = {(row["doc_id"], row["n_tokens"]): row for row in records(mixture.plan)}
    assert sum(row["n_rows"] for row in plan.values()) == len(rows)
    assert [plan[1000 + n, 0]["copies"] for n in range(3)] == [1, 1, 1]
    expected = [
        row
        for row in records(df)
        for _ in range(plan[row["doc_id"], len(words(row["text"]))]["copies"])
    ]
    assert_same_rows(mixture.apply(df), expected)


@pytest.mark.parametrize("given", [[], ROWS[:5] + [(9, None)]])
def test_mixing_is_noop_without_labels(spark, given):
    df = documents(spark, given)
    untrained = fit_classifier(df, labels(spark, []))
    assert_same_rows(fit_mixture(df, untrained, EQUAL_WEIGHTS).apply(df), df)


def test_handles_empty_input(spark, classifier):
    assert fit_mixture(documents(spark, []), classifier, EQUAL_WEIGHTS).plan.isEmpty()
