"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import pytest

import corpus_pipeline
from claimsift.llm.corpus import load_default_tokenizer
from claimsift.llm.plumbing import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dataframe,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_column, records

CLEAN_DOCS = [
    (n, prose(n, 150, lang), lang)
    for n, lang in enumerate(["en", "en", "de", "es"] * 15)
]


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = make_dataframe(
        spark, "doc_id long, quality int", [(n, 1) for n in range(40)] + [(None, 0)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_filter_deduplicate_mix_and_tokenize(spark, folder):
    long_text = prose("long", 4000)
    unique_text = prose("own", 90)
    injected_rows = [
        (100, long_text, "en"),
        (101, long_text + " one more", "en"),
        (102, CLEAN_DOCS[0][1], "en"),
        (103, CLEAN_DOCS[1][1].upper(), "en"),
        (104, unique_text + " " + " ".join(CLEAN_DOCS[4][1].split()[:60]), "en"),
    ]
    docs_df = documents(spark, CLEAN_DOCS + injected_rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, folder))
        )
    filtered_df, doc_dedup_df, passage_dedup_df, mixed_df, encoded_df = results

    clean_texts = {doc_id: text for doc_id, text, _ in CLEAN_DOCS}
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert sorted(collect_column(filtered_df, "doc_id")) == [
        *clean_texts,
        100,
        101,
        102,
        104,
    ]
    assert sorted(collect_column(doc_dedup_df, "doc_id")) == [*clean_texts, 100, 104]
    assert dict(passage_dedup_df.select("doc_id", "text").collect()) == {
        **clean_texts,
        100: long_text,
        104: unique_text + " ",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in records(passage_dedup_df))
    # German is upsampled: it has 17% of the tokens but a 22% target among these three languages.
    assert (
        mixed_df.subtract(passage_dedup_df).isEmpty()
        and collect_column(mixed_df, "lang").count("de") > 15
    )
    decoded_df = load_default_tokenizer(spark).decode(encoded_df)
    assert_same_rows(
        decoded_df.select("doc_id", "text"), mixed_df.select("doc_id", "text")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_case_rows(spark, folder, name, stage):
    edge_cases = [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [(None, None), (None, prose(-1, 80))]
    docs_df = with_clashing_columns(
        documents(spark, CLEAN_DOCS + edge_cases * 2), "quality", "domain"
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes and 0 in collect_column(
        result_df, "doc_id"
    )


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids"] and tokens_df.isEmpty()
    )
