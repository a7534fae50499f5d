"""Test BPE encoding and decoding against ``tokenizers`` and a naive reference implementation."""

import os
import random
import struct
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
import tokenizers

from claimsift.llm import bpe, corpus, queries
from claimsift.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dataframe,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_stored_records


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{corpus.TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return corpus.load_default_tokenizer(spark)


def test_sample_document_digests_match_library(spark, sample_dir, library):
    def compute_digests(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }

    expected = map(compute_digests, read_stored_records(sample_dir, "documents"))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_edge_case_texts_match_library_and_round_trip(
    spark, monkeypatch, library, tokenizer
):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(bpe, "_BYTES_AT_ONCE", 20_000)
    rng = random.Random(0)
    fragments = [*" \n\t\r\x1c\x85\u00a0'!-=1²aS", "'s", "'ll", "  ", "é", "😀"]
    fragments += ["<|endoftext|>", "<|end"]
    unicode_chars = [
        chr(code) for code in range(0, 0x40000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 100_000),
        "-" * 9000,
        " " * 9000,
        prose(1, 5000).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        "'s 1".join(unicode_chars[i : i + 200])
        for i in range(0, len(unicode_chars), 200)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded_df = tokenizer.encode(
        with_clashing_columns(documents(spark, rows), "token_ids")
    )
    expected = [
        {"doc_id": doc_id, "ids": library.encode(text or "").ids, "text": text or ""}
        for doc_id, text in rows
    ]
    decoded_df = tokenizer.decode(
        encoded_df.selectExpr("doc_id", "token_ids", "token_ids AS ids")
    )
    assert_same_rows(decoded_df, expected)


def test_decoding_arbitrary_ids_matches_library(spark, library, tokenizer):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(300)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, -5, 64])]
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a"]
    decoded_df = tokenizer.decode(
        make_dataframe(spark, "n long, token_ids array<int>, text string", rows)
    )
    assert_same_rows(
        decoded_df, [{"n": n, "text": text} for (n, _), text in zip(rows, expected)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_and_pair_compatibility_match_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 7:
            tokens.append(b"".join(pair))
            merges.append(pair)
    ids = {
        token: i
        for i, token in enumerate([*(bytes([b]) for b in range(256)), *tokens[2:]])
    }

    def encode_naive(word):
        parts = [bytes([byte]) for byte in word]
        while best_merge := next(
            (merge for merge in merges if merge in pairwise(parts)), None
        ):
            i = list(pairwise(parts)).index(best_merge)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ids[part] for part in parts]

    vocabulary = Vocabulary(ids, merges)
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    assert vocabulary.encode(words).to_pylist() == list(map(encode_naive, words))
    pairs = list(
        product(
            [token for token in tokens if encode_naive(token) == [ids[token]]], repeat=2
        )
    )
    is_compatible = vocabulary.compatible(
        *np.array([(ids[a], ids[b]) for a, b in pairs]).T
    )
    assert is_compatible.tolist() == [
        encode_naive(a + b) == [ids[a], ids[b]] for a, b in pairs
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_empty_input_and_null_text(spark, tokenizer):
    for rows in ([], [(1, None)]):
        decoded_df = tokenizer.decode(tokenizer.encode(documents(spark, rows)))
        assert decoded_df.select("n_tokens", "text").collect() == [(0, "")] * len(rows)
