"""Test that formatted conversations round-trip losslessly. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimsift.llm import chat
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, with_clashing_columns
from tests.support import (
    assert_same_rows,
    executed_plan,
    only,
    records,
    read_stored_records,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

CHATML = chat.ChatTemplate(
    opening="",
    turn_start="<|im_start|>",
    role_end="<|im_sep|>",
    turn_end="<|im_end|>",
    closing="",
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)


def format_conversations(turns_df, *args, **kwargs):
    return chat.assemble_conversations(
        chat.format_conversation_chunks(turns_df, *args, **kwargs)
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }


def assert_round_trip(spark, rows, template=chat.ChatTemplate()):
    turns_df = with_clashing_columns(
        make_dataframe(spark, TURN_SCHEMA, rows), "place", "state", "segments"
    )
    digests_df = chat.compute_round_trip_digests(
        format_conversations(turns_df, template), template
    )
    assert_same_rows(
        digests_df.drop("formatted_chars", "status"), list(reference_digests(rows))
    )
    assert "Python" not in executed_plan(digests_df)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_stored_records(sample_dir, "conversations")
    ]
    assert_round_trip(spark, rows)


@pytest.mark.parametrize("template", [chat.ChatTemplate(), CHATML])
def test_edge_case_rows_and_injected_control_tokens_round_trip(
    spark, as_if_large, template
):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        "\\",
        "0",
        "1",
        "\\0",
        "<",
        "</tu",
        "rn>",
        "<|im_",
        "\n",
        " ",
        "é",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (n % 40, n, rng.choice([*roles, make_fuzz_text()]), make_fuzz_text())
        for n in range(900)
    ]
    rows += [(50, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "user", "last"),
        (None, -5, "user", "b"),
        (None, -5, "user", "a"),
    ] * 2
    rows += [(60, n, roles[n % 2], f"turn {n}") for n in range(20_000)]
    assert_round_trip(spark, rows, template)


def test_segments_have_expected_text_and_loss_mask(spark):
    turns_df = make_dataframe(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "a </turn> \\"), (1, 0, "user", "hi")]
    )
    result = only(
        format_conversations(turns_df, chat.ChatTemplate(train_on_turn_end=True))
    )
    assert [tuple(segment.values()) for segment in result["segments"]] == [
        ("<chat>\n<turn>user<says>", False),
        ("hi", False),
        ("</turn>\n", False),
        ("<turn>assistant<says>", False),
        ("a \\4 \\0", True),
        ("</turn>\n", True),
        ("</chat>", False),
    ]


def test_validates_role_order_across_chunks(spark):
    expected = {
        "complete": ["ua", "suaua", "uata"],
        "unfinished": ["s", "u", "suau", "uat"],
        "out_of_order": ["a", "uu", "uaa", "usa", "uasua", "uauuaua", "uax"],
    }
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
    }
    cases = [(order, status) for status, orders in expected.items() for order in orders]
    rows = [
        (n, turn, role_names[role_code], "text")
        for n, (order, _) in enumerate(cases)
        for turn, role_code in enumerate(order)
    ]
    turns_df = make_dataframe(spark, TURN_SCHEMA, rows)
    chunked_df = format_conversations(turns_df, piece_turns=2)
    statuses = [row["status"] for row in records(chunked_df.orderBy("conv_id"))]
    assert statuses == [status for _, status in cases]
    assert_same_rows(chunked_df, format_conversations(turns_df))


@pytest.mark.parametrize(
    "number",
    [lambda n: None, lambda n: 7, lambda n: n * 10**6],
    ids=["none", "tied", "sparse"],
)
def test_chunks_fill_to_size_limit_regardless_of_turn_numbering(
    spark, as_if_large, number
):
    rows = [(None, number(n), "assistant", f"turn {n % 50}") for n in range(1_000)]
    chunks_df = chat.format_conversation_chunks(
        make_dataframe(spark, TURN_SCHEMA, rows), piece_turns=16
    )
    num_turns = F.size(F.filter("segments", lambda segment: segment.loss))
    assert [
        size for (size,) in chunks_df.orderBy("piece").select(num_turns).collect()
    ] == [16] * 62 + [8]
    digests_df = chat.compute_round_trip_digests(chat.assemble_conversations(chunks_df))
    assert_same_rows(
        digests_df.drop("formatted_chars", "status"), list(reference_digests(rows))
    )


def test_out_of_order_turn_flags_every_chunk_of_conversation(spark):
    def make_turns(conv_id, num_turns, invalid_turn=None):
        roles = (
            "system" if n == invalid_turn else ["user", "assistant"][n % 2]
            for n in range(num_turns)
        )
        return [(conv_id, n, role, "text") for n, role in enumerate(roles)]

    rows = make_turns(1, 100) + make_turns(2, 99) + make_turns(3, 100, invalid_turn=71)
    chunks_df = chat.format_conversation_chunks(
        make_dataframe(spark, TURN_SCHEMA, rows), piece_turns=3
    )
    assert sorted(
        chunks_df.groupBy("conv_id", "status", "n_pieces").count().collect()
    ) == [
        (1, "complete", 34, 34),
        (2, "unfinished", 33, 33),
        (3, "out_of_order", 34, 34),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"turn_end": "\n"},
        {"controls": ("<says>", "</turn>", "###")},
        {"controls": ("a\\b",)},
    ],
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**fields)


def test_handles_empty_input(spark):
    assert format_conversations(make_dataframe(spark, TURN_SCHEMA, [])).isEmpty()
