"""Test that sharding assigns each row once, with contiguous slots and balanced byte sizes."""

import zlib
from collections import defaultdict

import pytest

from claimsift.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import assert_same_rows, executed_plan, records, read_stored_records

ROWS = [(n, prose(n, 5 + n % 40)) for n in range(3000)]


def size(row):
    return len((row["text"] or "").encode()) + 8


def assert_balanced(rows, num_shards):
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    mean_size = sum(map(size, rows)) / num_shards
    for shard_rows in rows_by_shard:
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(map(size, shard_rows)) - mean_size) <= mean_size / 32 + max(
            map(size, rows)
        )


def test_manifest_matches_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_records(sample_dir, "documents")
    }
    manifest = records(queries.shard_manifest(spark, sample_dir))
    rows = [{**row, "text": texts[row["doc_id"]]} for row in manifest]
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (
            size(row),
            zlib.crc32(row["text"].encode()),
        )
    assert_balanced(rows, queries.NUM_SHARDS)


@pytest.mark.parametrize(
    "hot",
    [
        [(5000 + n, prose("hot", 30)) for n in range(1500)],
        [(None, prose("hot", 30), f"variant {n % 2}") for n in range(1500)],
        [(7, prose(-n, 30)) for n in range(1500)],
    ],
    ids=["copies", "repeated rows", "one id"],
)
def test_splits_hot_key_across_shards(spark, hot):
    df = documents(spark, ROWS + hot)
    sharded_df = sharding.assign_shards(df, 8, file_bytes=30_000)
    assert_same_rows(sharded_df.drop("shard", "slot"), df)
    assert_balanced(records(sharded_df), 8)


def test_balances_heavily_duplicated_rows(spark):
    df = spark.range(100_000).selectExpr(
        "id % 200 AS doc_id", "string(id % 200) AS text"
    )
    assert_balanced(records(sharding.assign_shards(df, 2)), 2)


def test_colocates_small_groups_regardless_of_input_partitioning(spark):
    df = documents(spark, ROWS + [(-n, text) for n, text in ROWS])
    sharded_df = sharding.assign_shards(df, 5)
    assert_same_rows(sharded_df, sharding.assign_shards(df.repartition(7, "text"), 5))
    shards_by_text = defaultdict(set)
    for row in records(sharded_df):
        shards_by_text[row["text"]].add(row["shard"])
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert "Python" not in executed_plan(sharded_df)


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None), (3, "one")]
    df = with_clashing_columns(
        documents(spark, rows), "group", "range", "file", "shard"
    )
    written_df = sharding.write_shards(df, f"{tmp_path}/shards", 24)
    assert_same_rows(written_df.drop("shard", "slot"), df.drop("shard"))
    assert_balanced(records(written_df), 24)


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    sharding.write_shards(
        documents(spark, ROWS), f"{tmp_path}/shards", 2, file_bytes=50_000
    )
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) >= 4


def test_handles_empty_input(spark, tmp_path):
    assert sharding.write_shards(
        documents(spark, []), f"{tmp_path}/shards", 3
    ).isEmpty()
