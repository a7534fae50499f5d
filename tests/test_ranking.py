"""Test rankings, running totals and quantiles against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from claimsift import schemas
from claimsift.operators import ranking
from claimsift.operators.cumulative import compute_exact_medians, with_running_totals
from claimsift.operators.slices import ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows, executed_plan, records, table

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = schemas.columns(group=schemas.TEXT, score=schemas.INTEGER, name=schemas.TEXT)


@pytest.fixture
def rows():
    """Return rows with two hot keys (one null) and many small groups; a third are identical."""
    rng = random.Random(1)
    random_rows = [
        {
            "group": rng.choice(["hot", None, f"g{rng.randrange(40)}"]),
            "score": rng.choice([None, *range(-20, 20)]),
            "name": rng.choice("abcdé"),
        }
        for _ in range(800)
    ]
    all_rows = random_rows + [{"group": "hot", "score": 3, "name": "a"}] * 400
    return rng.sample(all_rows, len(all_rows))


def reference_ranks(rows, per_group):
    counts = Counter()
    for row in sorted(
        rows, key=lambda r: (r["score"] is None, -(r["score"] or 0), r["name"])
    ):
        key = row["group"] if per_group else None
        counts[key] += 1
        yield {**row, "row_rank": counts[key]}


def sort_order():
    return ranking.descending("score", "name")


def test_rank_all(spark, rows):
    assert_same_rows(
        ranking.rank_all(table(spark, rows, SCHEMA), sort_order()),
        reference_ranks(rows, False),
    )


def test_sort_with_rank_avoids_second_sort(spark, rows):
    result_df = ranking.sort_with_rank(
        table(spark, rows, SCHEMA).drop("group"), sort_order()
    )
    expected = [
        (row["score"], row["name"], row["row_rank"])
        for row in reference_ranks(rows, False)
    ]
    assert [tuple(row.values()) for row in records(result_df)] == expected
    assert "Exchange rangepartitioning" not in executed_plan(result_df)


@pytest.mark.parametrize("hot_group_rows", [0, 100, 10_000])
def test_rank_per_group_is_independent_of_skew_threshold(
    spark, configure, rows, hot_group_rows
):
    configure({ROWS_PER_TASK_SETTING: hot_group_rows})
    result_df = ranking.rank_per_group(
        table(spark, rows, SCHEMA), ["group"], sort_order()
    )
    assert_same_rows(result_df, reference_ranks(rows, True))


@pytest.mark.parametrize("limit", [1, 5, 2_000])
def test_top_per_group(spark, rows, limit):
    result_df = ranking.top_per_group(
        table(spark, rows, SCHEMA), ["group"], sort_order(), limit
    )
    assert_same_rows(
        result_df,
        [row for row in reference_ranks(rows, True) if row["row_rank"] <= limit],
    )


def test_skewed_group_is_ranked_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=16).selectExpr(
        "'hot' AS group", "1 AS n"
    )
    by_partition = ranking.rank_per_group(duplicates_df, ["group"], ["n"]).groupBy(
        spark_partition_id()
    )
    partition_stats = by_partition.agg(count("row_rank"), F.max("row_rank")).collect()
    assert max(max_rank for _, _, max_rank in partition_stats) == 8_000
    assert max(row_count for _, row_count, _ in partition_stats) <= 4_000


@pytest.mark.parametrize("slice_rows", [20, 10_000])
def test_running_totals(spark, configure, slice_rows):
    configure({ROWS_PER_TASK_SETTING: slice_rows})
    df = spark.range(1_000).select((col("id") % 3).alias("group"), "id")
    expected = [
        {
            "group": n % 3,
            "id": n,
            "id_so_far": sum(range(n % 3, n + 1, 3)),
            "id_total": sum(range(n % 3, 1_000, 3)),
        }
        for n in range(1_000)
    ]
    assert_same_rows(with_running_totals(df, ["group"], "id", ["id"]), expected)


def test_exact_medians(spark, rows):
    rows = [*rows, {"group": "only nulls", "score": None}]
    scores_by_group = defaultdict(list)
    for row in rows:
        if row["score"] is not None:
            scores_by_group[row["group"]].append(row["score"])
    expected = [
        {"group": key, "median": float(statistics.median(v))}
        for key, v in scores_by_group.items()
    ]
    assert_same_rows(
        compute_exact_medians(table(spark, rows, SCHEMA), ["group"], "score"), expected
    )
