"""Tests for per-key trailing sums against a brute-force reference implementation."""

import math
from datetime import timedelta
from random import Random

from pyspark.sql.functions import col

from claimsift.operators.trailing import with_trailing_sums
from claimsift.plans.track_records import with_history_features
from tests.support import NOW, assert_same_rows, claim, executed_plan, table


def test_trailing_sums_match_reference_for_skewed_and_regular_keys(spark, as_if_large):
    rng, lookback = Random(0), timedelta(days=3)
    rows = [
        (
            key,
            NOW + timedelta(days=rng.randrange(12), microseconds=rng.randrange(2)),
            rng.choices([0.25, 3.0, None, 1e300, math.inf], [20, 20, 4, 1, 1])[0],
        )
        for key in ["hot"] * 60 + [None] * 30 + list("abcdefgh") * 15
    ]

    def sum_in_window(key, start, end):
        return sum(
            amount or 0.0
            for row_key, ts, amount in rows
            if row_key == key and start <= ts < end
        )

    expected = [
        {"key": key, "at": ts, "ever": 0.0 + sum_in_window(key, NOW, ts)}
        | {"lately": 0.0 + sum_in_window(key, ts - lookback, ts)}
        for key, ts, _ in rows
    ]
    input_df = spark.createDataFrame(
        [*rows, ("a", None, 1.0)], "key string, at timestamp, x double"
    )
    sums_by_window = {None: {"ever": col("x")}, lookback: {"lately": col("x")}}
    assert_same_rows(
        with_trailing_sums(input_df, "key", "at", sums_by_window).drop("x"), expected
    )


def test_history_features_without_skew_use_one_shuffle_and_no_join(spark):
    claims = [
        claim(str(n), processing_timestamp=NOW - timedelta(days=n)) for n in range(40)
    ]
    plan = executed_plan(with_history_features(table(spark, claims)))
    assert "Join" not in plan and plan.count("Exchange") == 1
