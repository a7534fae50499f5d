"""Test that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from claimsift.functions.features import NUMERIC_FEATURES
from claimsift.plans import quality
from claimsift.queries import learning, monitoring
from claimsift.schemas import LABEL
from claimsift.sources.catalog import read_table
from tests.support import assert_same_rows, records, read_stored_records

pytestmark = pytest.mark.parametrize(
    "data_dir", ["large", "awkward", "empty"], indirect=True
)


def assert_quantiles(row, values, quantiles):
    values = sorted(values)
    rank_tolerance = 0.001 * len(values) + 1
    for name, quantile in quantiles.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_latency_percentiles(spark, data_dir):
    latencies_by_day = defaultdict(list)
    for row in read_stored_records(data_dir, "warehouse_claims"):
        if (processed_at := row["processing_timestamp"]) and row["ingest_ts"]:
            latencies_by_day[processed_at.date()].append(
                (processed_at - row["ingest_ts"]).total_seconds()
            )
    report = records(monitoring.processing_latency_percentiles(spark, data_dir))
    assert sorted(row["report_date"] for row in report) == sorted(latencies_by_day)
    for row in report:
        latencies = latencies_by_day[row["report_date"]]
        exact = len(latencies), sum(value >= 30 for value in latencies), max(latencies)
        assert (row["claim_count"], row["slow_count"], row["max_seconds"]) == exact
        assert_quantiles(
            row, latencies, {f"p{n}_seconds": n / 100 for n in (50, 95, 99)}
        )


def test_feature_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_records(data_dir, "warehouse_claims"):
        for name in NUMERIC_FEATURES:
            if row[LABEL] in (0, 1) and None not in (row["patient_age"], row[name]):
                groups[row[LABEL], name].append(row[name])
    report = records(learning.feature_quantiles_approx(spark, data_dir))
    assert sorted((row["is_fraud"], row["feature"]) for row in report) == sorted(groups)
    for row in report:
        values = groups[row["is_fraud"], row["feature"]]
        assert row["value_count"] == len(values)
        assert_quantiles(
            row, values, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
        )


def test_drift_estimates(spark, data_dir):
    exact = records(monitoring.feature_drift(spark, data_dir).orderBy("feature"))
    assert records(
        monitoring.feature_drift_approx(spark, data_dir).orderBy("feature")
    ) == [
        {
            **{
                name: row[name]
                for name in ("feature", "baseline_count", "recent_count")
            },
            "ks_estimate": pytest.approx(row["ks_statistic"], abs=0.005),
        }
        for row in exact
    ]


def test_distinct_counts(spark, data_dir):
    rows_by_week = defaultdict(list, {None: []})
    for row in read_stored_records(data_dir, "warehouse_claims"):
        if processed_at := row["processing_timestamp"]:
            rows_by_week[
                processed_at.date() - timedelta(days=processed_at.weekday())
            ].append(row)
            rows_by_week[None].append(row)
    report = records(monitoring.dashboard_distinct_counts(spark, data_dir))
    assert len(report) == len(rows_by_week)
    for report_row in report:
        rows = rows_by_week[report_row["week_start"]]
        assert report_row["row_count"] == len(rows)
        for entity in ("claim", "patient", "provider"):
            exact = len({row[f"{entity}_id"] for row in rows})
            assert report_row[f"distinct_{entity}s"] == pytest.approx(
                exact, rel=0.05, abs=2
            )


def test_distinct_counts_ignore_duplicate_rows(spark, data_dir):
    claims = read_table(spark, data_dir, "warehouse_claims")
    original, duplicated = map(
        quality.distinct_counts, (claims, claims.union(claims).repartition(7))
    )
    assert_same_rows(original.drop("row_count"), duplicated.drop("row_count"))
