"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from claimsift.queries import monitoring, operations, patterns
from claimsift.queries.learning import claim_history_features
from claimsift.schemas import LABEL
from claimsift.sources.catalog import TABLE_SCHEMAS, table_path
from tests.support import NOW, claim, write_parquet

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted row tuples."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_parquet(table_path(tmp_path, name), rows, TABLE_SCHEMAS[name])
        result_df = query(spark, str(tmp_path))
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


@pytest.fixture
def peers(report):
    def run_peer_anomalies(amounts_by_provider):
        provider_ids = [f"V{i:02}" for i in range(len(amounts_by_provider))]
        claims = [
            claim(provider_id=provider_id, claim_amount=amount)
            for provider_id, amounts in zip(provider_ids, amounts_by_provider)
            for amount in amounts
        ]
        providers = [
            {"provider_id": provider_id, "provider_type": "Lab"}
            for provider_id in provider_ids
        ]
        return report(
            patterns.provider_peer_anomalies,
            warehouse_claims=claims,
            providers=providers,
        )

    return run_peer_anomalies


def test_constant_amounts_produce_no_outliers(peers):
    rows = peers([[49.99] * 500] + [[49.99] * 10] * 30)
    assert len(rows) == 31 and {row[3:] for row in rows} == {
        (49.99, 49.99, 0, None, False)
    }


def test_varying_amounts_with_equal_means_produce_no_outliers(peers):
    rows = peers([[49.99, 20.01] * 250] + [[49.99, 20.01] * 5] * 30)
    assert {row[5:] for row in rows} == {(0, None, False)}


def test_high_cost_provider_is_flagged_with_z_score_of_four(peers):
    rows = peers([[270.0] * 10] + [[100.0] * 10] * 16 + [[9999.0] * 9])
    assert len(rows) == 17
    assert rows[0][2:] == pytest.approx((10, 270, 110, 40, 4, True))
    assert rows[1][2:] == pytest.approx((10, 100, 110, 40, -0.25, False))


def test_volume_spikes(report):
    # Claim counts per provider, keyed by the number of weeks before the week of 30 June.
    weekly_counts = {
        "up": {0: 10, 4: 9, 5: 50},
        "level": {0: 10, 1: 4, 4: 6},
        "few": {0: 9},
        "too early": {2: 30},
    }
    claims = [
        claim(
            f"{weeks_ago}/{n}",
            provider_id=provider_id,
            processing_timestamp=NOW - timedelta(weeks=weeks_ago),
        )
        for provider_id, counts in weekly_counts.items()
        for weeks_ago, count in counts.items()
        for n in range(count)
    ]
    actual = report(patterns.provider_volume_spikes, warehouse_claims=claims * 2)
    assert actual == [("up", date(2025, 6, 30), 10, 9)]


def test_overutilization(report):
    day_offsets_by_patient = {
        "busy": [0] * 5 + [29] * 5 + [100] * 10,
        "spread": [0] * 5 + [30] * 5,
    }
    claims = [
        claim(
            f"{patient_id}{n}",
            patient_id=patient_id,
            provider_id=f"V{n % 3}",
            service_date=date(2025, 3, 1) + timedelta(days=day_offset),
        )
        for patient_id, day_offsets in day_offsets_by_patient.items()
        for n, day_offset in enumerate(day_offsets)
    ]
    actual = report(patterns.patient_overutilization, store_claims=claims)
    assert actual == [("busy", date(2025, 3, 30), 10, 3, 1000)]


def test_duplicate_billing(report):
    service_date = date(2025, 6, 1)
    claim_codes = [
        ("b", ["Y", "X"]),
        ("a", ["X", None, "Y", "X"]),
        ("a", ["X", "Y"]),
        ("c", ["X", "Y"]),
    ]
    claim_codes += [
        ("d", ["x", "Y"]),
        ("e", ["Z"]),
        ("e", ["Z"]),
        ("f", []),
        ("g", [None]),
    ]
    claims = [
        claim(claim_id, service_date=service_date, procedure_codes=codes)
        for claim_id, codes in claim_codes
    ]
    claims += [
        claim(claim_id, procedure_codes=["X"])
        for claim_id in ("undated", "undated too")
    ]
    actual = report(patterns.duplicate_billing, warehouse_claims=claims)
    assert actual == [
        ("P1", "V1", service_date, 100, ["X", "Y"], ["a", "b", "c"], 3, 200)
    ]


def test_reconciliation(report):
    warehouse_claims = [
        claim("agrees", processing_timestamp=NOW),
        claim("agrees", claim_amount=1.0),
        claim("edited", processing_timestamp=NOW, claim_amount=80.0),
        claim("edited", processing_timestamp=NOW, claim_amount=100.0),
        claim("missing", claim_status="PAID"),
        claim("unset", claim_status="None"),
    ]
    store_claims = [
        claim(claim_id) for claim_id in ("agrees", "edited", "extra", "unset")
    ]
    actual = report(
        operations.reconcile_warehouse_store,
        warehouse_claims=warehouse_claims,
        store_claims=store_claims,
    )
    assert actual == [
        ("edited", "differs", 80, 100, None, None, 2),
        ("extra", "only_store", None, 100, None, None, 0),
        ("missing", "only_warehouse", 100, None, "PAID", None, 1),
        ("unset", "differs", 100, 100, "None", None, 1),
    ]


def test_alert_handling(report):
    one_day_ago = NOW - timedelta(hours=24)

    def make_alert(
        severity,
        investigated,
        resolution=None,
        hours_to_resolve=None,
        raised_at=one_day_ago,
    ):
        resolved_at = (
            None
            if hours_to_resolve is None
            else raised_at + timedelta(hours=hours_to_resolve)
        )
        state = {"investigated": investigated, "resolution": resolution}
        timestamps = {"alert_timestamp": raised_at, "resolution_timestamp": resolved_at}
        return {"alert_type": "TIP", "severity": severity, **state, **timestamps}

    alerts = [
        make_alert("HIGH", False),
        make_alert("HIGH", False, raised_at=one_day_ago - MICROSECOND),
        make_alert("HIGH", True, "CONFIRMED", 1),
        make_alert("HIGH", True, "CLEARED", 2.5),
        make_alert("HIGH", True, "CLEARED"),
        make_alert("HIGH", True, "confirmed"),
        make_alert("high", None, "CONFIRMED", 9),
    ]
    assert report(operations.alert_handling_report, fraud_alerts=alerts) == [
        ("TIP", "HIGH", 6, 2, 4, 1, 0.25, 1.75),
        ("TIP", "high", 1, 0, 0, 0, None, None),
    ]


def test_performance_drop(report):
    # Recent AUC covers four positive/negative pairs: two concordant, one tied, one discordant.
    predictions = [
        (60, 1, 0.9),
        (30, 0, 0.1),
        (20, 0, 1.0),
        (7, 1, 0.9),
        (3, 1, 0.2),
        (3, 0, 0.2),
    ]
    predictions += [(0, 0, 0.5), (1, 2, 0.5), (1, 1, None), (-1, 1, 0.0)]
    claims = [
        claim(
            processing_timestamp=NOW - timedelta(days_ago),
            fraud_risk_score=score,
            **{LABEL: label},
        )
        for days_ago, label, score in predictions
    ]
    actual = report(monitoring.performance_drop_check, warehouse_claims=claims)
    assert actual == [(NOW.date(), 2, 4, 1, 0.625, 0.375, True)]


def test_distinct_counts_with_only_null_timestamps(report):
    actual = report(monitoring.dashboard_distinct_counts, warehouse_claims=[claim()])
    assert actual == [(None, 0, 0, 0, 0)]


def test_claim_history_features(report):
    week = timedelta(days=7)
    month = timedelta(days=30)
    history = [
        ("a", month + MICROSECOND, 1e300, 1),
        ("b", month, 0.25, 2),
        ("c", week, 0.5, 0),
    ]
    history += [
        ("d", timedelta(0), 8.0, 1),
        ("e", timedelta(0), 16.0, 1),
        ("c", -week, 32.0, 1),
    ]
    claims = [
        claim(
            claim_id,
            processing_timestamp=NOW - age,
            claim_amount=amount,
            **{LABEL: label},
        )
        for claim_id, age, amount, label in history
    ]
    actual = report(
        claim_history_features, warehouse_claims=claims * 2 + [claim("undated")]
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        ("a", 0, None, 0, 0, 0),
        ("b", 1, 1, 1, 1, 1e300),
        ("c", 2, 1, 0, 2, 1e300),
        ("d", 3, 0.5, 1, 2, 0.75),
        ("e", 3, 0.5, 1, 2, 0.75),
    ]
