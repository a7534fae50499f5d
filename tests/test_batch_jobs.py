"""Test the side outputs, reports and idempotency of the batch jobs."""

import logging
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from claimsift import schemas
from claimsift.jobs import feeds, lookups, monitoring, store, warehouse
from claimsift.plans.history import deduplicate_by_arrival_order
from claimsift.plans.lookups import get_latest_claims_by_status
from claimsift.plans.store import build_inventory, with_code_lists
from claimsift.queries import operations
from claimsift.sources.catalog import TABLE_SCHEMAS, read_path, read_table, table_path
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import (
    DayTable,
    claims_table,
    errors_table,
    rejected_claims_table,
    rejected_requests_table,
)
from claimsift.sources.versions import VersionedFolder
from tests.awkward_messages import message
from tests.support import (
    NOW,
    assert_same_rows,
    claim,
    collect_column,
    only,
    records,
    table,
    write_parquet,
)


@pytest.fixture
def path_of(awkward_dir):
    return lambda name: table_path(awkward_dir, name)


@pytest.fixture
def given(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def written(tmp_path):
    """Provide a function that writes records as a catalog table and returns its path."""
    return lambda name, rows: write_parquet(
        table_path(tmp_path, name), rows, TABLE_SCHEMAS[name]
    )


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


def test_bulk_load_reports_loaded_and_rejected_counts(spark, written, target):
    source = written("incoming_claims", [claim(), claim(), claim(patient_id=None)])
    for expected_counts in ((2, 1), (0, 0)):
        assert warehouse.bulk_load(spark, source, target) == warehouse.LoadReport(
            *expected_counts
        )
    assert claims_table(spark, target).read().count() == 2
    assert collect_column(rejected_claims_table(spark, target).read(), "refusal") == [
        "patient_id is null"
    ]
    for expected_loaded in (2, 0):
        assert (
            warehouse.bulk_load(spark, source, target, load_id="once-more").loaded
            == expected_loaded
        )
    assert claims_table(spark, target).read().count() == 4


def test_bulk_load_reloads_modified_source(spark, written, target):
    for claim_ids in (["C1"], ["C2", "C3"]):
        warehouse.bulk_load(
            spark, written("incoming_claims", map(claim, claim_ids)), target
        )
    assert sorted(collect_column(claims_table(spark, target).read(), "claim_id")) == [
        "C1",
        "C2",
        "C3",
    ]


def test_incremental_load_appends_only_new_rows(spark, tmp_path, target):
    source = f"{tmp_path}/in box"
    store_path = f"{tmp_path}/store"
    for name, count in (("first", 100), ("second", 10)):
        rows = [claim(f"{name}{n}") for n in range(count)] + [
            claim(name, patient_id=None)
        ]
        write_parquet(f"{source}/{name}.parquet", rows, schemas.INCOMING_CLAIMS)
        assert warehouse.bulk_load(spark, source, target) == warehouse.LoadReport(
            count, 1
        )
        store.insert_claims(spark, source, store_path)
    assert claims_table(spark, target).read().count() == 110
    assert ClaimStore(spark, store_path).read().claims.count() == 110
    for path in (target, store_path):
        rejected_df = rejected_claims_table(spark, path).read()
        assert sorted(collect_column(rejected_df, "claim_id")) == ["first", "second"]


def test_failed_load_recovers_after_new_files_and_other_loads(
    spark, tmp_path, monkeypatch
):
    source = f"{tmp_path}/inbox"
    target = f"{tmp_path}/claims"
    write_parquet(
        f"{source}/1.parquet", [claim("A"), claim(None)], schemas.INCOMING_CLAIMS
    )

    def fail_on_claims_append(table, df, load_id, append=DayTable.append):
        if table.path == target:
            raise ConnectionError("lost")
        append(table, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DayTable, "append", fail_on_claims_append)
        warehouse.bulk_load(spark, source, target)
    write_parquet(f"{source}/2.parquet", [claim("B")], schemas.INCOMING_CLAIMS)
    other_source = write_parquet(
        f"{tmp_path}/other.parquet", [claim("C")], schemas.INCOMING_CLAIMS
    )
    for path in (other_source, source):
        warehouse.bulk_load(spark, path, target)
    assert sorted(collect_column(claims_table(spark, target).read(), "claim_id")) == [
        "A",
        "B",
        "C",
    ]
    assert rejected_claims_table(spark, target).read().count() == 1


def test_history_import_appends_each_source_once(spark, tmp_path, target):
    for count in (5, 20, 5):
        history_path = tmp_path / f"history{count}.parquet"
        if not history_path.exists():
            write_parquet(history_path, [claim()] * count)
        warehouse.setup_warehouse(
            spark, target, f"{tmp_path}/errors", str(history_path)
        )
    assert claims_table(spark, target).read().count() == 25


def test_purge_deletes_expired_claims_and_their_codes(spark, written, target):
    expired_ts = NOW - timedelta(microseconds=1)
    timestamps = {
        "old": expired_ts,
        "closed": expired_ts,
        "unmarked": expired_ts,
        "open": expired_ts,
        "new": NOW,
        "undated": None,
    }
    codes = {"diagnosis_codes": ["A", "A"]}
    rows = [
        claim(name, processing_timestamp=ts, **codes) for name, ts in timestamps.items()
    ]
    claim_store = ClaimStore(spark, target)
    claim_store.add(table(spark, rows))
    investigated_flags = [
        ("closed", True),
        ("unmarked", None),
        ("open", True),
        ("open", False),
    ]
    alerts_path = written(
        "fraud_alerts",
        [{"claim_id": c, "investigated": flag} for c, flag in investigated_flags],
    )
    for _ in range(2):
        store.purge_claims(spark, target, alerts_path, NOW)
        remaining_df = build_inventory(claim_store.read()).select(
            "claim_id", "stored", "diagnosis_rows"
        )
        assert sorted(remaining_df.collect()) == [
            (c, True, 2) for c in ("new", "open", "undated")
        ]
        assert claim_store.version() == 2


def test_history_import_is_idempotent(spark, tmp_path, given, path_of):
    claims_path = f"{tmp_path}/claims"
    errors_path = f"{tmp_path}/errors"
    history_paths = path_of("warehouse_claims"), path_of("processing_errors")
    for _ in range(2):
        warehouse.setup_warehouse(spark, claims_path, errors_path, *history_paths)
    assert_same_rows(claims_table(spark, claims_path).read(), given("warehouse_claims"))
    assert_same_rows(
        errors_table(spark, errors_path).read(), given("processing_errors")
    )


def test_curate_is_idempotent(spark, written, target):
    messages = [message(1), message(2, claim_amount=9), message(3, provider_id=None)]
    for _ in range(2):
        curated_df = warehouse.curate(
            spark, written("claim_messages", messages), target
        )
        assert only(curated_df)["claim_amount"] == 1500
        errors_df = read_path(spark, target, "processing_errors")
        assert "may be null" in only(errors_df)["error"]
    assert all("processing_date=2025-07-01" in file for file in curated_df.inputFiles())


def test_deduplication_keeps_rows_intact_and_is_order_independent(given):
    history_df = given("warehouse_claims")
    deduplicated_df = deduplicate_by_arrival_order(history_df)
    assert deduplicated_df.drop("row_count").exceptAll(history_df).isEmpty()
    assert_same_rows(
        deduplicate_by_arrival_order(history_df.repartition(5, "notes")),
        deduplicated_df,
    )


def test_export_is_sorted_by_rank_across_files(spark, tmp_path, path_of, as_if_large):
    warehouse.export_high_risk(spark, path_of("warehouse_claims"), f"{tmp_path}/export")
    files = sorted(tmp_path.glob("export/*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["row_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_landing_load_flags_malformed_lines_with_source_file(
    spark, tmp_path, written, target
):
    # Prepend a byte order mark to simulate a malformed message at the start of its file.
    malformed = message(2, NOW + timedelta(hours=1))
    malformed["payload"] = b"\xef\xbb\xbf" + malformed["payload"]
    feeds.land_messages(
        spark, written("claim_messages", [message(1), malformed]), f"{tmp_path}/raw"
    )
    feeds.load_landing(spark, f"{tmp_path}/raw", target)
    lines_df = VersionedFolder(spark, target).read("lines", feeds.LOADED_LINES_SCHEMA)
    assert (
        lines_df.select(*schemas.INCOMING_CLAIMS.names).schema
        == schemas.INCOMING_CLAIMS
    )
    assert only(lines_df.filter("parse_status = 'ok'"))["claim_amount"] == 1500
    assert (
        "/raw/hour=2025-07-01T09/"
        in only(lines_df.filter("parse_status != 'ok'"))["file_name"]
    )


@pytest.mark.parametrize("count", [0, 3])
def test_publish_claims_reports_counts(spark, written, target, count):
    report = feeds.publish_claims(
        spark, written("incoming_claims", [claim()] * count), target
    )
    assert (report.rows_read, report.published, report.success_rate_pct) == (
        count,
        count,
        100,
    )


def test_insert_claims_is_idempotent(spark, awkward_dir, given, path_of, target):
    def insert_and_collect(now):
        store.insert_claims(spark, path_of("incoming_claims"), target, now)
        stored_df = with_code_lists(ClaimStore(spark, target).read())
        return records(stored_df), records(rejected_claims_table(spark, target).read())

    store.import_store(spark, awkward_dir, target)
    first_run = stored_rows, rejected_rows = insert_and_collect(NOW)
    inserted_count = len(stored_rows) - given("store_claims").count()
    assert inserted_count + len(rejected_rows) == given("incoming_claims").count()
    for rerun_rows, first_run_rows in zip(
        insert_and_collect(NOW + timedelta(days=1)), first_run
    ):
        assert_same_rows(rerun_rows, first_run_rows)


def test_inserts_earliest_valid_row_per_claim_with_its_codes(spark, written, target):
    rows = [
        claim(
            ingest_ts=NOW - timedelta(days=1),
            patient_gender="XX",
            diagnosis_codes=["unsound"],
        ),
        claim(ingest_ts=None, diagnosis_codes=["undated"]),
        claim(ingest_ts=NOW, claim_amount=200.0, diagnosis_codes=["dearer"]),
        claim(ingest_ts=NOW, diagnosis_codes=["B", "A", "B"]),
    ]
    store.insert_claims(spark, written("incoming_claims", rows), target)
    stored_df = with_code_lists(ClaimStore(spark, target).read())
    assert only(stored_df)["diagnosis_codes"] == ["B", "A", "B"]
    reasons = [
        "claim_id is repeated",
        "claim_id is repeated",
        "patient_gender is longer than 1",
    ]
    assert (
        sorted(collect_column(rejected_claims_table(spark, target).read(), "refusal"))
        == reasons
    )


@pytest.mark.parametrize(
    ("job", "source", "name", "options"),
    [
        (store.create_alerts, "alert_requests", "fraud_alerts", {}),
        (store.resolve_alerts, "alert_requests", "fraud_alerts", {}),
        (store.raise_alerts, "store_claims", "fraud_alerts", {}),
        (store.refresh_providers, "store_claims", "providers", {"now": NOW}),
        (store.refresh_patients, "store_claims", "patients", {"now": NOW}),
    ],
)
def test_store_jobs_are_idempotent(
    spark, given, path_of, target, job, source, name, options
):
    store.import_table(spark, name, path_of(name), target)
    job(spark, path_of(source), target, **options)
    first_run_df = read_path(spark, target, name)
    assert not first_run_df.exceptAll(given(name)).isEmpty()
    job(spark, path_of(source), target, **options)
    assert_same_rows(read_path(spark, target, name), first_run_df)


def test_invalid_requests_and_unmatched_resolutions_are_quarantined_once(
    spark, written, target
):
    base_request = {"request_ts": NOW, "alert_id": "A1"}
    create_request = {**base_request, "request_id": 1, "request_type": "CREATE"}
    resolve_request = {
        **base_request,
        "request_id": 2,
        "request_type": "RESOLVE",
        "resolution": "CLEARED",
    }
    requests_path = written("alert_requests", [create_request, resolve_request] * 2)
    for job in (store.create_alerts, store.resolve_alerts) * 2:
        job(spark, requests_path, target)
    reasons = collect_column(
        rejected_requests_table(spark, target).read().orderBy("request_id"), "refusal"
    )
    assert reasons == ["claim_id is null", "alert_id is not stored"]
    assert read_path(spark, target, "fraud_alerts").isEmpty()


@pytest.mark.parametrize(
    ("claims", "errors", "status", "warnings"),
    [
        (0, 3, "NO_DATA", 1),
        (9, 1, "LOW", 2),
        (10, 0, "OK", 0),
        (95, 5, "OK", 0),
        (94, 6, "OK", 1),
    ],
)
def test_daily_quality_checks_warn_without_failing(
    spark, written, caplog, claims, errors, status, warnings
):
    claims_path = written(
        "warehouse_claims", [claim(processing_timestamp=NOW)] * claims
    )
    errors_path = written(
        "processing_errors", [{"error": "bad", "error_timestamp": NOW}] * errors
    )
    assert (
        only(monitoring.check_quality(spark, claims_path, errors_path, NOW))[
            "volume_status"
        ]
        == status
    )
    assert (
        sum(record.levelno == logging.WARNING for record in caplog.records) == warnings
    )


def test_lookups_match_filtered_full_queries(spark, awkward_dir, given, path_of):
    claims_path = path_of("store_claims")
    alerts_path = path_of("fraud_alerts")
    assert collect_column(lookups.show_claim(spark, claims_path, "C0"), "claim_id") == [
        "C0"
    ]
    assert lookups.show_claim(spark, claims_path, "c0").isEmpty()
    lookup_results = {
        "patient_id = 'P0'": lookups.show_patient(spark, claims_path, "P0"),
        "provider_id = 'V0'": lookups.show_provider(spark, claims_path, "V0"),
        "claim_status = 'PAID'": get_latest_claims_by_status(
            given("store_claims"), "PAID"
        ),
        "claim_id = 'C0'": lookups.show_claim_alerts(
            spark, alerts_path, claims_path, "C0"
        ),
        "row_rank <= 3": lookups.show_queue(spark, claims_path, limit=3),
        "row_rank <= 4": lookups.show_open_alerts(spark, alerts_path, limit=4),
    }
    full_queries = [
        operations.patient_claim_history,
        operations.provider_claim_history,
        operations.claims_by_status,
        operations.alerts_by_claim,
        operations.investigation_queue,
        operations.active_alerts,
    ]
    for (condition, lookup_df), full_query in zip(
        lookup_results.items(), full_queries, strict=True
    ):
        expected = records(full_query(spark, awkward_dir).filter(condition))
        assert expected
        assert_same_rows(lookup_df, expected)
