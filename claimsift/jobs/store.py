"""Jobs that write claims, alerts and master data to the operational store.

Each write is atomic, and rerunning a job on the same input is idempotent. Rejected rows are
written with their rejection reason to a quarantine table next to the target table, once per
source file.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.clock import default_to_now
from claimsift.operators.constraints import split_rejected
from claimsift.plans import alerts as alert_plans
from claimsift.plans import master_data
from claimsift.plans.store import find_expired_claims, to_store_rows, validate_claims
from claimsift.sources.catalog import keyed_table, read_path, read_store_tables
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import rejected_claims_table, rejected_requests_table
from claimsift.sources.scratch import materialize


def import_store(spark: SparkSession, data_dir: str, store: str) -> None:
    """Initialize a store from the claims table and the two code tables in a data directory."""
    ClaimStore(spark, store).replace(read_store_tables(spark, data_dir))


def import_table(
    spark: SparkSession,
    name: Literal["fraud_alerts", "providers", "patients"],
    source: str,
    target: str,
) -> None:
    """Initialize an updatable alert, provider or patient table from plain Parquet."""
    keyed_table(spark, target, name).replace(read_path(spark, source, name))


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact the store into a single version without waiting for automatic compaction."""
    ClaimStore(spark, store).compact()


def insert_claims(
    spark: SparkSession, source: str, store: str, now: datetime | None = None
) -> None:
    """Insert new, valid claims and their code rows. Existing claims are never updated."""
    target = ClaimStore(spark, store)
    quarantine = rejected_claims_table(spark, store).create_if_missing()
    for batch_df, load_id in quarantine.due_loads(
        read_path(spark, source, "incoming_claims"), "insert"
    ):
        valid_df, rejected_df = split_rejected(
            materialize(validate_claims(batch_df, target.read().claims))
        )
        # Write rejected rows first: a retry after the insert would reject every row.
        quarantine.append(rejected_df, load_id)
        target.add(to_store_rows(valid_df, default_to_now(now)))


def purge_claims(
    spark: SparkSession, store: str, alerts: str, cut_off: datetime
) -> None:
    """Delete claims processed before the cutoff, and their code rows, unless an alert is open.

    Claims with no processing time are retained. Nothing is written if no claims have expired.
    """
    target = ClaimStore(spark, store)
    tables = target.read()
    expired_df = find_expired_claims(
        tables.claims, read_path(spark, alerts, "fraud_alerts"), cut_off
    )
    expired_df = materialize(expired_df)
    if not expired_df.isEmpty():
        target.replace(
            tables.each(lambda df: df.join(expired_df, "claim_id", "left_anti"))
        )


def create_alerts(
    spark: SparkSession, requests: str, alerts: str, now: datetime | None = None
) -> None:
    """Insert new alerts from valid creation requests. Existing alerts are never updated."""
    target = keyed_table(spark, alerts, "fraud_alerts")
    quarantine = rejected_requests_table(spark, alerts).create_if_missing()
    for batch_df, load_id in quarantine.due_loads(
        read_path(spark, requests, "alert_requests"), "create"
    ):
        validated_df = alert_plans.validate_creations(batch_df, target.keys())
        valid_df, rejected_df = split_rejected(materialize(validated_df))
        quarantine.append(rejected_df, load_id)
        target.upsert(alert_plans.build_requested_alerts(valid_df, default_to_now(now)))


def resolve_alerts(spark: SparkSession, requests: str, alerts: str) -> None:
    """Close each alert with its latest resolution, unless the alert has been updated since."""
    target = keyed_table(spark, alerts, "fraud_alerts")
    resolutions_df = read_path(spark, requests, "alert_requests").filter(
        alert_plans.is_resolution()
    )
    quarantine = rejected_requests_table(spark, alerts).create_if_missing()
    for batch_df, load_id in quarantine.due_loads(resolutions_df, "resolve"):
        quarantine.append(
            alert_plans.find_unmatched_resolutions(batch_df, target.keys()), load_id
        )
    target.upsert(alert_plans.apply_resolutions(resolutions_df, target.read()))


def raise_alerts(
    spark: SparkSession, store: str, alerts: str, now: datetime | None = None
) -> DataFrame:
    """Create and return score alerts for claims scored as fraud that have never had one."""
    target = keyed_table(spark, alerts, "fraud_alerts")
    claims_df = read_path(spark, store, "store_claims")
    target.upsert(
        alert_plans.build_missing_score_alerts(
            claims_df, target.read(), default_to_now(now)
        )
    )
    return target.last_written()


def refresh_providers(
    spark: SparkSession, store: str, providers: str, now: datetime | None = None
) -> None:
    """Merge totals from the stored claims into the provider table, inserting missing providers."""
    target = keyed_table(spark, providers, "providers")
    claims_df = read_path(spark, store, "store_claims")
    target.replace(
        master_data.compute_provider_totals(
            target.read(), claims_df, default_to_now(now)
        )
    )


def refresh_patients(
    spark: SparkSession, store: str, patients: str, now: datetime | None = None
) -> None:
    """Merge totals, age and gender from the stored claims into the patient table."""
    target = keyed_table(spark, patients, "patients")
    claims_df = read_path(spark, store, "store_claims")
    target.replace(
        master_data.compute_patient_totals(
            target.read(), claims_df, default_to_now(now)
        )
    )
