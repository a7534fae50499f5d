"""Queries on the operational store: writes, alerts and investigator lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.jobs import store as jobs
from claimsift.plans import alerts, lookups, master_data, store
from claimsift.queries.defaults import REPORT_TIME, RETENTION_CUT_OFF, RUN_TIME
from claimsift.queries.workspace import copy_store, copy_table
from claimsift.schemas import CODE_ARRAY_COLUMNS
from claimsift.sources.catalog import (
    read_path,
    read_store_tables,
    read_table,
    table_path,
)
from claimsift.sources.claim_store import ClaimStore


def insert_store_claims(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert the incoming claims and return all stored claims with their code counts."""
    store_path = copy_store(spark, data_dir)
    jobs.insert_claims(spark, table_path(data_dir, "incoming_claims"), store_path, now)
    return store.with_code_counts(ClaimStore(spark, store_path).read())


def purge_store_claims(
    spark: SparkSession, data_dir: str, cut_off: datetime = RETENTION_CUT_OFF
) -> DataFrame:
    """Purge expired claims with no open alert and return an inventory of the three store tables."""
    store_path = copy_store(spark, data_dir)
    jobs.purge_claims(spark, store_path, table_path(data_dir, "fraud_alerts"), cut_off)
    return store.build_inventory(ClaimStore(spark, store_path).read())


def store_refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the insert and count the incoming rows the store would reject, by reason."""
    return store.count_rejections(
        read_table(spark, data_dir, "incoming_claims"),
        read_table(spark, data_dir, "store_claims"),
    )


def claims_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored claims joined with their code arrays."""
    return store.with_code_lists(read_store_tables(spark, data_dir)).select(
        "claim_id", "patient_id", "provider_id", "claim_amount", *CODE_ARRAY_COLUMNS
    )


def reconcile_warehouse_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that differ between the warehouse and the store, or are missing from either."""
    return store.reconcile(
        read_table(spark, data_dir, "warehouse_claims"),
        read_table(spark, data_dir, "store_claims"),
    )


def store_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims and alerts with invalid provider, patient or claim references."""
    table_names = ("store_claims", "providers", "patients", "fraud_alerts")
    return store.audit_master_data(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def upsert_provider_rollup(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert totals from stored claims into the provider table and return it."""
    providers_path = copy_table(spark, data_dir, "providers")
    jobs.refresh_providers(
        spark, table_path(data_dir, "store_claims"), providers_path, now
    )
    return read_path(spark, providers_path, "providers")


def upsert_patient_rollup(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert totals, age and gender from stored claims into the patient table and return it."""
    patients_path = copy_table(spark, data_dir, "patients")
    jobs.refresh_patients(
        spark, table_path(data_dir, "store_claims"), patients_path, now
    )
    return read_path(spark, patients_path, "patients")


def providers_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 providers by mean claim risk score."""
    return master_data.get_riskiest_providers(
        read_table(spark, data_dir, "store_claims"),
        read_table(spark, data_dir, "providers"),
    )


def create_fraud_alerts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert the requested alerts and return the alert table."""
    alerts_path = copy_table(spark, data_dir, "fraud_alerts")
    jobs.create_alerts(spark, table_path(data_dir, "alert_requests"), alerts_path, now)
    return read_path(spark, alerts_path, "fraud_alerts")


def merge_alert_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge investigator resolutions into the alert table and return it."""
    alerts_path = copy_table(spark, data_dir, "fraud_alerts")
    jobs.resolve_alerts(spark, table_path(data_dir, "alert_requests"), alerts_path)
    return read_path(spark, alerts_path, "fraud_alerts")


def raise_score_alerts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Create and return alerts for stored claims that score as fraud and have no score alert."""
    alerts_path = copy_table(spark, data_dir, "fraud_alerts")
    new_alerts = jobs.raise_alerts(
        spark, table_path(data_dir, "store_claims"), alerts_path, now
    )
    detail_cols = (
        "alert_timestamp",
        "alert_type",
        "severity",
        "fraud_score",
        "reason",
        "investigated",
    )
    return new_alerts.select("claim_id", "alert_id", *detail_cols)


def review_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a review queue and deadline to each stored claim."""
    return alerts.triage_claims(read_table(spark, data_dir, "store_claims"))


def alert_handling_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize alert handling by type and severity."""
    return alerts.summarize_alert_handling(
        read_table(spark, data_dir, "fraud_alerts"), now
    )


def lookup_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored claims referenced by alert requests."""
    return lookups.find_claims(
        read_table(spark, data_dir, "store_claims"),
        read_table(spark, data_dir, "alert_requests"),
    )


def patient_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's 100 most recent claims."""
    return lookups.get_patient_history(read_table(spark, data_dir, "store_claims"))


def provider_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each provider's claims, latest submission first."""
    return lookups.get_provider_history(read_table(spark, data_dir, "store_claims"))


def claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest submissions for each status."""
    return lookups.get_latest_claims_by_status(
        read_table(spark, data_dir, "store_claims")
    )


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest submissions and the store's claim count, as a freshness check."""
    return lookups.get_latest_claims(read_table(spark, data_dir, "store_claims"))


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 flagged claims with the highest investigation priority."""
    return lookups.get_riskiest_flagged_claims(
        read_table(spark, data_dir, "store_claims")
    )


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest open alerts."""
    return lookups.get_latest_open_alerts(read_table(spark, data_dir, "fraud_alerts"))


def alerts_by_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each claim's alerts, latest first, and join them with the claim details."""
    return lookups.get_alert_history(
        read_table(spark, data_dir, "fraud_alerts"),
        read_table(spark, data_dir, "store_claims"),
    )
