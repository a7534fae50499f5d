"""Insert validation, retention and consistency checks for the operational store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from claimsift import schemas
from claimsift.functions.aggregates import (
    explode_records,
    latest_first_keys,
    asc_nulls_last_keys,
)
from claimsift.functions.clock import timestamp_literal
from claimsift.operators.constraints import (
    TableConstraints,
    validate_inserts,
    split_rejected,
)
from claimsift.plans.alerts import is_open
from claimsift.plans.claims import with_default_score, with_parsed_dates
from claimsift.sources.claim_store import StoreTables

# Constraints on the store's claims table. Lengths are in characters.
CLAIM_CONSTRAINTS = TableConstraints(
    key="claim_id",
    required=schemas.CLAIM_NON_NULL_COLUMNS,
    max_lengths={
        "claim_id": 36,
        "patient_id": 20,
        "provider_id": 20,
        "billing_npi": 20,
        "claim_status": 20,
        "provider_region": 10,
        "patient_gender": 1,
        "place_of_service": 50,
        "diagnosis_codes": 20,
        "procedure_codes": 20,
    },
)


def validate_claims(incoming: DataFrame, store_claims: DataFrame) -> DataFrame:
    """Validate incoming claims against the store's constraints, adding any rejection reason."""
    dedup_order = [asc_nulls_last("ingest_ts"), asc("claim_amount")]
    return validate_inserts(incoming, store_claims, CLAIM_CONSTRAINTS, dedup_order)


def to_store_rows(accepted: DataFrame, now: datetime) -> DataFrame:
    """Convert accepted claims to the store's row format, keeping their code arrays."""
    return with_default_score(with_parsed_dates(accepted)).withColumn(
        "last_updated", timestamp_literal(now)
    )


def count_rejections(incoming: DataFrame, store_claims: DataFrame) -> DataFrame:
    """Count the rows the store would reject by reason, with an example claim ID for each."""
    _, rejected = split_rejected(validate_claims(incoming, store_claims))
    return rejected.groupBy(schemas.REJECTION_REASON).agg(
        count("*").alias("row_count"), F.min("claim_id").alias("example_claim_id")
    )


def find_expired_claims(
    claims: DataFrame, alerts: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return the IDs of claims processed before ``cut_off`` that have no open alert."""
    expired = claims.filter(
        col("processing_timestamp") < timestamp_literal(cut_off)
    ).select("claim_id")
    return expired.join(
        alerts.filter(is_open()).select("claim_id").distinct(), "claim_id", "left_anti"
    )


def _union_code_tables(store: StoreTables) -> DataFrame:
    """Union the two code tables so they share one shuffle and avoid a many-to-many join."""
    tables = (
        codes.select(
            "claim_id",
            lit(kind).alias("kind"),
            "code_sequence",
            col(f"{kind}_code").alias("code"),
        )
        for kind, codes in store.codes.items()
    )
    return reduce(DataFrame.union, tables)


def with_code_lists(store: StoreTables) -> DataFrame:
    """Add each claim's diagnosis and procedure code arrays in billed order, empty if it has none."""

    def collect_codes(kind: str) -> Column:
        entry = when(col("kind") == kind, struct("code_sequence", "code"))
        return sort_array(collect_list(entry))["code"].alias(f"{kind}_codes")

    code_lists = (
        _union_code_tables(store)
        .groupBy("claim_id")
        .agg(*map(collect_codes, store.codes))
    )
    coalesced_cols = {
        f"{kind}_codes": coalesce(f"{kind}_codes", array()) for kind in store.codes
    }
    return store.claims.join(code_lists, "claim_id", "left").withColumns(coalesced_cols)


def with_code_counts(store: StoreTables) -> DataFrame:
    """Add each claim's row count in each code table."""
    return _join_code_counts(
        store.claims.select(*schemas.STORE_CLAIMS.names), store, "left"
    )


def build_inventory(store: StoreTables) -> DataFrame:
    """List every claim ID across the three tables with a ``stored`` flag and code row counts."""
    stored = lit(True).alias("stored")
    claims = store.claims.select(
        "claim_id", stored, "processing_timestamp", "last_updated"
    )
    return _join_code_counts(claims, store, "full").fillna(False, ["stored"])


def _join_code_counts(claims: DataFrame, store: StoreTables, how: str) -> DataFrame:
    counts = {f"{kind}_rows": count_if(col("kind") == kind) for kind in store.codes}
    per_claim = (
        _union_code_tables(store)
        .groupBy("claim_id")
        .agg(*(expr.alias(name) for name, expr in counts.items()))
    )
    return claims.join(per_claim, "claim_id", how).fillna(0, list(counts))


def reconcile(warehouse: DataFrame, store_claims: DataFrame) -> DataFrame:
    """Return claims that are missing from the warehouse or store, or differ in amount or status.

    The comparison uses the latest warehouse version of each claim.
    """
    sort_keys = [
        *latest_first_keys("processing_timestamp"),
        *asc_nulls_last_keys("claim_amount", "claim_status"),
    ]
    latest = F.min(struct(*sort_keys))
    warehouse_latest = warehouse.groupBy("claim_id").agg(
        latest["claim_amount"].alias("warehouse_amount"),
        latest["claim_status"].alias("warehouse_status"),
        count("*").alias("warehouse_rows"),
    )
    stored = store_claims.select(
        "claim_id",
        col("claim_amount").alias("store_amount"),
        col("claim_status").alias("store_status"),
        lit(True).alias("is_stored"),
    )
    values_match = equal_null("warehouse_amount", "store_amount") & equal_null(
        "warehouse_status", "store_status"
    )
    finding = (
        when(isnull("is_stored"), "only_warehouse")
        .when(isnull("warehouse_rows"), "only_store")
        .when(~values_match, "differs")
    )
    compared = warehouse_latest.join(stored, "claim_id", "full").select(
        "claim_id",
        finding.alias("finding"),
        "warehouse_amount",
        "store_amount",
        "warehouse_status",
        "store_status",
        zeroifnull("warehouse_rows").alias("warehouse_rows"),
    )
    return compared.filter(col("finding").isNotNull())


def audit_master_data(
    claims: DataFrame, providers: DataFrame, patients: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per referential integrity or master data violation in claims and alerts."""
    provider_lookup = providers.select(
        "provider_id", "npi", "active", lit(True).alias("is_listed")
    )
    provider_checks = [
        ("unknown_provider", isnull("is_listed"), "provider_id"),
        ("inactive_provider", ~col("active"), "provider_id"),
        ("npi_mismatch", col("billing_npi") != col("npi"), "billing_npi"),
    ]
    findings = (
        {
            "finding": when(failed, name),
            "record_id": col("claim_id"),
            "bad_value": col(value_col),
        }
        for name, failed, value_col in provider_checks
    )
    provider_findings = claims.join(provider_lookup, "provider_id", "left").select(
        explode_records(findings)
    )
    patient_findings = claims.join(patients, "patient_id", "left_anti").select(
        lit("unknown_patient"), "claim_id", "patient_id"
    )
    alert_findings = alerts.join(claims, "claim_id", "left_anti").select(
        lit("unknown_claim"), "alert_id", "claim_id"
    )
    return (
        provider_findings.filter(col("finding").isNotNull())
        .union(patient_findings)
        .union(alert_findings)
    )
