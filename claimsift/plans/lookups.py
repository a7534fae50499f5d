"""Investigator queries against the operational store.

History queries cover all patients, providers or claims by default. Pass an id to select one; the
filter is pushed down to the Parquet scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from claimsift.operators.joins import join_lookup
from claimsift.operators.ranking import (
    RANK_COL,
    descending,
    rank_per_group,
    top_per_group,
    top_rows,
)
from claimsift.plans.alerts import is_open

PAGE_SIZE = 100

_PARTY_ID_COLS = ("patient_id", "provider_id")
_RISK_COLS = ("fraud_risk_score", "high_risk_flag")
_CLAIM_DETAIL_COLS = (
    "claim_id",
    *_PARTY_ID_COLS,
    "claim_amount",
    *_RISK_COLS,
    "claim_status",
)


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(col(column) == value)


def find_claim(claims: DataFrame, claim_id: str) -> DataFrame:
    """Return the claim with the given id, or an empty DataFrame if there is none."""
    return claims.filter(col("claim_id") == claim_id).select(*_CLAIM_DETAIL_COLS)


def find_claims(claims: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the claims whose ids appear in the ``claim_id`` column of ``requested_ids``."""
    distinct_ids = requested_ids.select("claim_id").distinct()
    return claims.join(distinct_ids, "claim_id", "left_semi").select(
        *_CLAIM_DETAIL_COLS
    )


def get_patient_history(
    claims: DataFrame, patient_id: str | None = None, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each patient's most recent claims by service date."""
    order = descending("service_date", "claim_id")
    recent = top_per_group(
        _apply_optional_filter(claims, "patient_id", patient_id),
        ["patient_id"],
        order,
        limit,
    )
    return recent.select(
        "patient_id", RANK_COL, "claim_id", "claim_amount", "service_date", *_RISK_COLS
    )


def get_provider_history(
    claims: DataFrame, provider_id: str | None = None
) -> DataFrame:
    """Return all claims for each provider, ranked by descending submission date."""
    output_cols = (
        "claim_id",
        "patient_id",
        "submission_date",
        "claim_amount",
        *_RISK_COLS,
    )
    provider_claims = _apply_optional_filter(claims, "provider_id", provider_id).select(
        "provider_id", *output_cols
    )
    ranked = rank_per_group(
        provider_claims, ["provider_id"], descending("submission_date", "claim_id")
    )
    return ranked.select("provider_id", RANK_COL, *output_cols)


def get_latest_claims_by_status(
    claims: DataFrame, status: str | None = None, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the most recently submitted claims for each status."""
    order = descending("submission_date", "claim_id")
    recent = top_per_group(
        _apply_optional_filter(claims, "claim_status", status),
        ["claim_status"],
        order,
        limit,
    )
    return recent.select(
        "claim_id",
        "claim_status",
        RANK_COL,
        "submission_date",
        *_PARTY_ID_COLS,
        "claim_amount"
    )


def get_latest_claims(claims: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently submitted claims with the store's total claim count."""
    return top_rows(claims, descending("submission_date", "claim_id"), limit).select(
        RANK_COL,
        "claim_id",
        "claim_amount",
        "patient_age",
        "claim_status",
        "submission_date",
        claims.select(count("*")).scalar().alias("total_claims"),
    )


def get_riskiest_flagged_claims(claims: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the highest-scoring flagged claims for the investigation queue."""
    order = descending("fraud_risk_score", "claim_id")
    return top_rows(claims.filter("high_risk_flag"), order, limit).select(
        RANK_COL,
        "claim_id",
        *_PARTY_ID_COLS,
        "claim_amount",
        "fraud_risk_score",
        "submission_date"
    )


def get_latest_open_alerts(alerts: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the most recent alerts awaiting investigation."""
    latest_alerts = top_rows(
        alerts.filter(is_open()), descending("alert_timestamp", "alert_id"), limit
    )
    output_cols = ("alert_timestamp", "alert_type", "severity", "fraud_score", "reason")
    return latest_alerts.select(RANK_COL, "alert_id", "claim_id", *output_cols)


def get_alert_history(
    alerts: DataFrame, claims: DataFrame, claim_id: str | None = None
) -> DataFrame:
    """Return each claim's alerts, ranked newest first, with claim details where available."""
    alert_cols = ("alert_timestamp", "alert_type", "severity", "investigated")
    claim_cols = (*_PARTY_ID_COLS, "claim_amount", "claim_status")
    claim_alerts = _apply_optional_filter(alerts, "claim_id", claim_id).select(
        "alert_id", "claim_id", *alert_cols
    )
    ranked = rank_per_group(
        claim_alerts, ["claim_id"], descending("alert_timestamp", "alert_id")
    )
    details = _apply_optional_filter(claims, "claim_id", claim_id).select(
        "claim_id", lit(True).alias("claim_found"), *claim_cols
    )
    joined = join_lookup(ranked, details, ["claim_id"], "left").fillna(
        {"claim_found": False}
    )
    return joined.select(
        "alert_id", "claim_id", RANK_COL, *alert_cols, "claim_found", *claim_cols
    )
