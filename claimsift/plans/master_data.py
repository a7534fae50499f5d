"""Claim aggregates for the provider and patient master tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from claimsift.functions.aggregates import latest_first_keys
from claimsift.functions.clock import timestamp_literal
from claimsift.operators.ranking import RANK_COL, top_rows

# Round mean scores for ranking so floating-point noise from summation order does not break ties.
_SCORE_DECIMALS = 9


def provider_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a provider's claims."""
    return [
        count("*").alias("total_claims"),
        count_if("high_risk_flag").alias("flagged_claims"),
        avg("fraud_risk_score").alias("risk_score"),
    ]


def _latest_non_null(value: Column) -> Column:
    """Return an aggregate that selects the latest non-null ``value`` by processing time."""
    sort_key = struct(*latest_first_keys("processing_timestamp"), "claim_id")
    return min_by(value, when(value.isNotNull(), sort_key))


def _last_updated(now: datetime) -> Column:
    has_claims = col("total_claims").isNotNull()
    return when(has_claims, timestamp_literal(now)).otherwise(col("last_updated"))


def compute_provider_totals(
    providers: DataFrame, claims: DataFrame, now: datetime
) -> DataFrame:
    """Recompute each provider's claim totals, adding providers found only in ``claims``."""
    billing = _latest_non_null(struct("billing_npi", "provider_region")).alias(
        "billing"
    )
    totals = claims.groupBy("provider_id").agg(*provider_aggregates(), billing)
    existing = providers.drop("total_claims", "flagged_claims", "risk_score")
    is_new = isnull("is_listed")
    merged = existing.withColumn("is_listed", lit(True)).join(
        totals, "provider_id", "full"
    )
    updates = {
        "npi": when(is_new, col("billing.billing_npi")).otherwise(col("npi")),
        "region": when(is_new, col("billing.provider_region")).otherwise(col("region")),
        "total_claims": zeroifnull("total_claims"),
        "flagged_claims": zeroifnull("flagged_claims"),
        "last_updated": _last_updated(now),
    }
    return merged.withColumns(updates)


def compute_patient_totals(
    patients: DataFrame, claims: DataFrame, now: datetime
) -> DataFrame:
    """Update each patient's totals, age and gender, adding patients found only in ``claims``."""
    aggregates = {
        "total_claims": count("*"),
        "total_claim_amount": F.sum("claim_amount"),
        "high_risk_claims": count_if("high_risk_flag"),
    }
    demographic_cols = ("patient_age", "patient_gender")
    totals = claims.groupBy("patient_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        *(
            _latest_non_null(col(name)).alias(f"latest_{name}")
            for name in demographic_cols
        ),
    )
    updates = {
        **{name: zeroifnull(name) for name in aggregates},
        **{name: coalesce(f"latest_{name}", name) for name in demographic_cols},
        "last_updated": _last_updated(now),
    }
    return (
        patients.drop(*aggregates)
        .join(totals, "patient_id", "full")
        .withColumns(updates)
    )


def get_riskiest_providers(
    claims: DataFrame, providers: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top providers by mean risk score, breaking ties by descending claim count."""
    totals = claims.groupBy("provider_id").agg(*provider_aggregates())
    enriched = totals.join(
        providers.select("provider_id", "provider_name"), "provider_id", "left"
    )
    risk_order = F.round("risk_score", _SCORE_DECIMALS).desc_nulls_last()
    return top_rows(
        enriched, [risk_order, desc("total_claims"), "provider_id"], limit
    ).select(
        RANK_COL,
        "provider_id",
        "provider_name",
        "risk_score",
        "total_claims",
        "flagged_claims",
    )
