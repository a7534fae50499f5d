"""Operational store lookups for investigating a claim, patient or provider."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.ranking import RANK_COL
from claimsift.plans import lookups
from claimsift.plans.lookups import PAGE_SIZE
from claimsift.sources.catalog import read_path


def _claims(spark: SparkSession, store: str) -> DataFrame:
    return read_path(spark, store, "store_claims")


def show_claim(spark: SparkSession, store: str, claim_id: str) -> DataFrame:
    """Look up a stored claim by ID."""
    return lookups.find_claim(_claims(spark, store), claim_id)


def show_patient(
    spark: SparkSession, store: str, patient_id: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return a patient's most recent claims."""
    return lookups.get_patient_history(
        _claims(spark, store), patient_id, limit
    ).orderBy(RANK_COL)


def show_provider(spark: SparkSession, store: str, provider_id: str) -> DataFrame:
    """Return all claims for a provider, latest submission first."""
    return lookups.get_provider_history(_claims(spark, store), provider_id).orderBy(
        RANK_COL
    )


def show_queue(spark: SparkSession, store: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the flagged claims to investigate, highest risk first."""
    return lookups.get_riskiest_flagged_claims(_claims(spark, store), limit).orderBy(
        RANK_COL
    )


def show_open_alerts(
    spark: SparkSession, alerts: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the most recent open alerts."""
    return lookups.get_latest_open_alerts(
        read_path(spark, alerts, "fraud_alerts"), limit
    ).orderBy(RANK_COL)


def show_claim_alerts(
    spark: SparkSession, alerts: str, store: str, claim_id: str
) -> DataFrame:
    """Return all alerts for a claim, newest first."""
    alerts_df = read_path(spark, alerts, "fraud_alerts")
    return lookups.get_alert_history(
        alerts_df, _claims(spark, store), claim_id
    ).orderBy(RANK_COL)
