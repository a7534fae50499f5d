"""Queries that look for fraud trends and suspicious behaviour."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.plans import anomalies, trends
from claimsift.sources.catalog import read_table


def fraud_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily claim counts, flag counts and fraud rate, with a rolling 7-day rate."""
    return trends.aggregate_by_day(read_table(spark, data_dir, "warehouse_claims"))


def fraud_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly fraud by region and place of service, with a subtotal per region."""
    return trends.aggregate_by_region(read_table(spark, data_dir, "warehouse_claims"))


def fraud_trend_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fraud rate per procedure code."""
    return trends.aggregate_by_procedure(
        read_table(spark, data_dir, "warehouse_claims")
    )


def risk_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts, amounts and observed fraud by risk level."""
    return trends.aggregate_by_risk_level(
        read_table(spark, data_dir, "warehouse_claims")
    )


def provider_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each provider's mean claim amount exceeds that of its peers."""
    return anomalies.compare_providers_to_peers(
        read_table(spark, data_dir, "warehouse_claims"),
        read_table(spark, data_dir, "providers"),
    )


def provider_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a provider billed more claims than in the prior four weeks combined."""
    return anomalies.detect_volume_spikes(
        read_table(spark, data_dir, "warehouse_claims")
    )


def patient_overutilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with 10 or more claims within 30 days."""
    return anomalies.detect_overutilization(read_table(spark, data_dir, "store_claims"))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under more than one claim ID."""
    return anomalies.detect_duplicate_billing(
        read_table(spark, data_dir, "warehouse_claims")
    )


def investigation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims with open alerts into investigation cases."""
    return anomalies.group_into_cases(
        read_table(spark, data_dir, "store_claims"),
        read_table(spark, data_dir, "fraud_alerts"),
    )
