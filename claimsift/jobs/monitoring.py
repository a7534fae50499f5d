"""Daily warehouse checks. Issues are logged as warnings and do not fail the job."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.clock import default_to_now
from claimsift.plans import drift, performance, quality
from claimsift.sources.catalog import read_path
from claimsift.sources.tables import materialize_summary

log = logging.getLogger(__name__)


def check_quality(
    spark: SparkSession, claims: str, errors: str, now: datetime | None = None
) -> DataFrame:
    """Check today's claim volume and error rate, and count its high-risk claims."""
    claims_df = read_path(spark, claims, "warehouse_claims")
    errors_df = read_path(spark, errors, "processing_errors")
    report_df = materialize_summary(
        quality.run_daily_checks(claims_df, errors_df, default_to_now(now))
    )
    stats = report_df.first()
    log.info(
        "Today's claims: %d high-risk, %d normal",
        stats.high_risk_count,
        stats.normal_count,
    )
    if stats.volume_status != "OK":
        log.warning(
            "Today's volume is %s: %d claims", stats.volume_status, stats.claim_count
        )
    if stats.error_warning:
        log.warning("%.2f%% of today's messages were rejected", stats.error_rate_pct)
    return report_df


def check_drift(
    spark: SparkSession, claims: str, now: datetime | None = None
) -> DataFrame:
    """Test each model feature for drift between the baseline month and the last week."""
    claims_df = read_path(spark, claims, "warehouse_claims")
    report_df = materialize_summary(
        drift.run_drift_tests(claims_df, default_to_now(now))
    )
    for row in report_df.collect():
        level = logging.WARNING if row.drifted else logging.INFO
        log.log(
            level,
            "Drift of %s: %.4f, p = %.4f",
            row.feature,
            row.ks_statistic,
            row.p_value,
        )
    return report_df


def check_performance(
    spark: SparkSession, claims: str, now: datetime | None = None
) -> DataFrame:
    """Compare the ROC AUC of stored scores between the last week and the baseline month."""
    claims_df = read_path(spark, claims, "warehouse_claims")
    report_df = materialize_summary(
        performance.check_auc_drop(claims_df, default_to_now(now))
    )
    stats = report_df.first()
    if stats.should_retrain:
        log.warning(
            "The ROC AUC fell from %.4f to %.4f", stats.baseline_auc, stats.recent_auc
        )
    return report_df
