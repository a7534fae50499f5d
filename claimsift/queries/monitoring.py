"""Queries that monitor warehouse data quality, stored score performance and feature drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.jobs.monitoring import check_drift, check_performance, check_quality
from claimsift.operators import classification
from claimsift.plans import drift, performance, quality
from claimsift.queries.defaults import REPORT_TIME
from claimsift.sources.catalog import read_table, table_path


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_claims")


def _read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processing_errors")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.select_labelled_scores(_claims(spark, data_dir))


def daily_quality_checks(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report today's claim volume, error rate and high-risk claims, with warnings."""
    claims_path = table_path(data_dir, "warehouse_claims")
    return check_quality(
        spark, claims_path, table_path(data_dir, "processing_errors"), now
    )


def quality_checks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily quality checks over the full history."""
    return quality.backfill_daily_checks(
        _claims(spark, data_dir), _read_errors(spark, data_dir)
    )


def error_breakdown(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count today's errors by error message."""
    return quality.count_todays_errors(_read_errors(spark, data_dir), now)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of claims with each fraud label."""
    return quality.compute_label_distribution(_claims(spark, data_dir))


def claims_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the claims table."""
    return quality.profile_missing_values(_claims(spark, data_dir))


def newest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently submitted claims."""
    return quality.get_latest_arrivals(_claims(spark, data_dir))


def recent_claims(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 10 latest claims in each of two windows: the last hour and the last 5 minutes."""
    claims = _claims(spark, data_dir)
    last_hour, last_five_minutes = (
        quality.get_recently_processed(claims, now, minutes) for minutes in (60, 5)
    )
    return last_hour.union(last_five_minutes)


def todays_claims(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return today's 100 most recently processed claims."""
    return quality.processed_today(_claims(spark, data_dir), now)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected claims later reached the warehouse, and their time to recovery."""
    return quality.track_error_recovery(
        _read_errors(spark, data_dir), _claims(spark, data_dir)
    )


def processing_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the latency from submission to processing."""
    return quality.compute_daily_latency(_claims(spark, data_dir))


def dashboard_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claim, patient and provider counts, per week and overall."""
    return quality.distinct_counts(_claims(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored score's confusion matrix at the fraud and review thresholds."""
    return classification.confusion_matrix(
        classification.count_outcomes(_read_labelled_scores(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored score's precision, recall, F1 and accuracy at both thresholds."""
    outcomes = classification.count_outcomes(_read_labelled_scores(spark, data_dir))
    return classification.classification_report(outcomes)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored score's exact area under the ROC curve."""
    return classification.roc_auc(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fraud detection and its cost at every possible threshold on the stored score."""
    return classification.threshold_sweep(_read_labelled_scores(spark, data_dir))


def weekly_score_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored score's weekly ROC AUC, detection rate and false positives."""
    return performance.compute_weekly_metrics(_claims(spark, data_dir))


def performance_drop_check(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check whether the stored score's recent ROC AUC has dropped enough to require retraining."""
    return check_performance(spark, table_path(data_dir, "warehouse_claims"), now)


def feature_drift(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Test each feature for drift between the baseline month and the last week."""
    return check_drift(spark, table_path(data_dir, "warehouse_claims"), now)


def feature_drift_approx(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate each feature's drift statistic to within 0.005 using sketches."""
    return drift.drift_estimates(_claims(spark, data_dir), now)


def retrain_decision(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Decide whether drift or new fraud cases require retraining."""
    return drift.decide_retraining(_claims(spark, data_dir), now)


def retrain_decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the retraining decision for each day of the history."""
    return drift.backtest_retraining_decisions(_claims(spark, data_dir))


def training_data_gate(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check whether the last 30 days contain enough claims and fraud cases to retrain."""
    return drift.data_gate(_claims(spark, data_dir), now)
