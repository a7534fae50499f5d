"""Classification performance metrics for stored fraud risk scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from claimsift.functions.clock import utc_date_literal, utc_week_start
from claimsift.functions.features import is_labelled
from claimsift.functions.risk import REVIEW_THRESHOLD
from claimsift.operators.classification import (
    area_under_curve,
    roc_auc,
    compute_cumulative_score_counts,
)
from claimsift.plans.drift import assign_cohorts
from claimsift.schemas import LABEL

# Retrain when ROC AUC drops by more than this fraction of the baseline AUC.
MAX_RELATIVE_DROP = 0.10


def select_labelled_scores(claims: DataFrame) -> DataFrame:
    """Filter to scored, labelled claims and rename those columns to ``score`` and ``label``."""
    labelled = claims.filter(col("fraud_risk_score").isNotNull() & is_labelled())
    return labelled.withColumnsRenamed({"fraud_risk_score": "score", LABEL: "label"})


def compute_weekly_metrics(claims: DataFrame) -> DataFrame:
    """Compute weekly ROC AUC, plus detection and false positive rates at the review threshold."""

    def review_rate(count_col: str) -> Column:
        reviewed_count = when(
            REVIEW_THRESHOLD.passed_by(col("score")), col(count_col)
        ).otherwise(0)
        return try_divide(F.sum(reviewed_count), F.sum(count_col))

    labelled = select_labelled_scores(claims).filter(
        col("processing_timestamp").isNotNull()
    )
    weekly = labelled.withColumn("week_start", utc_week_start("processing_timestamp"))
    score_counts = compute_cumulative_score_counts(weekly, ["week_start"])
    return score_counts.groupBy("week_start").agg(
        F.sum(col("fraud") + col("other")).alias("claim_count"),
        F.sum("fraud").alias("fraud_count"),
        area_under_curve().alias("roc_auc"),
        review_rate("fraud").alias("detection_rate"),
        review_rate("other").alias("false_positive_rate"),
    )


def check_auc_drop(
    claims: DataFrame, now: datetime, max_drop: float = MAX_RELATIVE_DROP
) -> DataFrame:
    """Return one row comparing the ROC AUC of the recent and baseline cohorts."""
    is_recent = col("is_recent")
    row_count = col("fraud_rows") + col("other_rows")
    cohorts = {"baseline": ~is_recent, "recent": is_recent}
    metrics = roc_auc(
        select_labelled_scores(assign_cohorts(claims, now)), ["is_recent"]
    ).agg(
        utc_date_literal(now).alias("run_date"),
        *(
            zeroifnull(F.sum(when(cond, row_count))).alias(f"{name}_rows")
            for name, cond in cohorts.items()
        ),
        *(
            F.max(when(cond, col("roc_auc"))).alias(f"{name}_auc")
            for name, cond in cohorts.items()
        ),
    )
    relative_drop = try_divide(col("baseline_auc") - col("recent_auc"), "baseline_auc")
    should_retrain = (relative_drop > max_drop).eqNullSafe(True)
    return metrics.withColumns(
        {"relative_drop": relative_drop, "should_retrain": should_retrain}
    )
