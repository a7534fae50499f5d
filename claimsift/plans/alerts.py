"""Fraud alert lifecycle: creation from requests or model scores, review and resolution."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimsift import schemas
from claimsift.functions.clock import time_between, timestamp_literal, shifted
from claimsift.functions.draws import deterministic_id
from claimsift.functions.risk import FRAUD_THRESHOLD, review_queue, risk_level
from claimsift.operators.constraints import TableConstraints, validate_inserts
from claimsift.operators.cumulative import compute_exact_medians
from claimsift.operators.joins import join_lookup
from claimsift.operators.ranking import first_per_group
from claimsift.sources.tables import pad_to_schema

SCORE_ALERT = "MODEL_SCORE"
REVIEW_DEADLINE = timedelta(hours=24)

# Constraints on the alerts table. Lengths are in characters.
ALERT_CONSTRAINTS = TableConstraints(
    key="alert_id",
    required=("alert_id", "claim_id", "alert_type", "severity"),
    max_lengths={
        "alert_id": 36,
        "claim_id": 36,
        "alert_type": 50,
        "severity": 20,
        "reason": 500,
    },
)


def is_open() -> Column:
    """Whether an alert awaits investigation. A null ``investigated`` is neither open nor closed."""
    return ~col("investigated")


def is_creation() -> Column:
    """Whether a request creates a new alert."""
    return col("request_type") == "CREATE"


def is_resolution() -> Column:
    """Whether a request closes an alert with a resolution."""
    return (col("request_type") == "RESOLVE") & col("resolution").isNotNull()


def _as_open_alerts(df: DataFrame, updated_at: Column) -> DataFrame:
    alerts = df.select(
        "alert_id",
        "claim_id",
        "alert_timestamp",
        "alert_type",
        "severity",
        zeroifnull("fraud_score").alias("fraud_score"),
        coalesce("reason", lit("")).alias("reason"),
        lit(False).alias("investigated"),
        updated_at.alias("last_updated"),
    )
    return pad_to_schema(alerts, schemas.ALERTS)


def validate_creations(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate and validate creation requests, adding a rejection reason to invalid ones."""
    create_requests = requests.filter(is_creation()).distinct()
    return validate_inserts(
        create_requests, alerts, ALERT_CONSTRAINTS, ["request_ts", "request_id"]
    )


def build_requested_alerts(create_requests: DataFrame, now: datetime) -> DataFrame:
    """Build open alerts from accepted creation requests."""
    new_alerts = create_requests.withColumnRenamed("request_ts", "alert_timestamp")
    return _as_open_alerts(new_alerts, timestamp_literal(now))


def apply_resolutions(resolutions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Apply each alert's latest resolution if newer than ``last_updated``; return changed rows."""
    latest = first_per_group(
        resolutions, ["alert_id"], [desc("request_ts"), desc("request_id")]
    )
    resolution_cols = ("investigator_id", "resolution")
    resolved_at = col("request_ts")
    return (
        alerts.drop(*resolution_cols)
        .join(latest.select("alert_id", resolved_at, *resolution_cols), "alert_id")
        .filter(resolved_at > col("last_updated"))
        .withColumns(
            {
                "investigated": lit(True),
                "resolution_timestamp": resolved_at,
                "last_updated": resolved_at,
            }
        )
    )


def find_unmatched_resolutions(resolutions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the distinct resolutions that match no existing alert, with a rejection reason."""
    unmatched = join_lookup(
        resolutions, alerts.select("alert_id"), ["alert_id"], "left_anti"
    ).distinct()
    return unmatched.withColumn(schemas.REJECTION_REASON, lit("alert_id is not stored"))


def score_alert_id(source_id_col: str) -> Column:
    """Derive a deterministic score alert ID from the claim or message ID in ``source_id_col``."""
    return deterministic_id(f"{SCORE_ALERT}/{source_id_col}", source_id_col)


def build_score_alerts(
    scored: DataFrame, source_id_col: str, raised_at: Column
) -> DataFrame:
    """Build an alert per row above the fraud threshold, deriving its ID from ``source_id_col``."""
    score = col("fraud_score")
    alert_cols = {
        "alert_id": score_alert_id(source_id_col),
        "alert_timestamp": raised_at,
        "alert_type": lit(SCORE_ALERT),
        "severity": risk_level(score),
        "reason": format_string(
            f"Fraud score %s is above {FRAUD_THRESHOLD.value}", score
        ),
    }
    flagged = scored.filter(FRAUD_THRESHOLD.passed_by(score))
    return _as_open_alerts(flagged.withColumns(alert_cols), raised_at)


def build_missing_score_alerts(
    claims: DataFrame, alerts: DataFrame, now: datetime
) -> DataFrame:
    """Backfill score alerts for stored claims above the fraud threshold that never had one."""
    alerted_ids = (
        alerts.filter(col("alert_type") == SCORE_ALERT).select("claim_id").distinct()
    )
    scored = claims.select("claim_id", col("fraud_risk_score").alias("fraud_score"))
    return build_score_alerts(
        scored.join(alerted_ids, "claim_id", "left_anti"),
        "claim_id",
        timestamp_literal(now),
    )


def resolution_sort_key() -> Column:
    """Return a resolution as a struct that sorts earliest first."""
    return struct("request_ts", "request_id", "resolution")


def turnaround(alerts: DataFrame) -> DataFrame:
    """Classify each alert's review timeliness from ``created_at`` and its ``verdict`` struct."""
    resolved_at = col("verdict.request_ts")
    timeliness = (
        when(resolved_at.isNull(), "open")
        .when(resolved_at <= shifted("created_at", REVIEW_DEADLINE), "in_time")
        .otherwise("late")
    )
    return alerts.select(
        "alert_id",
        "created_at",
        resolved_at.alias("resolved_at"),
        "verdict.resolution",
        timeliness.alias("turnaround"),
    )


def triage_claims(claims: DataFrame) -> DataFrame:
    """Assign each claim a review queue and due time based on its score."""
    queue = review_queue(col("fraud_risk_score"))
    due_at = when(queue == "immediate", col("processing_timestamp")).when(
        queue == "within_24h", shifted("processing_timestamp", REVIEW_DEADLINE)
    )
    return claims.select(
        "claim_id",
        "fraud_risk_score",
        queue.alias("review_queue"),
        due_at.alias("review_due"),
    )


def summarize_alert_handling(alerts: DataFrame, now: datetime) -> DataFrame:
    """Report backlog, overdue count, confirmed rate and median hours to close by type and severity."""
    keys = ["alert_type", "severity"]
    is_closed = col("investigated")
    is_overdue = is_open() & (
        shifted("alert_timestamp", REVIEW_DEADLINE) < timestamp_literal(now)
    )
    is_confirmed = is_closed & (col("resolution") == "CONFIRMED")
    counts = alerts.groupBy(*keys).agg(
        count("*").alias("alert_count"),
        count_if(is_open()).alias("open_count"),
        count_if(is_closed).alias("closed_count"),
        count_if(is_overdue).alias("overdue_count"),
        try_divide(count_if(is_confirmed), count_if(is_closed)).alias(
            "confirmed_share"
        ),
    )
    hours = time_between("alert_timestamp", "resolution_timestamp", timedelta(hours=1))
    medians = compute_exact_medians(
        alerts.filter(is_closed).withColumn("hours", hours), keys, "hours"
    )
    return join_lookup(
        counts, medians.withColumnRenamed("median", "median_hours"), keys, "left"
    )
