"""Monitoring the warehouse: is data arriving, how fast, and how much of it is broken?"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from claimsift import schemas
from claimsift.functions.aggregates import approximate_quantiles, explode_records
from claimsift.functions.clock import (
    Period,
    utc_date_literal,
    time_between,
    timestamp_literal,
    to_utc_date,
    utc_week_start,
)
from claimsift.functions.text import is_placeholder
from claimsift.operators.filters import during
from claimsift.operators.joins import join_lookup
from claimsift.operators.ranking import RANK_COL, descending, rank_all, top_rows
from claimsift.plans.messages import UNKNOWN_CLAIM_ID
from claimsift.schemas import LABEL
from claimsift.sources.scratch import materialize

# A day with fewer claims, or a higher percentage of errors, draws a warning.
LOW_VOLUME_THRESHOLD = 10
MAX_ERROR_RATE_PCT = 5

LATENCY_TARGET_SECONDS = 30

# Distinct counts use sketches with 2 ** 15 registers, whose standard error is 0.6%.
_SKETCH_BITS = 15
_SECOND = timedelta(seconds=1)
_MINUTE = timedelta(minutes=1)
_PROCESSING_TIME_COL = "processing_timestamp"
_DAILY_COUNT_COLS = ("claim_count", "error_count", "high_risk_count")


def run_daily_checks(claims: DataFrame, errors: DataFrame, now: datetime) -> DataFrame:
    """One row with today's volume, error rate and high-risk claims, even without any data."""
    today = Period.today(now)
    counts = _compute_daily_counts(
        during(claims, _PROCESSING_TIME_COL, today),
        during(errors, "error_timestamp", today),
    )
    one_row = counts.agg(*(F.sum(name).alias(name) for name in _DAILY_COUNT_COLS))
    return _apply_quality_thresholds(
        one_row.withColumn("report_date", utc_date_literal(now))
    )


def backfill_daily_checks(claims: DataFrame, errors: DataFrame) -> DataFrame:
    """The daily checks for each day from the first to the last of the history, empty days too."""
    counts = materialize(_compute_daily_counts(claims, errors))
    days = sequence(F.min("report_date"), F.max("report_date"))
    calendar = counts.select(explode(days).alias("report_date"))
    return _apply_quality_thresholds(calendar.join(counts, "report_date", "left"))


def _compute_daily_counts(claims: DataFrame, errors: DataFrame) -> DataFrame:
    accepted = claims.select(
        _PROCESSING_TIME_COL, lit(True).alias("is_claim"), "high_risk_flag"
    )
    rejected = errors.select("error_timestamp", lit(False), lit(False))
    return (
        accepted.union(rejected)
        .groupBy(to_utc_date(_PROCESSING_TIME_COL).alias("report_date"))
        .agg(
            count_if("is_claim").alias("claim_count"),
            count_if(~col("is_claim")).alias("error_count"),
            count_if("high_risk_flag").alias("high_risk_count"),
        )
    )


def _apply_quality_thresholds(counts: DataFrame) -> DataFrame:
    claims, errors, high_risk = map(col, _DAILY_COUNT_COLS)
    volume = (
        when(claims == 0, "NO_DATA")
        .when(claims < LOW_VOLUME_THRESHOLD, "LOW")
        .otherwise("OK")
    )
    error_rate = when(claims > 0, 100 * errors / (errors + claims))
    return counts.fillna(0, list(_DAILY_COUNT_COLS)).select(
        "report_date",
        claims,
        volume.alias("volume_status"),
        errors,
        error_rate.alias("error_rate_pct"),
        (error_rate > MAX_ERROR_RATE_PCT).eqNullSafe(True).alias("error_warning"),
        high_risk,
        (claims - high_risk).alias("normal_count"),
    )


def count_todays_errors(errors: DataFrame, now: datetime) -> DataFrame:
    """Today's error texts, most frequent first. They quote bad values, so there can be many."""
    today = during(errors, "error_timestamp", Period.today(now))
    counts = today.groupBy("error").agg(count("*").alias("error_count"))
    return rank_all(counts, descending("error_count", "error"))


def compute_label_distribution(claims: DataFrame) -> DataFrame:
    """The claims of each label, and their percentage of all claims."""
    # In decimals, as a double can fall just short of a half that should be rounded up.
    percentage = col("claim_count").cast("decimal(20,0)") * 100 / col("total_claims")
    return (
        claims.groupBy(LABEL)
        .agg(count("*").alias("claim_count"))
        .withColumn("total_claims", claims.select(count("*")).scalar())
        .withColumn("percentage", F.round(percentage, 2).cast("double"))
    )


def profile_missing_values(claims: DataFrame) -> DataFrame:
    """The nulls, and the stand-ins and empty lists, in each column of the claims table."""

    def blanks(column: StructField) -> Column:
        if isinstance(column.dataType, StringType):
            return count_if(is_placeholder(col(column.name)))
        if isinstance(column.dataType, ArrayType):
            return count_if(array_size(column.name) == 0)
        return lit(0).cast("bigint")

    profiles = (
        {
            "column_name": column.name,
            "row_count": count("*"),
            "null_count": count_if(isnull(column.name)),
            "blank_count": blanks(column),
        }
        for column in schemas.CLAIMS
    )
    share = try_divide(col("null_count") + col("blank_count"), "row_count")
    return claims.select(explode_records(profiles)).withColumn("missing_share", share)


def get_latest_arrivals(claims: DataFrame, limit: int = 20) -> DataFrame:
    """The claims that senders handed in most recently."""
    shown = ("claim_id", "claim_amount", "patient_age", LABEL)
    return top_rows(
        claims.select(*shown, "ingest_ts"), descending("ingest_ts", *shown), limit
    )


def processed_today(claims: DataFrame, now: datetime, limit: int = 100) -> DataFrame:
    """Today's most recently processed claims with their risk."""
    shown = (*schemas.CLAIM_NON_NULL_COLUMNS, "fraud_risk_score", "high_risk_flag")
    today = during(claims, _PROCESSING_TIME_COL, Period.today(now)).select(
        *shown, _PROCESSING_TIME_COL
    )
    return top_rows(today, descending(_PROCESSING_TIME_COL, *shown), limit)


def get_recently_processed(
    claims: DataFrame, now: datetime, minutes: int, limit: int = 10
) -> DataFrame:
    """The latest claims of the last ``minutes`` with their age, and how many there were in all."""
    shown = ("claim_id", "claim_amount", "patient_age", "claim_status")
    window = during(claims, _PROCESSING_TIME_COL, Period.last(minutes * _MINUTE, now))
    return top_rows(window, descending(_PROCESSING_TIME_COL, *shown), limit).select(
        lit(minutes).alias("window_minutes"),
        *shown,
        _PROCESSING_TIME_COL,
        floor(
            time_between(_PROCESSING_TIME_COL, timestamp_literal(now), _MINUTE)
        ).alias("minutes_ago"),
        floor(
            time_between(_PROCESSING_TIME_COL, timestamp_literal(now), _SECOND)
        ).alias("seconds_ago"),
        window.select(count("*")).scalar().alias("window_rows"),
        RANK_COL,
    )


def track_error_recovery(errors: DataFrame, claims: DataFrame) -> DataFrame:
    """For each rejected claim: its errors, and whether and when it reached the warehouse after."""
    failures = (
        errors.filter(col("claim_id") != UNKNOWN_CLAIM_ID)
        .groupBy("claim_id")
        .agg(
            count("*").alias("error_count"),
            F.min("error_timestamp").alias("first_error_ts"),
            F.max("error_timestamp").alias("last_error_ts"),
        )
    )
    # Once their true size is known, few failures are broadcast and the claims need no shuffle.
    failures = materialize(failures)
    returns = (
        join_lookup(
            claims.select("claim_id", _PROCESSING_TIME_COL), failures, ["claim_id"]
        )
        .filter(col(_PROCESSING_TIME_COL) > col("first_error_ts"))
        .groupBy("claim_id")
        .agg(F.min(_PROCESSING_TIME_COL).alias("recovered_ts"))
    )
    return failures.join(returns, "claim_id", "left").select(
        *failures.columns,
        col("recovered_ts").isNotNull().alias("recovered"),
        "recovered_ts",
        floor(time_between("first_error_ts", "recovered_ts", _SECOND)).alias(
            "seconds_to_recover"
        ),
    )


def compute_daily_latency(claims: DataFrame) -> DataFrame:
    """Per day: the seconds from hand-in to processing, and how many claims missed the target."""
    latency = time_between("ingest_ts", _PROCESSING_TIME_COL, _SECOND)
    timed = claims.filter(
        col("ingest_ts").isNotNull() & col(_PROCESSING_TIME_COL).isNotNull()
    )
    return timed.groupBy(to_utc_date(_PROCESSING_TIME_COL).alias("report_date")).agg(
        count("*").alias("claim_count"),
        count_if(latency >= LATENCY_TARGET_SECONDS).alias("slow_count"),
        F.max(latency).alias("max_seconds"),
        *approximate_quantiles(
            latency, p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99
        ),
    )


def distinct_counts(claims: DataFrame) -> DataFrame:
    """Estimated distinct claims, patients and providers per week, and overall under a null week.

    The overall row merges the weekly sketches, so the claims are read once.
    """
    ids = {
        f"distinct_{noun}s": f"{noun}_id" for noun in ("claim", "patient", "provider")
    }

    def estimate(name: str) -> Column:
        merged = hll_union_agg(name)
        # A sketch that was never merged with another estimates from the order of its input.
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    # The ids are hashed because the sketch would skip an empty one.
    sketches = [
        hll_sketch_agg(xxhash64(key), _SKETCH_BITS).alias(name)
        for name, key in ids.items()
    ]
    weeks = materialize(
        claims.filter(col(_PROCESSING_TIME_COL).isNotNull())
        .groupBy(utc_week_start(_PROCESSING_TIME_COL).alias("week_start"))
        .agg(count("*").alias("row_count"), *sketches)
    )
    counts = [zeroifnull(F.sum("row_count")).alias("row_count"), *map(estimate, ids)]
    overall = weeks.agg(*counts)
    return (
        weeks.groupBy("week_start")
        .agg(*counts)
        .unionByName(overall, allowMissingColumns=True)
    )
