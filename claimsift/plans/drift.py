"""Feature drift detection, retraining decisions and training data volume checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    least,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from claimsift.functions.aggregates import explode_records
from claimsift.functions.clock import (
    Period,
    as_utc,
    utc_date_literal,
    shifted,
    to_utc_date,
)
from claimsift.functions.features import (
    FEATURES,
    build_flag_features,
    is_labelled_fraud,
)
from claimsift.operators.distributions import ks_estimate, ks_test, unpivot_features
from claimsift.operators.filters import during
from claimsift.operators.sliding_ks import sliding_ks_tests
from claimsift.sources.scratch import materialize

# Cohort windows as (start, end) offsets in days before now.
BASELINE_DAYS = (60, 30)
RECENT_DAYS = (7, 0)

# Minimum values per cohort to test a feature, and the p-value below which it counts as drifted.
MIN_SAMPLE_SIZE = 10
SIGNIFICANCE_LEVEL = 0.05

# Retraining requires enough rows in both cohorts, plus either drift or enough recent fraud cases.
MIN_COHORT_ROWS = 100
MIN_NEW_FRAUD = 100

# Training also requires minimum claim and fraud counts within the lookback window.
GATE_DAYS = 30
GATE_MIN_CLAIMS = 1_000
GATE_MIN_FRAUD = 50

DAILY_RUN_TIME = timedelta(hours=8)

_PROCESSING_TIME_COL = "processing_timestamp"


def assign_cohorts(claims: DataFrame, now: datetime) -> DataFrame:
    """Filter claims to the baseline and recent cohorts and add an ``is_recent`` flag."""
    baseline, recent = (
        Period(*(as_utc(now) - timedelta(days=days) for days in offsets))
        for offsets in (BASELINE_DAYS, RECENT_DAYS)
    )
    cohort_claims = during(claims, _PROCESSING_TIME_COL, baseline, recent)
    return cohort_claims.withColumn("is_recent", recent.covers(_PROCESSING_TIME_COL))


def run_drift_tests(claims: DataFrame, now: datetime) -> DataFrame:
    """Run an exact Kolmogorov-Smirnov test between the two cohorts for each feature."""
    values = unpivot_features(
        assign_cohorts(claims, now).withColumns(build_flag_features()),
        ["is_recent"],
        FEATURES,
    )
    counts = values.groupBy("feature", "value").agg(
        count_if(~col("is_recent")).alias("baseline"),
        count_if("is_recent").alias("recent"),
    )
    return _flag_drift(ks_test(counts, ["feature"]))


def _has_enough_values() -> Column:
    return least("baseline_count", "recent_count") >= MIN_SAMPLE_SIZE


def _flag_drift(test_results: DataFrame) -> DataFrame:
    return test_results.filter(_has_enough_values()).withColumn(
        "drifted", col("p_value") < SIGNIFICANCE_LEVEL
    )


def drift_estimates(
    claims: DataFrame, now: datetime, max_error: float = 0.005
) -> DataFrame:
    """Estimate each feature's KS statistic within ``max_error``, in one pass without sorting."""
    cohort_claims = assign_cohorts(claims, now).withColumns(build_flag_features())
    return ks_estimate(cohort_claims, FEATURES, "is_recent", max_error).filter(
        _has_enough_values()
    )


def decide_retraining(
    claims: DataFrame, now: datetime, test_results: DataFrame | None = None
) -> DataFrame:
    """Return one row with the retraining decision and its reason.

    Pass ``test_results`` to reuse the output of ``run_drift_tests``.
    """
    test_results = (
        run_drift_tests(claims, now) if test_results is None else test_results
    )
    sizes = (
        assign_cohorts(claims, now)
        .groupBy("is_recent")
        .agg(*_claim_counts())
        .agg(*_cohort_sizes())
    )
    drifted_count = test_results.select(count_if("drifted")).scalar()
    return _apply_retraining_rules(
        sizes.withColumns({"run_date": utc_date_literal(now), "drifted": drifted_count})
    )


def _claim_counts() -> list[Column]:
    return [count("*").alias("count"), count_if(is_labelled_fraud()).alias("frauds")]


def _cohort_sizes() -> list[Column]:
    def sum_for_cohort(column: str, in_cohort: Column) -> Column:
        return zeroifnull(F.sum(when(in_cohort, col(column))))

    is_recent = col("is_recent")
    return [
        sum_for_cohort("count", ~is_recent).alias("baseline_rows"),
        sum_for_cohort("count", is_recent).alias("recent_rows"),
        sum_for_cohort("frauds", is_recent).alias("new_fraud_cases"),
    ]


def _apply_retraining_rules(run_stats: DataFrame) -> DataFrame:
    has_enough_data = least("baseline_rows", "recent_rows") >= MIN_COHORT_ROWS
    drifted_count = zeroifnull("drifted").cast("int")
    fraud_count = col("new_fraud_cases")
    reason = when(has_enough_data & (drifted_count > 0), "Data drift detected").when(
        has_enough_data & (fraud_count >= MIN_NEW_FRAUD),
        format_string("%d new fraud cases", fraud_count),
    )
    return run_stats.select(
        "run_date",
        "baseline_rows",
        "recent_rows",
        fraud_count,
        has_enough_data.alias("enough_data"),
        when(has_enough_data, drifted_count).alias("drifted_features"),
        reason.isNotNull().alias("should_retrain"),
        reason.alias("reason"),
    )


def backtest_retraining_decisions(
    claims: DataFrame, run_time: timedelta = DAILY_RUN_TIME
) -> DataFrame:
    """Backtest ``decide_retraining`` as of ``run_time`` on each day that has claims.

    Each day has two time buckets (``moment``): an even one for the exact run timestamp and an odd
    one for the interval until the next run. All claims in a bucket belong to the same cohorts, so
    they are pre-aggregated by bucket to avoid computing each day separately.
    """
    previous_run_date = to_utc_date(shifted(_PROCESSING_TIME_COL, -run_time))
    next_run_date = to_utc_date(
        shifted(_PROCESSING_TIME_COL, timedelta(days=1, microseconds=-1) - run_time)
    )
    bucketed = claims.filter(col(_PROCESSING_TIME_COL).isNotNull()).withColumns(
        {
            "moment": unix_date(previous_run_date) + unix_date(next_run_date),
            **build_flag_features(),
        }
    )
    counts = materialize(
        bucketed.groupBy("moment", to_utc_date(_PROCESSING_TIME_COL).alias("day")).agg(
            *_claim_counts()
        )
    )
    runs = counts.select(
        col("day").alias("run_date"), (2 * unix_date("day")).alias("moment")
    )
    runs = runs.distinct()
    sizes = _explode_by_run_date(counts).groupBy("run_date").agg(*_cohort_sizes())

    test_results = sliding_ks_tests(
        unpivot_features(bucketed, ["moment"], FEATURES)
        .groupBy("moment", "feature", "value")
        .count(),
        [run.moment for run in runs.collect()],
        *((2 * start, 2 * end) for start, end in (BASELINE_DAYS, RECENT_DAYS)),
    )
    drift_counts = (
        _flag_drift(test_results)
        .groupBy("moment")
        .agg(count_if("drifted").alias("drifted"))
    )
    return _apply_retraining_rules(
        runs.join(sizes, "run_date", "left")
        .join(drift_counts, "moment", "left")
        .fillna(0)
    )


def _explode_by_run_date(bucket_counts: DataFrame) -> DataFrame:
    """Explode each row into one per ``run_date`` and cohort whose window covers its time bucket."""
    day = col("moment") / 2
    run_day_ranges = (
        {"is_recent": is_recent, "days": sequence(ceil(day) + end, floor(day) + start)}
        for is_recent, (start, end) in ((False, BASELINE_DAYS), (True, RECENT_DAYS))
    )
    exploded = bucket_counts.select("*", explode_records(run_day_ranges)).withColumn(
        "run_day", explode("days")
    )
    return exploded.withColumn(
        "run_date", date_from_unix_date(col("run_day").cast("int"))
    )


def data_gate(claims: DataFrame, now: datetime) -> DataFrame:
    """Return one row indicating whether there are enough recent claims and fraud cases to train."""
    claim_count = count("*")
    fraud_count = count_if(is_labelled_fraud())
    message = when(
        claim_count < GATE_MIN_CLAIMS,
        format_string(
            f"Not enough data to retrain. Need {GATE_MIN_CLAIMS}+, have %d", claim_count
        ),
    ).when(
        fraud_count < GATE_MIN_FRAUD,
        format_string(
            f"Not enough fraud examples. Need {GATE_MIN_FRAUD}+, have %d", fraud_count
        ),
    )
    return during(
        claims, _PROCESSING_TIME_COL, Period.last(timedelta(days=GATE_DAYS), now)
    ).agg(
        utc_date_literal(now).alias("run_date"),
        claim_count.alias("total_claims"),
        fraud_count.alias("fraud_claims"),
        message.isNull().alias("passed"),
        message.alias("message"),
    )
