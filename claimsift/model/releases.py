"""Scheduled model releases and point-in-time scoring of claims."""

from collections.abc import Sequence
from datetime import datetime, time, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit
from pyspark.sql.types import StructType

from claimsift.functions.clock import Period, as_utc, timestamp_literal, utc_month_start
from claimsift.model import training
from claimsift.model.registry import SavedModel
from claimsift.model.scoring import PROCESSED_PREDICTIONS_SCHEMA, score_processed
from claimsift.operators.filters import during
from claimsift.plans.drift import data_gate
from claimsift.schemas import LABEL
from claimsift.session import run_concurrently
from claimsift.sources.tables import pad_to_schema, create_dataframe

# Monthly runs are scheduled at this time on the first day of the month.
RELEASE_TIME = time(8, tzinfo=timezone.utc)

_PROCESSING_TIME_COL = "processing_timestamp"
_RUNS_SCHEMA = (
    "training_date date, released boolean, model_version int, training_rows long,"
    " test_rows long, test_fraud long, roc_auc double, is_current boolean"
)
_MAX_CONCURRENT_RUNS = 4


def get_monthly_run_times(claims: DataFrame, until: datetime) -> list[datetime]:
    """Return the monthly run times up to ``until``, one after each month that has claims."""
    month_starts_df = claims.select(
        add_months(utc_month_start(_PROCESSING_TIME_COL), 1).alias("first")
    ).distinct()
    run_dates = month_starts_df.filter(col("first") <= as_utc(until).date()).collect()
    run_times = sorted(
        datetime.combine(run_date, RELEASE_TIME) for (run_date,) in run_dates
    )
    return [ts for ts in run_times if ts <= as_utc(until)]


def release(
    claims: DataFrame,
    saved_model: SavedModel,
    run_times: Sequence[datetime],
    config: training.TrainingConfig = training.TrainingConfig(),
) -> DataFrame:
    """Release a model for each run with enough data, and return a summary of all runs.

    Each run uses only claims processed up to its run time. Models are fitted concurrently, then
    validated and promoted in order. Runs that already have a release are skipped. A new run that
    predates the current release raises ``ValueError``, as it would rewrite the release history.
    """
    run_times = sorted(map(as_utc, run_times))
    released_times = {release.trained_at for release in saved_model.releases()}
    pending_times = [
        ts
        for ts in run_times
        if ts not in released_times and data_gate(claims, ts).first().passed
    ]
    if pending_times and released_times and pending_times[0] < max(released_times):
        raise ValueError(
            f"{saved_model.name} has a release from after {pending_times[0]}"
        )

    def fit_as_of(ts: datetime) -> training.TrainingRun:
        snapshot_df = claims.filter(col(_PROCESSING_TIME_COL) <= timestamp_literal(ts))
        return training.fit(training.prepare_training_data(snapshot_df), config)

    for start in range(0, len(pending_times), _MAX_CONCURRENT_RUNS):
        batch = pending_times[start : start + _MAX_CONCURRENT_RUNS]
        for ts, run in zip(
            batch,
            run_concurrently(
                saved_model.spark, [partial(fit_as_of, ts) for ts in batch]
            ),
        ):
            run.save(saved_model, ts)

    releases = saved_model.releases()
    releases_by_time = {release.trained_at: release for release in releases}

    def summarize_run(ts: datetime) -> dict:
        record = {
            "training_date": ts.date(),
            "released": ts in releases_by_time,
            "is_current": False,
        }
        if ts not in releases_by_time:
            return record
        metrics = saved_model.metrics(releases_by_time[ts].version)
        release_fields = {
            "test_rows": metrics["test_size"],
            "is_current": releases_by_time[ts] == releases[-1],
        }
        return record | metrics | release_fields

    return create_dataframe(
        saved_model.spark,
        map(summarize_run, run_times),
        StructType.fromDDL(_RUNS_SCHEMA),
    )


def score_point_in_time(claims: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Score each claim with the latest release strictly before it, to avoid data leakage.

    Claims with no processing timestamp or no earlier release get a null score.
    """
    releases = saved_model.releases()
    processed_at = col(_PROCESSING_TIME_COL)
    release_times = [release.trained_at for release in releases]
    has_prior_release = (
        processed_at > timestamp_literal(min(release_times))
        if release_times
        else lit(False)
    )
    unscored_df = claims.filter(
        ~has_prior_release | processed_at.isNull()
    ).withColumnRenamed(LABEL, "label")
    prediction_dfs = [pad_to_schema(unscored_df, PROCESSED_PREDICTIONS_SCHEMA)]
    for index, active_release in enumerate(releases):
        period_df = claims.filter(
            processed_at > timestamp_literal(active_release.trained_at)
        )
        if later_times := release_times[index + 1 :]:
            period_df = during(
                period_df,
                _PROCESSING_TIME_COL,
                Period(active_release.trained_at, min(later_times)),
            )
        prediction_dfs.append(
            score_processed(period_df, saved_model.load(active_release.version))
        )
    return reduce(DataFrame.unionByName, prediction_dfs)
