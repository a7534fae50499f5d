"""Jobs that train, retrain and release the fraud model."""

import logging
from datetime import datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from claimsift import schemas
from claimsift.functions.clock import default_to_now
from claimsift.jobs.monitoring import check_drift
from claimsift.model import releases, training
from claimsift.model.comparison import compare_model_versions
from claimsift.model.registry import DEFAULT_MODEL_NAME, SavedModel
from claimsift.plans import drift
from claimsift.sources.catalog import read_path
from claimsift.sources.tables import create_dataframe

log = logging.getLogger(__name__)

Version = Literal["v1", "v2", "v3"]

_RETRAIN_RESULT_SCHEMA = schemas.columns(
    run_date=schemas.DATE,
    outcome=schemas.TEXT,
    reason=schemas.TEXT,
    gate_message=schemas.TEXT,
    training_rows=schemas.INTEGER,
    roc_auc=schemas.NUMBER,
    model_valid=schemas.BOOLEAN,
)


def train(
    spark: SparkSession,
    claims: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    version: Version = training.PRODUCTION_VERSION,
    sample_rows: int | None = None,
) -> DataFrame:
    """Train and save the fraud model, and return its holdout metrics at both thresholds.

    Trains on all usable claims, or on a random sample of ``sample_rows`` for a quick run.
    """
    data = training.prepare_training_data(
        read_path(spark, claims, "warehouse_claims"), sample_rows
    )
    target = SavedModel(spark, model_dir, model_name)
    return training.train_and_save(
        data, target, training.MODEL_VERSIONS[version]
    ).evaluation()


def retrain(
    spark: SparkSession,
    claims: str,
    model_dir: str,
    now: datetime | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    version: Version = training.PRODUCTION_VERSION,
) -> DataFrame:
    """Retrain the model if needed and the data quality gate passes, and report the outcome.

    The ``outcome`` is skipped, gate_failed or retrained; only the last replaces the saved model.
    """
    now = default_to_now(now)
    claims_df = read_path(spark, claims, "warehouse_claims")
    decision = drift.decide_retraining(
        claims_df, now, check_drift(spark, claims, now)
    ).first()

    def report_outcome(outcome: str, **details: object) -> DataFrame:
        record = {
            "run_date": decision.run_date,
            "outcome": outcome,
            "reason": decision.reason,
        }
        log.info("Retraining: %s", record | details)
        return create_dataframe(spark, [record | details], _RETRAIN_RESULT_SCHEMA)

    if not decision.should_retrain:
        return report_outcome("skipped")
    gate_result = drift.data_gate(claims_df, now).first()
    if not gate_result.passed:
        return report_outcome("gate_failed", gate_message=gate_result.message)
    target = SavedModel(spark, model_dir, model_name)
    run = training.train(claims_df, target, training.MODEL_VERSIONS[version], now)
    return report_outcome(
        "retrained",
        training_rows=run.data.row_count,
        roc_auc=run.roc_auc,
        model_valid=True,
    )


def release_model(
    spark: SparkSession,
    claims: str,
    model_dir: str,
    now: datetime | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Train, validate and release a model on the claims processed so far, if there are enough."""
    saved_model = SavedModel(spark, model_dir, model_name)
    return releases.release(
        read_path(spark, claims, "warehouse_claims"), saved_model, [default_to_now(now)]
    )


def release_monthly(
    spark: SparkSession,
    claims: str,
    model_dir: str,
    now: datetime | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Backfill pending monthly releases, training each on the claims as of its run time."""
    claims_df = read_path(spark, claims, "warehouse_claims")
    run_times = releases.get_monthly_run_times(claims_df, default_to_now(now))
    return releases.release(
        claims_df, SavedModel(spark, model_dir, model_name), run_times
    )


def compare_versions(spark: SparkSession, claims: str, model_dir: str) -> DataFrame:
    """Train and save unweighted, class-weighted and oversampled random forests; report the best."""
    return compare_model_versions(
        read_path(spark, claims, "warehouse_claims"), model_dir
    )


def validate_model(
    spark: SparkSession, model_dir: str, model_name: str = DEFAULT_MODEL_NAME
) -> dict[str, Any]:
    """Fail unless the saved model loads and can score any claim; return its recorded metrics."""
    saved_model = SavedModel(spark, model_dir, model_name)
    saved_model.validate()
    return saved_model.metrics()
