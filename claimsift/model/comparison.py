"""Compare model training configurations on the same held-out claims."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from claimsift import schemas
from claimsift.functions.risk import FRAUD_THRESHOLD, REVIEW_THRESHOLD
from claimsift.model.registry import SavedModel
from claimsift.model.training import (
    MODEL_VERSIONS,
    TrainingConfig,
    prepare_training_data,
    train_and_save,
)
from claimsift.session import run_concurrently
from claimsift.sources.tables import create_dataframe

_COMPARISON_SCHEMA = schemas.columns(
    model_version=schemas.TEXT,
    test_rows=schemas.INTEGER,
    test_fraud=schemas.INTEGER,
    roc_auc=schemas.NUMBER,
    precision_at_50=schemas.NUMBER,
    recall_at_50=schemas.NUMBER,
    recall_at_30=schemas.NUMBER,
    is_best=schemas.BOOLEAN,
)


def compare_model_versions(
    claims: DataFrame,
    model_dir: str,
    versions: Mapping[str, TrainingConfig] = MODEL_VERSIONS,
) -> DataFrame:
    """Train each version on the same split, save it under its name, and flag the best by ROC AUC.

    Ties go to the later version.
    """
    spark = claims.sparkSession
    training_data = prepare_training_data(claims)

    def train_and_evaluate(name: str) -> dict[str, Any]:
        run = train_and_save(
            training_data, SavedModel(spark, model_dir, name), versions[name]
        )
        metrics_by_threshold = {
            row.threshold: row for row in run.evaluation().collect()
        }
        fraud_metrics = metrics_by_threshold[FRAUD_THRESHOLD.value]
        review_metrics = metrics_by_threshold[REVIEW_THRESHOLD.value]
        return {
            "model_version": name,
            "test_rows": fraud_metrics.test_rows,
            "test_fraud": fraud_metrics.test_fraud,
            "roc_auc": run.roc_auc,
            "precision_at_50": fraud_metrics.fraud_precision,
            "recall_at_50": fraud_metrics.fraud_recall,
            "recall_at_30": review_metrics.fraud_recall,
        }

    rows = run_concurrently(
        spark, [partial(train_and_evaluate, name) for name in versions]
    )
    best_row = max(reversed(rows), key=lambda row: row["roc_auc"] or 0.0)
    return create_dataframe(
        spark, [{**row, "is_best": row is best_row} for row in rows], _COMPARISON_SCHEMA
    )
