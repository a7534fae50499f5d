"""Jobs that load a saved model by name and score claims with it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift import schemas
from claimsift.functions.clock import days_between
from claimsift.functions.features import build_flag_features
from claimsift.model import releases, scoring
from claimsift.model.explanations import compute_feature_contributions
from claimsift.model.registry import DEFAULT_MODEL_NAME, SavedModel
from claimsift.model.requests import answer_requests
from claimsift.model.training_set import training_rows, compute_feature_medians
from claimsift.sources.catalog import read_path
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import create_dataframe
from claimsift.sources.versions import VERSION, VersionedFolder

log = logging.getLogger(__name__)


def score_requests(
    spark: SparkSession,
    requests: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score single and batch requests. Invalid ones return an error without failing the rest."""
    model = SavedModel(spark, model_dir, model_name).load()
    return answer_requests(read_path(spark, requests, "score_requests"), model)


def score_claim(
    spark: SparkSession,
    claim_json: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score a single claim given as a JSON object."""
    request = {"request_id": 0, "endpoint": "single", "request_body": claim_json}
    model = SavedModel(spark, model_dir, model_name).load()
    response_df = answer_requests(
        create_dataframe(spark, [request], schemas.SCORE_REQUESTS), model
    )
    return response_df.drop("request_id", "claim_index")


def score_history(
    spark: SparkSession,
    claims: str,
    predictions: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score all claims, then overwrite and return this model's predictions table.

    Each model writes to its own directory, so other models' predictions are unaffected.
    """
    model = SavedModel(spark, model_dir, model_name).load()
    scored_df = scoring.score_processed(
        read_path(spark, claims, "warehouse_claims"), model
    )
    return _overwrite_predictions(scored_df, predictions, model_name)


def score_as_released(
    spark: SparkSession,
    claims: str,
    predictions: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Write point-in-time scores, using the model version live when each claim was processed."""
    saved_model = SavedModel(spark, model_dir, model_name)
    scored_df = releases.score_point_in_time(
        read_path(spark, claims, "warehouse_claims"), saved_model
    )
    return _overwrite_predictions(scored_df, predictions, model_name)


def _overwrite_predictions(
    scored_df: DataFrame, predictions: str, model_name: str
) -> DataFrame:
    output_df = scored_df.withColumn("model_name", lit(model_name))
    target = VersionedFolder(scored_df.sparkSession, f"{predictions}/{model_name}")
    target.replace({"predictions": output_df.write})
    return target.read("predictions", output_df.schema).drop(VERSION)


def explain_scores(
    spark: SparkSession,
    store: str,
    claims: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Compute each stored claim's feature contributions relative to the training medians."""
    model = SavedModel(spark, model_dir, model_name).load()
    baseline = compute_feature_medians(
        training_rows(read_path(spark, claims, "warehouse_claims"))
    )
    delay = days_between(col("service_date"), col("submission_date"))
    stored_df = read_path(spark, store, "store_claims").withColumn(
        "days_to_submission", delay
    )
    return compute_feature_contributions(
        stored_df.withColumns(build_flag_features()), model, baseline
    )


def run_trial(
    spark: SparkSession,
    source: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    model_share: float = scoring.TRIAL_MODEL_SHARE,
) -> DataFrame:
    """A/B test the model against the rules on labelled claims and log each arm's results."""
    model = SavedModel(spark, model_dir, model_name).load()
    incoming_df = read_path(spark, source, "incoming_claims")
    trial_df = materialize(scoring.trial(incoming_df, model, model_share))
    for arm in scoring.summarize_trial(trial_df).collect():
        log.info("Trial: %s", arm.asDict())
    return trial_df
