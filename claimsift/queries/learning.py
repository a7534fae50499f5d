"""Queries that build the training set, train the fraud model and score with it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.jobs import scoring as scoring_jobs
from claimsift.jobs import training as training_jobs
from claimsift.model import requests, scoring, training, training_set
from claimsift.model.registry import SavedModel
from claimsift.model.training_set import SEED, TARGET
from claimsift.operators.sampling import draw_fixed_size_samples
from claimsift.plans.track_records import with_history_features
from claimsift.queries.defaults import REPORT_TIME
from claimsift.queries.workspace import get_or_train_model, model_folder
from claimsift.sources.catalog import read_table, table_path
from claimsift.sources.scratch import new_folder

SAMPLE_SIZES = (5_000, 20_000, 50_000)

_MONTHLY_MODEL_NAME = "monthly-forest"
_OUTPUT_COLS = ("claim_id", "claim_amount", "processing_timestamp", TARGET)


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_claims")


def _claims_path(data_dir: str) -> str:
    return table_path(data_dir, "warehouse_claims")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set.training_rows(_claims(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for labelled claims, imputing missing delays with the median."""
    return training_set.impute_missing(_rows(spark, data_dir))


def claim_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time provider and patient features from the history before each claim."""
    return with_history_features(_claims(spark, data_dir))


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, sums, means and medians of the training rows before imputation."""
    return training_set.profile_features(_rows(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the numeric features for fraud and non-fraud claims."""
    return training_set.compute_quantiles_by_class(_rows(spark, data_dir))


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible random samples of the training rows in three sizes, for quick runs."""
    return draw_fixed_size_samples(
        _rows(spark, data_dir).select(*_OUTPUT_COLS), SAMPLE_SIZES, SEED
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to the train or holdout split."""
    return training_set.split(_rows(spark, data_dir)).select(
        *_OUTPUT_COLS, "split_name"
    )


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud claim's five nearest neighbours among the other fraud claims."""
    return training_set.find_similar_frauds(training_features(spark, data_dir))


def fraud_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each fraud claim's five nearest fraud neighbours, within 2x the exact distance."""
    return training_set.find_similar_frauds(
        training_features(spark, data_dir), reach=0.5
    )


def balance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training set with synthetic rows to balance the classes."""
    return training_set.balance_classes(training_features(spark, data_dir))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model, and report its holdout metrics at both thresholds."""
    return training_jobs.train(
        spark, _claims_path(data_dir), model_folder(spark, data_dir)
    )


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, and compare holdout scores before and after reloading."""
    saved_model = SavedModel(spark, model_folder(spark, data_dir))
    return training.compare_reloaded_scores(
        training.train(_claims(spark, data_dir), saved_model), saved_model
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline, class-weighted and oversampled forests on the same holdout set."""
    model_dir = new_folder(spark, "model-versions")
    return training_jobs.compare_versions(spark, _claims_path(data_dir), model_dir)


def retrain_on_drift(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run the daily retraining job, and report whether it replaced the model and why."""
    return training_jobs.retrain(
        spark, _claims_path(data_dir), model_folder(spark, data_dir), now
    )


def monthly_model_releases(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run monthly training, and report each run's release status and holdout metrics."""
    paths = _claims_path(data_dir), model_folder(spark, data_dir)
    return training_jobs.release_monthly(spark, *paths, now, _MONTHLY_MODEL_NAME)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by importance."""
    return training.rank_feature_importances(get_or_train_model(spark, data_dir).load())


def scoring_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model features for each claim in each scoring request."""
    return requests.extract_request_features(
        read_table(spark, data_dir, "score_requests")
    )


def score_claim_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's response to each scoring request."""
    saved_model = get_or_train_model(spark, data_dir)
    requests_path = table_path(data_dir, "score_requests")
    return scoring_jobs.score_requests(
        spark, requests_path, saved_model.model_dir, saved_model.name
    )


def score_warehouse_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all warehouse claims with the saved model and return the predictions table."""
    saved_model = get_or_train_model(spark, data_dir)
    target_path = new_folder(spark, "predictions")
    predictions = scoring_jobs.score_history(
        spark,
        _claims_path(data_dir),
        target_path,
        saved_model.model_dir,
        saved_model.name,
    )
    return predictions.drop("model_name", *scoring.LINEAGE_FIELDS)


def prediction_lineage(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Score each warehouse row with the monthly model release that was live at the time."""
    monthly_model_releases(spark, data_dir, now)
    paths = new_folder(spark, "predictions"), model_folder(spark, data_dir)
    scored = scoring_jobs.score_as_released(
        spark, _claims_path(data_dir), *paths, _MONTHLY_MODEL_NAME
    )
    return scored.drop("model_name")


def explain_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each stored claim's score, relative to a typical claim."""
    saved_model = get_or_train_model(spark, data_dir)
    store_path = table_path(data_dir, "store_claims")
    return scoring_jobs.explain_scores(
        spark, store_path, _claims_path(data_dir), saved_model.model_dir
    )


def model_vs_rules_trial(
    spark: SparkSession, data_dir: str, model_share: float = scoring.TRIAL_MODEL_SHARE
) -> DataFrame:
    """Run an A/B test of the saved model against the rules on labelled incoming claims."""
    saved_model = get_or_train_model(spark, data_dir)
    source_path = table_path(data_dir, "incoming_claims")
    return scoring_jobs.run_trial(
        spark, source_path, saved_model.model_dir, saved_model.name, model_share
    )


def trial_arm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, precision and recall of the A/B test's model and rules arms."""
    incoming = read_table(spark, data_dir, "incoming_claims")
    return scoring.summarize_trial(
        scoring.trial(incoming, get_or_train_model(spark, data_dir).load())
    )
