"""Queries that replay a table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from claimsift import schemas
from claimsift.jobs import streams as jobs
from claimsift.model.scoring import LINEAGE_FIELDS
from claimsift.plans.store import with_code_lists
from claimsift.queries.workspace import copy_store, get_or_train_model
from claimsift.sources.catalog import table_path
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import claims_table, errors_table
from claimsift.sources.scratch import new_folder
from claimsift.streaming import dashboards, scoring


def _new_stream_paths(spark: SparkSession, *table_names: str) -> dict[str, str]:
    """Return new output and checkpoint paths for a stream, keyed by the job's parameter names."""
    base_dir = new_folder(spark, "stream")
    return {name: f"{base_dir}/{name}" for name in (*table_names, "checkpoint")}


def ingest_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the messages and return the claims table."""
    paths = _new_stream_paths(spark, "claims", "errors")
    jobs.ingest(spark, table_path(data_dir, "claim_messages"), **paths)
    return claims_table(spark, paths["claims"]).read()


def ingest_dead_letters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the messages and return the error table."""
    paths = _new_stream_paths(spark, "claims", "errors")
    jobs.ingest(spark, table_path(data_dir, "claim_messages"), **paths)
    return errors_table(spark, paths["errors"]).read()


def dedup_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of incoming claims by claim ID."""
    paths = _new_stream_paths(spark, "target")
    jobs.pass_new_claims(spark, table_path(data_dir, "incoming_claims"), **paths)
    deduped = spark.read.schema(schemas.INCOMING_CLAIMS).parquet(paths["target"])
    return deduped.select(
        "claim_id", "patient_id", "provider_id", "claim_amount", "ingest_ts"
    )


def store_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the operational store and return the new claims with their codes."""
    paths = {"store": copy_store(spark, data_dir), **_new_stream_paths(spark, "errors")}
    store = ClaimStore(spark, paths["store"])
    initial_version = store.version()
    jobs.feed_store(spark, table_path(data_dir, "claim_messages"), **paths)
    new_claims = with_code_lists(store.read(after_version=initial_version))
    return new_claims.filter("stream_id IS NOT NULL").select(
        "claim_id",
        "patient_id",
        "provider_id",
        "claim_amount",
        "claim_status",
        "processing_timestamp",
        "fraud_risk_score",
        "high_risk_flag",
        *schemas.CODE_ARRAY_COLUMNS,
    )


def score_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of incoming claims with the saved model and return the predictions."""
    paths = _new_stream_paths(spark, "predictions")
    paths["model_dir"] = get_or_train_model(spark, data_dir).model_dir
    jobs.score_arrivals(spark, table_path(data_dir, "incoming_claims"), **paths)
    return (
        spark.read.schema(scoring.CLAIM_PREDICTIONS)
        .parquet(paths["predictions"])
        .drop(*LINEAGE_FIELDS)
    )


def claims_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline and return each valid message's score and any alert."""
    paths = _new_stream_paths(spark, "claims", "errors", "predictions", "alerts")
    paths["model_dir"] = get_or_train_model(spark, data_dir).model_dir
    jobs.ingest_and_alert(spark, table_path(data_dir, "claim_messages"), **paths)
    return (
        scoring.predictions_table(spark, paths["predictions"])
        .read()
        .drop(*LINEAGE_FIELDS)
    )


def minute_counts_stream(
    spark: SparkSession, data_dir: str, seconds: int = dashboards.WINDOW_SECONDS
) -> DataFrame:
    """Count accepted, rejected and high-risk deliveries per window (one minute by default)."""
    paths = _new_stream_paths(spark, "counts")
    messages_path = table_path(data_dir, "claim_messages")
    return jobs.count_messages(spark, messages_path, **paths, window_seconds=seconds)


def provider_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all warehouse claims and return each provider's final running totals."""
    paths = _new_stream_paths(spark, "totals")
    return jobs.track_providers(
        spark, table_path(data_dir, "warehouse_claims"), **paths
    )


def alert_turnaround_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alert in the request feed was resolved within a day."""
    paths = _new_stream_paths(spark, "states")
    return jobs.track_alerts(spark, table_path(data_dir, "alert_requests"), **paths)
