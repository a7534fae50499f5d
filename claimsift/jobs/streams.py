"""Structured Streaming jobs.

With a trigger ``interval`` such as "10 seconds", a job runs until stopped. Without one, it
processes the available data and exits. Either way, the next run resumes from its ``checkpoint``
directory with exactly-once semantics.
"""

from pyspark.sql import DataFrame, SparkSession

from claimsift import schemas
from claimsift.model.registry import DEFAULT_MODEL_NAME, SavedModel
from claimsift.plans.claims import serialize_claims
from claimsift.sources.catalog import keyed_table
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import claims_table, errors_table
from claimsift.sources.feeds import FeedFormat, stream_messages
from claimsift.sources.synthetic import FRAUD_RATE, SEED, ClaimGenerator
from claimsift.sources.tables import repartition_for_parsing, stream_parquet
from claimsift.streaming import dashboards, dedup, scoring
from claimsift.streaming.ingest import start_ingest, start_store_feed
from claimsift.streaming.runner import StreamRunner


def _read_message_stream(
    spark: SparkSession, source: str, source_format: FeedFormat, interval: str | None
) -> DataFrame:
    messages_df = stream_messages(spark, source, source_format)
    # Only a bounded run (no trigger interval) can tell in advance that its input is small.
    is_size_known = source_format == "parquet" and interval is None
    return (
        repartition_for_parsing(messages_df, source) if is_size_known else messages_df
    )


def ingest(
    spark: SparkSession,
    source: str,
    claims: str,
    errors: str,
    checkpoint: str,
    source_format: FeedFormat = "parquet",
    interval: str | None = None,
) -> None:
    """Parse, validate and enrich raw messages into claims; write rejects to the errors table."""
    messages_df = _read_message_stream(spark, source, source_format, interval)
    tables = claims_table(spark, claims), errors_table(spark, errors)
    start_ingest(
        messages_df, *tables, StreamRunner(checkpoint, interval)
    ).awaitTermination()


def feed_store(
    spark: SparkSession,
    source: str,
    store: str,
    errors: str,
    checkpoint: str,
    source_format: FeedFormat = "parquet",
    interval: str | None = None,
) -> None:
    """Insert new claims and their code rows from raw messages into the operational store."""
    messages_df = _read_message_stream(spark, source, source_format, interval)
    tables = ClaimStore(spark, store), errors_table(spark, errors)
    start_store_feed(
        messages_df, *tables, StreamRunner(checkpoint, interval)
    ).awaitTermination()


def ingest_and_alert(
    spark: SparkSession,
    source: str,
    claims: str,
    errors: str,
    predictions: str,
    alerts: str,
    checkpoint: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    source_format: FeedFormat = "parquet",
    interval: str | None = None,
) -> None:
    """Run the end-to-end pipeline: ingest messages, score each once and raise fraud alerts."""
    scoring.start_alerting(
        _read_message_stream(spark, source, source_format, interval),
        SavedModel(spark, model_dir, model_name),
        StreamRunner(checkpoint, interval),
        claims=claims_table(spark, claims),
        errors=errors_table(spark, errors),
        predictions=scoring.predictions_table(spark, predictions),
        alerts=keyed_table(spark, alerts, "fraud_alerts"),
    ).awaitTermination()


def pass_new_claims(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Deduplicate by claim ID, appending only the first row however late duplicates arrive."""
    claims_df = stream_parquet(spark, source, schemas.INCOMING_CLAIMS)
    dedup.start_claim_dedup(
        claims_df, target, StreamRunner(checkpoint, interval)
    ).awaitTermination()


def score_arrivals(
    spark: SparkSession,
    source: str,
    predictions: str,
    checkpoint: str,
    model_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    interval: str | None = None,
) -> None:
    """Score a stream of typed claims with the saved model and append the predictions."""
    claims_df = stream_parquet(spark, source, schemas.INCOMING_CLAIMS)
    saved_model = SavedModel(spark, model_dir, model_name)
    runner = StreamRunner(checkpoint, interval)
    scoring.start_scoring(
        claims_df, saved_model, predictions, runner
    ).awaitTermination()


def count_messages(
    spark: SparkSession,
    source: str,
    counts: str,
    checkpoint: str,
    window_seconds: int = dashboards.WINDOW_SECONDS,
    source_format: FeedFormat = "parquet",
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of accepted, rejected and high-risk message counts per time window."""
    messages_df = _read_message_stream(spark, source, source_format, interval)
    table = dashboards.window_counts_table(spark, counts)
    runner = StreamRunner(checkpoint, interval)
    dashboards.start_window_counts(
        messages_df, table, runner, window_seconds
    ).awaitTermination()
    return table.read()


def track_providers(
    spark: SparkSession,
    claims: str,
    totals: str,
    checkpoint: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of running totals per provider as rows arrive in the claims table."""
    claims_df = stream_parquet(spark, claims, schemas.CLAIMS)
    table = dashboards.provider_totals_table(spark, totals)
    runner = StreamRunner(checkpoint, interval)
    dashboards.start_provider_totals(claims_df, table, runner).awaitTermination()
    return table.read()


def track_alerts(
    spark: SparkSession,
    requests: str,
    states: str,
    checkpoint: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each alert's creation, first resolution and SLA status."""
    requests_df = stream_parquet(spark, requests, schemas.ALERT_REQUESTS)
    table = dashboards.alert_states_table(spark, states)
    runner = StreamRunner(checkpoint, interval)
    dashboards.start_alert_turnaround(requests_df, table, runner).awaitTermination()
    return table.read()


def generate_messages(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    claims_per_second: int = 5,
    seconds: int | None = None,
    fraud_rate: float = FRAUD_RATE,
    seed: int = SEED,
) -> None:
    """Publish synthetic claims to a text feed at a fixed rate, for a set time or until stopped."""
    claims_df = ClaimGenerator(seed, fraud_rate).stream(spark, claims_per_second)
    query = StreamRunner(checkpoint, "1 second").append_to(
        serialize_claims(claims_df), feed, "text"
    )
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
