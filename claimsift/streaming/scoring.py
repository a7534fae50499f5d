"""Streaming fraud scoring. Each query uses the model version that is current at startup."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimsift import schemas
from claimsift.functions.clock import to_utc_date
from claimsift.model.registry import SavedModel
from claimsift.model.scoring import LINEAGE_FIELDS, score_claims, score_incoming
from claimsift.operators.joins import anti_join_large_table
from claimsift.plans.alerts import score_alert_id, build_score_alerts
from claimsift.plans.messages import validate_messages, to_ingested_claims
from claimsift.session import run_concurrently
from claimsift.sources.day_table import DayTable
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.ingest import build_warehouse_writes
from claimsift.streaming.runner import StreamRunner, cached

CLAIM_PREDICTIONS = schemas.columns(
    claim_id=schemas.TEXT,
    claim_amount=schemas.NUMBER,
    patient_age=schemas.INTEGER,
    days_to_submission=schemas.INTEGER,
    label=schemas.INTEGER,
    fraud_score=schemas.NUMBER,
    is_fraud=schemas.BOOLEAN,
    risk_level=schemas.TEXT,
    **LINEAGE_FIELDS,
)
MESSAGE_PREDICTIONS = schemas.columns(
    message_id=schemas.INTEGER,
    claim_id=schemas.TEXT,
    publish_time=schemas.TIMESTAMP,
    fraud_score=schemas.NUMBER,
    risk_level=schemas.TEXT,
    alert_id=schemas.TEXT,
    **LINEAGE_FIELDS,
)


def predictions_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of message scores and their alert ids, partitioned by publish date."""
    return DayTable(spark, path, MESSAGE_PREDICTIONS, "publish_time")


def start_scoring(
    incoming: DataFrame, saved_model: SavedModel, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append a prediction for every incoming claim to the table at ``path``."""
    return runner.append_to(score_incoming(incoming, saved_model.load()), path)


def start_alerting(
    messages: DataFrame,
    saved_model: SavedModel,
    runner: StreamRunner,
    *,
    claims: DayTable,
    errors: DayTable,
    predictions: DayTable,
    alerts: KeyedTable,
) -> StreamingQuery:
    """Ingest every delivery, score each message once, and raise alerts for predicted fraud."""
    model = saved_model.load()
    for table in (claims, errors, predictions):
        table.create_if_missing()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        scored = (
            score_claims(to_ingested_claims(batch_df), model)
            .withColumnRenamed("processing_timestamp", "publish_time")
            # Text feed ids are hashes that can eventually collide, so only id plus time is unique.
            .withColumn(
                "message", concat_ws("@", "message_id", unix_micros("publish_time"))
            )
            .withColumn("alert_id", when(col("is_fraud"), score_alert_id("message")))
            .select("message", *MESSAGE_PREDICTIONS.names)
            .distinct()
        )
        writes = build_warehouse_writes(batch_df, claims, errors, load_id)
        writes.append(
            partial(_write_predictions_and_alerts, scored, predictions, alerts, load_id)
        )
        run_concurrently(batch_df.sparkSession, writes)

    return runner.for_each_batch(validate_messages(messages), process_batch)


def _write_predictions_and_alerts(
    scored: DataFrame, predictions: DayTable, alerts: KeyedTable, load_id: str
) -> None:
    """Insert the predictions and alerts that don't already exist.

    Redeliveries keep the original publish time, however late they arrive, so deduplication only
    needs to scan existing rows in the batch's publish time range. This keeps the stream stateless.
    """
    with cached(scored):
        publish_time = col("publish_time")
        # Safe to collect: the result is bounded by the number of distinct dates.
        bound_exprs = (unix_micros(agg(publish_time)) for agg in (F.min, F.max))
        days, *bounds_micros = scored.select(
            collect_set(to_utc_date(publish_time)), *bound_exprs
        ).first()
        if not days:
            return
        time_range = [timestamp_micros(lit(bound)) for bound in bounds_micros]
        existing = predictions.read_days(days).filter(publish_time.between(*time_range))
        in_range = col("alert_timestamp").between(*time_range)
        writes = [
            partial(
                predictions.append,
                anti_join_large_table(scored, existing, "message_id"),
                load_id,
            ),
            partial(
                alerts.insert_missing,
                build_score_alerts(scored, "message", publish_time),
                in_range,
            ),
        ]
        run_concurrently(scored.sparkSession, writes)
