"""Streaming ingestion of raw messages into the claims tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from claimsift import schemas
from claimsift.plans.history import PUBLISH_ORDER, deduplicate_by_publish_order
from claimsift.plans.messages import (
    validate_messages,
    to_curated_claims,
    to_error_rows,
    to_ingested_claims,
)
from claimsift.session import run_concurrently
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import DayTable
from claimsift.sources.files import Location
from claimsift.streaming.runner import StreamRunner, cached

_IDS = schemas.columns(claim_id=schemas.TEXT)
# Struct column holding the state updates that are unioned with a micro-batch's input rows.
_CHANGES = "news"


def start_ingest(
    messages: DataFrame, claims: DayTable, errors: DayTable, runner: StreamRunner
) -> StreamingQuery:
    """Append every delivery to either the claims table or the error table.

    Each message is parsed once for both tables, and no shuffle is required.
    """
    claims.create_if_missing()
    errors.create_if_missing()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            build_warehouse_writes(batch_df, claims, errors, load_id),
        )

    return runner.for_each_batch(validate_messages(messages), process_batch)


def build_warehouse_writes(
    validated: DataFrame, claims: DayTable, errors: DayTable, load_id: str
) -> list[Callable[[], None]]:
    """Build the independent claim and error writes for a micro-batch of validated messages."""
    return [
        lambda: claims.append(to_ingested_claims(validated), load_id, gather=False),
        lambda: errors.append(to_error_rows(validated), load_id, gather=False),
    ]


def start_store_feed(
    messages: DataFrame, store: ClaimStore, errors: DayTable, runner: StreamRunner
) -> StreamingQuery:
    """Write each new claim in the stream, with its code rows, to the operational store.

    The earliest published message takes precedence. If it arrives late, it replaces the claim and
    codes that this stream wrote from a later message; claims from other writers are never modified.

    Keyed state tracks each claim's earliest message, so batches normally avoid scanning the store.
    Claims from other writers are loaded into state at startup. Store lookups are only needed for
    replayed batches and, once another job has written to the store, for all batches until restart.
    """
    spark = messages.sparkSession
    errors.create_if_missing()
    stream_id, replayed_load_ids = runner.stream_id(spark), runner.unfinished_loads(
        spark
    )
    validated = validate_messages(messages, curating=True)
    known_version = store.version()
    external_ids = _stream_external_ids(
        store, stream_id, f"{runner.checkpoint}/stored_ids"
    )

    def upsert_claims(
        batch_messages: DataFrame, earliest_claims: DataFrame, load_id: str
    ) -> None:
        nonlocal known_version
        state_is_complete = store.version() == known_version
        claims = deduplicate_by_publish_order(to_curated_claims(batch_messages)).join(
            earliest_claims, "claim_id"
        )
        claims = claims.withColumn("stream_id", lit(stream_id))
        if load_id in replayed_load_ids or not state_is_complete:
            claims = _filter_claims_to_upsert(claims, store)
        with cached(claims):
            num_claims, num_replaced = claims.select(
                count("*"), count_if("replaces")
            ).first()
            if num_claims:
                store.add(claims, claims.filter("replaces") if num_replaced else None)
        if state_is_complete:
            known_version = store.version()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_messages = batch_df.filter(isnull(_CHANGES)).drop(_CHANGES)
        earliest_claims = batch_df.filter(isnotnull(_CHANGES)).select(f"{_CHANGES}.*")
        writes = [
            partial(upsert_claims, batch_messages, earliest_claims, load_id),
            partial(
                errors.append, to_error_rows(batch_messages), load_id, gather=False
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    state_updates = _select_earliest_claims(
        to_curated_claims(validated), external_ids
    ).select(struct("*").alias(_CHANGES))
    combined = validated.unionByName(state_updates, allowMissingColumns=True)
    return runner.for_each_batch(combined, process_batch, "update")


def _stream_external_ids(
    store: ClaimStore, stream_id: str, staging_dir: str
) -> DataFrame:
    """Stream the claim ids stored by other writers, appending ids from newer versions at startup."""
    spark = store.versions.spark
    version = store.version()
    marker_dir = Location(spark, f"{staging_dir}/up_to")
    last_copied = max(
        (int(name) for name in marker_dir.names() if name.isdigit()), default=-1
    )
    if last_copied < version:
        claims = store.read(after_version=last_copied).claims
        external_ids = claims.filter(~col("stream_id").eqNullSafe(stream_id)).select(
            *_IDS.names
        )
        external_ids.write.parquet(f"{staging_dir}/ids", mode="append")
        (marker_dir / str(version)).create_empty()
    # This source has no batch size limit, so all ids are in state before any message is accepted.
    return spark.readStream.schema(_IDS).parquet(f"{staging_dir}/ids")


def _select_earliest_claims(claims: DataFrame, external_ids: DataFrame) -> DataFrame:
    """Select claims whose earliest message is in this batch; flag if it ``replaces`` a later one."""
    batch_time = current_timestamp()
    candidates = claims.select("claim_id", struct(*PUBLISH_ORDER).alias("published"))
    # External ids have a null ``published``, which sorts first, so they always take precedence.
    candidates = candidates.unionByName(
        external_ids, allowMissingColumns=True
    ).withColumn("seen", batch_time)
    return (
        candidates.groupBy("claim_id")
        .agg(
            F.min(struct("published", "seen")).alias("first"),
            F.min("seen").alias("since"),
        )
        .filter(isnotnull("first.published") & (col("first.seen") == batch_time))
        .select(
            "claim_id",
            batch_time.alias("last_updated"),
            (col("since") < batch_time).alias("replaces"),
        )
    )


def _filter_claims_to_upsert(claims: DataFrame, store: ClaimStore) -> DataFrame:
    """Return claims missing from the store, or stored by the same stream from another message."""
    existing = store.read().claims.join(
        claims.select("claim_id"), "claim_id", "left_semi"
    )
    origin = struct("stream_id", "message_id").alias("origin")
    is_outdated = (col("origin.stream_id") == col("stream_id")) & (
        col("origin") != origin
    )
    joined = claims.join(existing.select("claim_id", origin), "claim_id", "left")
    return joined.filter(isnull("origin") | is_outdated)
