"""Jobs that load and maintain the warehouse tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from claimsift import schemas
from claimsift.operators.constraints import missing_value_reason, split_rejected
from claimsift.plans import history
from claimsift.plans.claims import warehouse_rows
from claimsift.plans.messages import validate_messages, to_curated_claims, to_error_rows
from claimsift.schemas import REJECTION_REASON
from claimsift.session import run_concurrently
from claimsift.sources.catalog import read_path
from claimsift.sources.day_table import (
    DayTable,
    claims_table,
    errors_table,
    rejected_claims_table,
    build_daily_writer,
)
from claimsift.sources.scratch import materialize
from claimsift.sources.versions import VERSION, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Loaded and rejected row counts for a bulk load. They sum to the number of new input rows."""

    loaded: int
    refused: int


def setup_warehouse(
    spark: SparkSession,
    claims_path: str,
    errors_path: str,
    claim_history_path: str | None = None,
    error_history_path: str | None = None,
) -> None:
    """Create the claims and error tables if they are missing, and optionally backfill history.

    Existing tables keep their rows. Each history file is loaded only once, so later calls append
    only new files.
    """
    claims_target = claims_table(spark, claims_path).create_if_missing()
    errors_target = errors_table(spark, errors_path).create_if_missing()

    def backfill(table: DayTable, history_df: DataFrame) -> None:
        for new_df, load_id in table.due_loads(history_df, "history"):
            table.append(new_df, load_id)

    backfills = [
        partial(backfill, table, read_path(spark, source_path, table_name))
        for table, source_path, table_name in (
            (claims_target, claim_history_path, "warehouse_claims"),
            (errors_target, error_history_path, "processing_errors"),
        )
        if source_path
    ]
    run_concurrently(spark, backfills)


def list_partitions(
    spark: SparkSession, claims_path: str, errors_path: str
) -> DataFrame:
    """Return the daily partitions of the claims and error tables, with their row counts."""
    claim_partitions_df = claims_table(spark, claims_path).partitions()
    error_partitions_df = errors_table(spark, errors_path).partitions()
    return claim_partitions_df.select(lit("claims").alias("table_name"), "*").union(
        error_partitions_df.select(lit("errors"), "*")
    )


def bulk_load(
    spark: SparkSession, source_path: str, claims_path: str, load_id: str | None = None
) -> LoadReport:
    """Append typed claims to the claims table, quarantining rows that lack a required value.

    The load is idempotent: each source file is loaded once, even across reruns or as files are
    added. With a ``load_id``, the whole source is loaded once per id instead.
    """
    incoming_df = read_path(spark, source_path, "incoming_claims")
    target_table = claims_table(spark, claims_path).create_if_missing()
    rejected_table = rejected_claims_table(spark, claims_path).create_if_missing()
    if load_id is None:
        pending_loads = target_table.due_loads(incoming_df, "bulk")
    else:
        pending_loads = (
            [] if target_table.has_load(load_id) else [(incoming_df, load_id)]
        )

    loaded_count = rejected_count = 0
    for df, pending_load_id in pending_loads:
        validated_df = df.withColumn(
            REJECTION_REASON, missing_value_reason(schemas.CLAIM_NON_NULL_COLUMNS)
        )
        valid_df, rejected_df = split_rejected(validated_df)
        actions = [
            partial(target_table.append, warehouse_rows(valid_df), pending_load_id),
            partial(rejected_table.append, rejected_df, pending_load_id),
            validated_df.select(
                count_if(isnull(REJECTION_REASON)), count(REJECTION_REASON)
            ).first,
        ]
        *_, counts = run_concurrently(spark, actions)
        loaded_count = loaded_count + counts[0]
        rejected_count = rejected_count + counts[1]
    log.info(
        "%d claims loaded from %s, %d refused",
        loaded_count,
        source_path,
        rejected_count,
    )
    return LoadReport(loaded_count, rejected_count)


def curate(spark: SparkSession, messages_path: str, target_path: str) -> DataFrame:
    """Rebuild the curated claims and error tables from raw messages, and return the claims.

    Unlike the ingest job, this deduplicates claims, preserves nulls and scores every claim.
    """
    raw_df = read_path(spark, messages_path, "claim_messages")
    validated_df = materialize(validate_messages(raw_df, curating=True))
    claims_df = history.deduplicate_by_publish_order(
        to_curated_claims(validated_df)
    ).select(*schemas.CLAIMS.names)
    writers = {
        "claims": build_daily_writer(claims_df, "processing_timestamp"),
        "errors": build_daily_writer(to_error_rows(validated_df), "error_timestamp"),
    }
    VersionedFolder(spark, target_path).replace(writers)
    return read_path(spark, target_path, "warehouse_claims")


def deduplicate(spark: SparkSession, claims_path: str, target_path: str) -> DataFrame:
    """Write the earliest received row for each claim, partitioned by day, and return those rows."""
    deduplicated_df = history.deduplicate_by_arrival_order(
        read_path(spark, claims_path, "warehouse_claims")
    )
    folder = VersionedFolder(spark, target_path)
    folder.replace(
        {"claims": build_daily_writer(deduplicated_df, "processing_timestamp")}
    )
    return folder.read("claims", deduplicated_df.schema).drop(VERSION)


def export_high_risk(
    spark: SparkSession, claims_path: str, target_path: str
) -> DataFrame:
    """Write all flagged claims to a new folder, highest risk first in file order, and return them."""
    ranked_df = history.rank_flagged_claims(
        read_path(spark, claims_path, "warehouse_claims")
    )
    ranked_df.write.parquet(target_path)
    return spark.read.schema(ranked_df.schema).parquet(target_path)
