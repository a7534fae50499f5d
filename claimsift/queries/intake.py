"""Queries on raw messages and incoming claims, and the jobs that load the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from claimsift.jobs import feeds, warehouse
from claimsift.plans import claims, message_reports
from claimsift.plans.history import ARRIVAL_ORDER
from claimsift.schemas import CLAIMS
from claimsift.sources.catalog import read_table, table_path
from claimsift.sources.claim_store import explode_codes
from claimsift.sources.day_table import claims_table
from claimsift.sources.scratch import new_folder


def parse_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parse status, with its keys if it parses or its raw text if not."""
    return message_reports.build_parse_report(
        read_table(spark, data_dir, "claim_messages")
    )


def validate_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation result: valid, or the first failed check."""
    return message_reports.build_validation_report(
        read_table(spark, data_dir, "claim_messages")
    )


def enrich_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay, risk score and flag that ingestion adds to each valid message."""
    return message_reports.build_enrichment_report(
        read_table(spark, data_dir, "claim_messages")
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each message key is missing or has each JSON type, to detect schema drift."""
    return message_reports.profile_fields(read_table(spark, data_dir, "claim_messages"))


def curate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a clean claims table from the raw messages, with one row per claim."""
    messages_path = table_path(data_dir, "claim_messages")
    return warehouse.curate(spark, messages_path, new_folder(spark, "curated")).select(
        *CLAIMS.names
    )


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages to hourly landing files, load them and reconcile line counts by hour."""
    landing_dir = new_folder(spark, "landing")
    feeds.land_messages(spark, table_path(data_dir, "claim_messages"), landing_dir)
    return feeds.load_landing(spark, landing_dir, new_folder(spark, "loaded"))


def publish_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incoming claims as JSON lines, and read the published messages back."""
    feed_dir = new_folder(spark, "feed")
    feeds.publish_claims(spark, table_path(data_dir, "incoming_claims"), feed_dir)
    claim_id = from_json("value", "claim_id string")["claim_id"]
    return spark.read.text(feed_dir).select(
        claim_id.alias("claim_id"), col("value").alias("message")
    )


def score_claims_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk rules triggered by each incoming claim and its total score."""
    return claims.compute_rule_scores(read_table(spark, data_dir, "incoming_claims"))


def normalize_claim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the incoming claims' code arrays into rows with sequence numbers."""
    return explode_codes(read_table(spark, data_dir, "incoming_claims"))


def bulk_load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the incoming claims into a new claims table and return it."""
    target_path = new_folder(spark, "claims")
    warehouse.bulk_load(spark, table_path(data_dir, "incoming_claims"), target_path)
    return claims_table(spark, target_path).read()


def setup_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load new claims and error tables, rerun the setup and list their partitions."""
    target_paths = new_folder(spark, "claims"), new_folder(spark, "errors")
    source_paths = table_path(data_dir, "warehouse_claims"), table_path(
        data_dir, "processing_errors"
    )
    warehouse.setup_warehouse(spark, *target_paths, *source_paths)
    warehouse.setup_warehouse(spark, *target_paths)
    return warehouse.list_partitions(spark, *target_paths)


def dedup_warehouse_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate warehouse claims, returning each one's first received row and its row count."""
    source_path = table_path(data_dir, "warehouse_claims")
    deduped = warehouse.deduplicate(
        spark, source_path, new_folder(spark, "deduplicated")
    )
    return deduped.select("claim_id", *ARRIVAL_ORDER, "row_count")


def export_high_risk_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flagged warehouse claims, ordered by risk."""
    source_path = table_path(data_dir, "warehouse_claims")
    return warehouse.export_high_risk(
        spark, source_path, new_folder(spark, "high-risk")
    )
