"""Jobs that generate, publish, archive and reload incoming claim feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from claimsift import schemas
from claimsift.functions.clock import default_to_now
from claimsift.plans.claims import serialize_claims
from claimsift.plans.messages import (
    is_parsed,
    parse_claims,
    sent_value,
    unparseable_text,
)
from claimsift.sources.catalog import read_path
from claimsift.sources.feeds import PublishReport, publish
from claimsift.sources.landing import read_landing_files, write_landing_files
from claimsift.sources.synthetic import FRAUD_RATE, SEED, ClaimGenerator
from claimsift.sources.versions import VersionedFolder

# One row per landing file line. JSON objects fill the claim columns; other lines fill ``raw_line``.
LOADED_LINES_SCHEMA = schemas.extend_schema(
    schemas.INCOMING_CLAIMS,
    amount_is_number=schemas.BOOLEAN,
    raw_line=schemas.TEXT,
    landing_hour=schemas.TIMESTAMP,
    file_name=schemas.TEXT,
    parse_status=schemas.TEXT,
)


def generate_claims(
    spark: SparkSession,
    target: str,
    count: int = 50_000,
    fraud_rate: float = FRAUD_RATE,
    seed: int = SEED,
    now: datetime | None = None,
) -> None:
    """Write synthetic labelled claims to a new directory for bulk loading or publishing."""
    ClaimGenerator(seed, fraud_rate).batch(
        spark, count, default_to_now(now)
    ).write.parquet(target)


def publish_claims(spark: SparkSession, source: str, feed: str) -> PublishReport:
    """Append typed claims as JSON lines to a directory that streaming jobs can read as text."""
    return publish(serialize_claims(read_path(spark, source, "incoming_claims")), feed)


def land_messages(spark: SparkSession, messages: str, landing: str) -> None:
    """Archive raw messages as text files partitioned by hour."""
    write_landing_files(read_path(spark, messages, "claim_messages"), landing)


def load_landing(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Parse landing files with the claim schema and return hourly reconciliation totals.

    Lines are parsed once and written to the ``lines`` table, partitioned by ``parse_status``.
    Claims go to the ``ok`` partition, and malformed lines are quarantined in the others.
    """
    audit_columns = {
        "amount_is_number": sent_value("claim_amount").is_a("number"),
        "raw_line": unparseable_text(),
    }
    lines_df = parse_claims(read_landing_files(spark, landing)).withColumns(
        audit_columns
    )
    writer = lines_df.select(*LOADED_LINES_SCHEMA.names).write.partitionBy(
        "parse_status"
    )
    folder = VersionedFolder(spark, target)
    folder.replace({"lines": writer})

    amount = when(col("amount_is_number"), col("claim_amount")).otherwise(0.0)
    lines_by_hour = folder.read("lines", LOADED_LINES_SCHEMA).groupBy("landing_hour")
    return lines_by_hour.agg(
        F.count("*").alias("line_count"),
        count_if(is_parsed()).alias("claim_count"),
        count_if(~is_parsed()).alias("malformed_count"),
        F.sum(amount).alias("total_amount"),
    )
