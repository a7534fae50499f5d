"""Read raw claim messages from files or Kafka, and publish messages to the feed."""

import logging
import time
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft, xxhash64

from claimsift import schemas
from claimsift.session import estimate_cores, configure_json_parsing
from claimsift.sources.files import Location
from claimsift.sources.tables import batch_limit_options, stream_parquet

log = logging.getLogger(__name__)

FeedFormat = Literal["parquet", "text", "kafka"]

_KAFKA_RECORDS_PER_CORE = 500_000
# A Kafka message ID packs the offset into these low bits and the partition into the high bits.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a publish run."""

    rows_read: int
    published: int
    seconds: float

    @property
    def success_rate_pct(self) -> float:
        """The percentage of rows published, or 100 for empty input."""
        return 100 * self.published / self.rows_read if self.rows_read else 100.0

    @property
    def messages_per_second(self) -> float:
        """The average publish throughput."""
        return self.published / self.seconds


def publish(messages: DataFrame, output_dir: str) -> PublishReport:
    """Append the ``message`` column to ``output_dir`` as text files, one message per line.

    Either every row is written or the write fails, so the row count gives the published count
    without inspecting the messages.
    """
    start_time = time.perf_counter()
    with Location(messages.sparkSession, output_dir).shared_append() as options:
        messages.select("message").write.options(**options).mode("append").text(
            output_dir
        )
    row_count = messages.count()
    report = PublishReport(row_count, row_count, time.perf_counter() - start_time)
    log.info(
        "Published %d of %d claims (%.1f%%) at %.0f per second",
        report.published,
        report.rows_read,
        report.success_rate_pct,
        report.messages_per_second,
    )
    return report


def stream_messages(
    spark: SparkSession, source: str, source_format: FeedFormat
) -> DataFrame:
    """Stream raw messages from a Parquet table, a directory of text files or a Kafka topic."""
    configure_json_parsing(spark)
    match source_format:
        case "parquet":
            return stream_parquet(spark, source, schemas.MESSAGES)
        case "text":
            return stream_text_messages(spark, source)
        case "kafka":
            return stream_kafka_messages(spark, source)
    raise ValueError(f"Unknown source format: {source_format}")


def stream_text_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the text files that arrive in ``input_dir``, one message per line.

    Files have no broker timestamp, so the modification time is used as the publish time. The
    message ID hashes that time and the payload, so identical lines in a file count as redeliveries.
    """
    modified_time = col("_metadata.file_modification_time")
    lines = spark.readStream.options(**batch_limit_options(spark)).text(input_dir)
    return lines.select(
        xxhash64(modified_time, "value").alias("message_id"),
        modified_time.alias("publish_time"),
        col("value").cast("binary").alias("payload"),
    )


def stream_kafka_messages(spark: SparkSession, address: str) -> DataFrame:
    """Stream messages from ``<servers>/<topic>``. Requires Spark's Kafka connector."""
    servers, _, topic = address.rpartition("/")
    cores = estimate_cores(spark)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": cores,
        "maxOffsetsPerTrigger": cores * _KAFKA_RECORDS_PER_CORE,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic to messages. Null values become empty payloads."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("publish_time"),
        coalesce("value", lit(b"")).alias("payload"),
    )
