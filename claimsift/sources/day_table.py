"""Append-only Parquet tables partitioned by UTC date."""

import json
from collections.abc import Iterable, Iterator
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from claimsift import schemas
from claimsift.functions.clock import to_utc_date
from claimsift.sources.files import Location
from claimsift.sources.ledger import FileLedger
from claimsift.sources.tables import conform_to_schema


def build_daily_writer(
    df: DataFrame, time_column: str, *, gather: bool = True
) -> DataFrameWriter:
    """Build a writer that partitions ``df`` by the UTC date of ``time_column``.

    If ``gather`` is true, rebalance by date first, splitting large partitions, to avoid small or
    oversized files. Data that spans only a few days doesn't need that shuffle.
    """
    partition_column = schemas.DATE_PARTITION_COLUMNS[time_column]
    output_df = df.withColumn(partition_column, to_utc_date(time_column))
    if gather:
        output_df = output_df.hint("rebalance", partition_column)
    return output_df.write.partitionBy(partition_column)


class DayTable:
    """A date-partitioned table (``<day column>=.../*.parquet``) with idempotent appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self.day_column = schemas.DATE_PARTITION_COLUMNS[time_column]
        self._root = Location(spark, path)

    def create_if_missing(self) -> "DayTable":
        """Create the table, or validate its schema if it already exists."""
        schema_file = self._root / "_schema.json"
        if not schema_file.exists():
            schema_file.create_with(self.schema.json())
        elif StructType.fromJson(json.loads(schema_file.read_text())) != self.schema:
            raise ValueError(f"{self.path} holds a table with another schema")
        return self

    def append(self, df: DataFrame, load_id: str, *, gather: bool = True) -> None:
        """Append ``df`` once per ``load_id``. See ``build_daily_writer`` for ``gather``.

        Files are written directly to their partitions with a load-specific prefix. Retrying a load
        that was started but not marked finished writes only the rows missing from those files.
        """
        if self.has_load(load_id):
            return
        df = conform_to_schema(df, self.schema)
        prefix = _file_prefix(load_id)
        if self._marker(load_id, "started").exists():
            df = df.exceptAll(
                self._files(pathGlobFilter=f"{prefix}-*").drop(self.day_column)
            )
        else:
            self._marker(load_id, "started").create_empty()
        with self._root.shared_append() as options:
            writer = build_daily_writer(df, self.time_column, gather=gather).options(
                **options
            )
            writer.option("mapreduce.output.basename", prefix).parquet(
                self.path, mode="append"
            )
        self._marker(load_id, "finished").create_empty()

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been fully written."""
        return self._marker(load_id, "finished").exists()

    def due_loads(
        self, source_df: DataFrame, namespace: str
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield ``(df, load_id)`` pairs for source files that have not been ingested yet."""
        return FileLedger(self.spark, self.path, namespace).due_loads(source_df)

    def _marker(self, load_id: str, state: str) -> Location:
        prefix = _file_prefix(load_id)
        return self._root / f"_loads/{prefix[:2]}/{prefix}.{state}"

    def _files(self, **options: str) -> DataFrame:
        read_schema = schemas.extend_schema(
            self.schema, **{self.day_column: schemas.DATE}
        )
        return self.spark.read.schema(read_schema).options(**options).parquet(self.path)

    def read_with_day(self) -> DataFrame:
        """Read all rows, including the date column used for partition pruning."""
        return self._files()

    def read(self) -> DataFrame:
        """Read all rows without the partition column."""
        return self.read_with_day().drop(self.day_column)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions. Unlike a filter, this avoids listing other partitions."""
        partition_dirs = (self._root / f"{self.day_column}={day}" for day in set(days))
        existing_paths = [
            str(directory) for directory in partition_dirs if directory.exists()
        ]
        return self.spark.read.schema(self.schema).parquet(*existing_paths)

    def partitions(self) -> DataFrame:
        """Return the row count and the first and last timestamp of each non-empty partition."""
        by_date = self.read_with_day().groupBy(
            col(self.day_column).alias("partition_date")
        )
        return by_date.agg(
            count("*").alias("row_count"),
            F.min(self.time_column).alias("first_ts"),
            F.max(self.time_column).alias("last_ts"),
        )


def _file_prefix(load_id: str) -> str:
    return sha256(load_id.encode()).hexdigest()[:24]


def claims_table(spark: SparkSession, path: str) -> DayTable:
    """Return the warehouse claims table, partitioned by processing date."""
    return DayTable(spark, path, schemas.CLAIMS, "processing_timestamp")


def errors_table(spark: SparkSession, path: str) -> DayTable:
    """Return the rejected messages table, partitioned by error date."""
    return DayTable(spark, path, schemas.ERRORS, "error_timestamp")


def rejected_claims_table(spark: SparkSession, target_path: str) -> DayTable:
    """Return the rejected claims table for ``target_path``, partitioned by ingest date."""
    return _rejected_rows_table(
        spark, target_path, schemas.INCOMING_CLAIMS, "ingest_ts"
    )


def rejected_requests_table(spark: SparkSession, target_path: str) -> DayTable:
    """Return the rejected alert requests table for ``target_path``, partitioned by request date."""
    return _rejected_rows_table(
        spark, target_path, schemas.ALERT_REQUESTS, "request_ts"
    )


def _rejected_rows_table(
    spark: SparkSession, target_path: str, schema: StructType, time_column: str
) -> DayTable:
    rejected_schema = schemas.extend_schema(
        schema, **{schemas.REJECTION_REASON: schemas.TEXT}
    )
    return DayTable(
        spark, f"{target_path.rstrip('/')}_refused", rejected_schema, time_column
    )
