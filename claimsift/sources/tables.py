"""Helpers for conforming DataFrames to a schema and reading Parquet as a stream."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.session import estimate_cores
from claimsift.sources.files import Location

# Micro-batch size limit when processing a backlog, in bytes per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Minimum on-disk JSON size that justifies a task, and the maximum per task when repartitioning.
_MIN_TASK_BYTES = 256 * 2**10
_MAX_TASK_BYTES = 64 * 2**20


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).options(**batch_limit_options(spark))
    # Disable partition discovery so that new partition directories can't add columns mid-stream.
    return reader.parquet(path, recursiveFileLookup=True)


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return the file source option that scales the micro-batch size to the cluster."""
    return {"maxBytesPerTrigger": BATCH_BYTES_PER_CORE * estimate_cores(spark)}


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` only if its input at ``path`` is too small to use most cores.

    Parquet is only splittable at row group boundaries, and one row group can take minutes to parse.
    """
    source = Location(df.sparkSession, path)
    size = source.size() if source.exists() else 0
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES
    )
    is_small = 0 < size <= num_tasks * _MAX_TASK_BYTES
    return (
        df.repartition(num_tasks)
        if is_small and num_tasks >= 2 * source.file_count()
        else df
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. All of its columns must be present."""
    return df.select(*schema.names).to(schema)


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with nulls."""
    existing = set(df.columns)
    missing = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in existing
    }
    return conform_to_schema(df.withColumns(missing), schema)


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as a job summary."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly materialize a small, fixed-size result on the driver to avoid recomputing it."""
    return summary.sparkSession.createDataFrame(summary.toArrow())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_dataframe(spark, [], schema)
