"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimsift.session import is_local
from claimsift.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimsift-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/claimsift-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application directory. Its contents persist after the run."""
    return f"{application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = f"{_temporary_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like ``materialize``, but preserves partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@cache
def _temporary_folder(spark: SparkSession) -> str:
    return str(
        Location(spark, application_folder(spark)).make_temporary_folder("steps")
    )
