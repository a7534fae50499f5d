"""Spark session configuration and concurrent execution of independent actions."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Producers may send JSON with duplicate keys; the last value is used.
    DUPLICATE_KEYS_SETTING: "true",
    # The default INT96 timestamps have no statistics, so time filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and training reuse hundreds of plans; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 16
_MIN_CLUSTER_CORES = 200


def build_session(
    app_name: str = "claimsift", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended ``SETTINGS`` and any ``overrides``."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def configure_json_parsing(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, the one entry in ``SETTINGS`` that affects JSON parsing."""
    spark.conf.set(DUPLICATE_KEYS_SETTING, SETTINGS[DUPLICATE_KEYS_SETTING])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def estimate_cores(spark: SparkSession) -> int:
    """Estimate cores for stream sizing, with a minimum for clusters that may still be starting."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_CORES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, so cancelling the caller cancels them all. If one
    fails, its exception is raised after the others have finished.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
