"""Helpers for starting streaming queries and writing their micro-batches to sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsift.session import estimate_cores
from claimsift.sources.files import Location

# Defaults for the queries started here. Values set on the session take precedence.
STREAM_SETTINGS = {
    # Use RocksDB so that unbounded state, such as seen claim ids, need not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch is only cached for seconds; compressing it would cost as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a given checkpoint location and trigger.

    With an ``interval`` such as "10 seconds", the query runs until stopped. Without one, it
    processes all available data and terminates. Either way, a restart resumes from ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def stream_id(self, spark: SparkSession) -> str:
        """Get or create a stream id that is stable for the lifetime of the checkpoint."""
        id_file = Location(spark, f"{self.checkpoint}/stream_id")
        if not id_file.exists():
            id_file.create_with(f"stream-{uuid4().hex[:16]}")
        return id_file.read_text()

    def unfinished_loads(self, spark: SparkSession) -> set[str]:
        """Return the load ids of a previous run's uncommitted batches, which will be replayed."""
        logs = (
            Location(spark, f"{self.checkpoint}/{name}")
            for name in ("offsets", "commits")
        )
        started, committed = (
            {int(name) for name in log.names() if name.isdigit()} for log in logs
        )
        last_committed = max(committed, default=-1)
        return {
            f"{self.stream_id(spark)}-{batch_id}"
            for batch_id in started
            if batch_id > last_committed
        }

    def append_to(
        self, rows: DataFrame, path: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append ``rows`` exactly once to a directory, which must have no other writers."""
        writer = rows.writeStream.format(file_format).option("path", path)
        return self._start(rows.sparkSession, writer)

    def for_each_batch(
        self,
        rows: DataFrame,
        sink: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Cache each non-empty micro-batch and pass it to ``sink`` with its load id.

        After a failure, the last batch is replayed with the same rows and load id, so the sink must
        be idempotent.
        """
        stream_id = self.stream_id(rows.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if batch_df.count():
                    sink(batch_df, f"{stream_id}-{batch_id}")

        writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(rows.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The number of state partitions is fixed by the query's first run.
        settings = {
            **STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(estimate_cores(spark)),
        }
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
