"""Streaming deduplication that emits each key exactly once."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimsift.streaming.runner import StreamRunner


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each key, no matter how late its duplicates are.

    No watermark is used because a redelivery can arrive weeks later; state holds only the keys.
    Spark drops duplicates after the shuffle, so a hot key would skew a single task. To avoid this,
    each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_claim_dedup(
    incoming: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append the first row for each claim id to the table at ``path``, skipping null ids."""
    claims_with_id = incoming.filter(col("claim_id").isNotNull())
    return runner.append_to(deduplicate_stream(claims_with_id, "claim_id"), path)
