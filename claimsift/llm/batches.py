"""Running Python inside tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def flat_map(
    rows: DataFrame, expand: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The tuples that ``expand`` yields when it is called with the values of each row."""
    columns = StructType.fromDDL(schema)
    layout = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(column.to_pylist() for column in batch.columns))
            results = (result for row in values for result in expand(*row))
            while some := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*some)), schema=layout)

    return rows.mapInArrow(run, columns)


def flat_map_consecutive_groups(
    rows: DataFrame, expand: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The tuples that ``expand`` yields for each run of (key, value) rows with one key.

    It is called with the key and an iterator of the values, so a run need not fit into memory.
    """
    columns = StructType.fromDDL(schema)
    layout = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        results = (
            result
            for key, own in groupby(pairs, lambda pair: pair[0])
            for result in expand(key, (value for _, value in own))
        )
        while some := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), schema=layout)

    return rows.mapInArrow(run, columns)


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose ``sizes`` sum to at most ``limit`` plus one row."""
    portion = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
