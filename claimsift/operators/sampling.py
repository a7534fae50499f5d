"""Exact-size random samples and splits that avoid a sort.

Each row gets a pseudorandom sample key hashed from its content, and a sample of size ``n`` is the
rows with the ``n`` lowest keys. Results are independent of input order.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from claimsift.functions.draws import random_bits
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize

_SAMPLE_KEY_COL = "_ticket"
_SAMPLE_KEY_BITS = 60
_BITS_PER_SCAN = 12
_COPIES_PER_BLOCK = 100_000


def draw_fixed_size_samples(
    df: DataFrame, sizes: Sequence[int], seed: int
) -> DataFrame:
    """Draw one sample without replacement per size, identified by ``sample_limit``.

    A size above the row count returns all rows. Smaller samples are subsets of larger ones.
    """
    keyed_df = _materialize_lowest_keys(
        _with_sample_keys(df, seed), max(sizes), df.count()
    )
    bounds = run_concurrently(
        df.sparkSession, [partial(_find_sample_key_bound, keyed_df, n) for n in sizes]
    )
    sample_limits = [
        when(col(_SAMPLE_KEY_COL) < bound, size) for size, bound in zip(sizes, bounds)
    ]
    return keyed_df.filter(col(_SAMPLE_KEY_COL) < max(bounds)).select(
        explode(array_compact(array(*sample_limits))).alias("sample_limit"), *df.columns
    )


def stratified_split(
    df: DataFrame, label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``test_fraction`` of each class, else 'train'.

    The classes are the values 0 and 1 of ``label_col``. Test sizes are rounded to the nearest row.
    """
    keyed_df = materialize(_with_sample_keys(df, seed))

    def find_test_bound(value: int) -> int:
        class_df = keyed_df.filter(col(label_col) == value)
        return _find_sample_key_bound(
            class_df, math.floor(class_df.count() * test_fraction + 0.5)
        )

    bounds = run_concurrently(
        df.sparkSession, [partial(find_test_bound, value) for value in (0, 1)]
    )
    bound = when(col(label_col) == 0, bounds[0]).when(col(label_col) == 1, bounds[1])
    split_name = when(col(_SAMPLE_KEY_COL) < bound, "test").otherwise("train")
    return keyed_df.select(*df.columns, split_name.alias("split_name"))


def _with_sample_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add a sample key to each row. Duplicates are numbered first so each gets its own key.

    Duplicates are counted before the shuffle and exploded again in blocks. The blocks of heavily
    duplicated rows are repartitioned across the cluster to avoid skew.
    """
    copy_count = col("_copies")
    first_copy = col("_first_copy")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    blocks = counts.withColumn(
        "_first_copy", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_BLOCK)))
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rebalanced = blocks.filter(first_copy == 1).union(
        blocks.filter(first_copy > 1).repartition(parallelism, first_copy)
    )
    last_copy = least(first_copy + (_COPIES_PER_BLOCK - 1), copy_count)
    numbered = rebalanced.withColumn("_copy", explode(sequence(first_copy, last_copy)))
    # The hash skips nulls, so include a null indicator for each column.
    hash_inputs = [*df.columns, *map(isnull, df.columns), "_copy"]
    sample_key = random_bits(_SAMPLE_KEY_BITS, seed, "ticket", *hash_inputs)
    return numbered.select(*df.columns, sample_key.alias(_SAMPLE_KEY_COL))


def _materialize_lowest_keys(
    ticketed: DataFrame, wanted: int, row_count: int
) -> DataFrame:
    """Materialize at least the ``wanted`` lowest-keyed rows, avoiding a full copy if possible."""
    expected_count = 2 * wanted + 1
    while expected_count < row_count:
        candidates = materialize(
            ticketed.filter(
                col(_SAMPLE_KEY_COL) < (expected_count << _SAMPLE_KEY_BITS) // row_count
            )
        )
        if candidates.count() >= wanted:
            return candidates
        expected_count *= 4
    return materialize(ticketed)


def _find_sample_key_bound(ticketed: DataFrame, wanted: int) -> int:
    """Find an exclusive key bound that selects exactly ``wanted`` rows, or all if there are fewer.

    Uses radix selection: each scan builds a histogram of the next bits of the keys that share the
    bound's prefix, which determines those bits of the bound. A trillion rows take about four
    single-column scans, each returning at most ``2 ** _BITS_PER_SCAN`` counts.
    """
    bound, remaining_bits = 0, _SAMPLE_KEY_BITS
    while wanted and remaining_bits:
        range_end = bound + (1 << remaining_bits)
        remaining_bits -= _BITS_PER_SCAN
        candidates = ticketed.filter(col(_SAMPLE_KEY_COL).between(bound, range_end - 1))
        histogram = (
            candidates.groupBy(shiftright(_SAMPLE_KEY_COL, remaining_bits))
            .count()
            .collect()
        )
        for prefix, count in sorted(histogram):
            if count > wanted:
                bound = prefix << remaining_bits
                break
            wanted -= count
        else:
            return range_end
    return bound
