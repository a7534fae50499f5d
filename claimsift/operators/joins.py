"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

_JOIN_KEY_COL = "_lookup_key"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. Null keys match each other.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions at
    runtime. It skips this skew join optimization when the join shares a shuffle with an adjacent
    aggregation or window on the same keys. Packing the keys into a struct gives the join its own
    shuffles, so skewed partitions can always be split.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn(_JOIN_KEY_COL, join_key).drop(*keys)
    return (
        df.withColumn(_JOIN_KEY_COL, join_key)
        .join(keyed_lookup_df, _JOIN_KEY_COL, how)
        .drop(_JOIN_KEY_COL)
    )


def anti_join_large_table(
    batch_df: DataFrame, large_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in the much larger ``large_df``.

    A plain anti-join would shuffle the large table. Semi-joining it to the batch first lets Spark
    broadcast the batch's keys when there are few enough, so the large table is only scanned.
    """
    return batch_df.join(
        large_df.select(key).join(batch_df, key, "left_semi"), key, "left_anti"
    )
