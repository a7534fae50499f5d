"""Top-k selection, first row per group, and full rankings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from claimsift.operators.joins import join_lookup
from claimsift.operators.slices import get_slice_count, slice_rows
from claimsift.sources.scratch import checkpointed, materialize

RANK_COL = "row_rank"

SortOrder = Sequence[Column | str]


def descending(col_name: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: ``col_name`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last(col_name), *map(asc_nulls_last, tie_breakers)]


def top_rows(df: DataFrame, sort_order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``RANK_COL``. Each task emits only its local top rows."""
    return _rank_by_window(df.orderBy(*sort_order).limit(limit), [], sort_order)


def top_per_group(
    df: DataFrame, keys: Sequence[str], sort_order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with ``RANK_COL``.

    Up to a configured threshold, Spark also applies the limit before the shuffle, so each task
    emits at most ``limit`` rows per hot key. Larger limits filter the full ranking instead.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_per_group(df, keys, sort_order).filter(col(RANK_COL) <= limit)
    ranked = df.withColumn(
        RANK_COL, row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    )
    return ranked.filter(col(RANK_COL) <= limit).withColumn(
        RANK_COL, col(RANK_COL).cast("bigint")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, sort_order, 1).drop(RANK_COL)


def rank_all(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Add a consecutive global rank, starting at 1, as ``RANK_COL``."""
    return _rank_by_slices(df, [], sort_order, df.count())


def sort_with_rank(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Return the result of ``rank_all`` ordered by rank, using a single sort."""
    return _rank_by_slices(df, [], sort_order, df.count(), pin=checkpointed)


def rank_per_group(
    df: DataFrame, keys: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    """Add a consecutive rank within each group, starting at 1, as ``RANK_COL``.

    Keys are counted first to detect skew. Regular keys need one shuffle and a window function;
    hot keys are ranked in range-partitioned slices.
    """
    is_hot = col("count") > slice_rows(df.sparkSession, df.count())
    hot_keys = materialize(df.groupBy(*keys).count().filter(is_hot))
    (hot_row_count,) = hot_keys.select(F.sum("count")).first()
    if not hot_row_count:
        return _rank_by_window(df, keys, sort_order)
    regular_df = _rank_by_window(
        join_lookup(df, hot_keys, keys, "left_anti"), keys, sort_order
    )
    hot_df = _rank_by_slices(
        join_lookup(df, hot_keys, keys, "left_semi"), keys, sort_order, hot_row_count
    )
    return regular_df.unionByName(hot_df)


def _rank_by_window(
    df: DataFrame, keys: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_order)
    return df.withColumn(RANK_COL, row_number().over(window).cast("bigint"))


def _rank_by_slices(
    df: DataFrame,
    keys: Sequence[str],
    sort_order: SortOrder,
    row_count: int,
    pin: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Range-partition and sort, number rows per slice, then offset by the preceding slices."""
    num_slices = get_slice_count(df.sparkSession, row_count)
    if num_slices == 1:
        return _rank_by_window(df, keys, sort_order)
    # Breaking ties by source partition lets a large run of tied rows span several slices.
    # The partition count is explicit, or Spark would coalesce them, as tied rows compress well.
    full_order = [*keys, *sort_order, "_origin"]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_slices, *full_order)
        .sortWithinPartitions(*full_order)
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced = pin(sorted_df.drop("_origin").withColumns(position_cols))

    slice_stats = sliced.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    last_rank = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_stats.select(
        *keys, "_slice", (last_rank - col("_last_place")).alias("_shift")
    )
    # Without keys there is one offset per slice, few enough to broadcast. With keys, the join
    # strategy depends on the materialized size.
    offsets = materialize(offsets) if keys else broadcast(offsets)
    rank = col("_place") + col("_shift")
    return join_lookup(sliced, offsets, [*keys, "_slice"]).select(
        *df.columns, rank.alias(RANK_COL)
    )
