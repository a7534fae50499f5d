"""Running totals and exact medians that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct, zeroifnull

from claimsift.operators.slices import SLICE_COL, assign_range_slices

_CHUNK_COL = "_piece"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and a group ``<col>_total`` per sum column.

    ``df`` must have one row per group and non-null ``order_col`` value. A chunk is the part of a
    group within one range slice. Each chunk is summed independently and then offset by the totals
    of the preceding chunks, so no window spans more than one slice, or one row per slice.
    """
    direction = desc if descending else asc
    sliced_df, num_slices = assign_range_slices(df, order_col)
    if num_slices == 1:
        group_window = Window.partitionBy(*keys).orderBy(direction(order_col))
        return _with_window_totals(sliced_df.drop(SLICE_COL), group_window, sum_cols)

    chunk_key = struct(*keys, SLICE_COL)
    chunk_totals_df = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_window = Window.partitionBy(*keys).orderBy(direction(SLICE_COL))
    preceding_frame = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = chunk_totals_df.select(
        chunk_key.alias(_CHUNK_COL),
        *(
            zeroifnull(F.sum(name).over(preceding_frame)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(_whole(offset_window)).alias(f"{name}_total")
            for name in sum_cols
        ),
    )
    chunk_window = Window.partitionBy(_CHUNK_COL).orderBy(direction(order_col))
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far")
        + F.sum(name).over(_cumulative_frame(chunk_window))
        for name in sum_cols
    }
    joined_df = sliced_df.withColumn(_CHUNK_COL, chunk_key).join(offsets_df, _CHUNK_COL)
    return joined_df.withColumns(running_totals).drop(_CHUNK_COL, SLICE_COL)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_window_totals(
    df: DataFrame, window: WindowSpec, sum_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        "*",
        *(
            F.sum(name).over(_cumulative_frame(window)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(_whole(window)).alias(f"{name}_total") for name in sum_cols),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for even counts.

    Nulls are ignored, so all-null groups are omitted. Equal values are aggregated before sorting.
    """
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    running_count = col("count_so_far")
    total = col("count_total")
    return (
        with_running_totals(counts_df, keys, value_col, ["count"])
        .filter(
            (2 * running_count >= total) & (2 * (running_count - col("count")) <= total)
        )
        .groupBy(*keys)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )
