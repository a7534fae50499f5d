"""Skew-resistant trailing sums per key that never process a hot key in a single task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    last,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from claimsift.functions.aggregates import alias_columns
from claimsift.operators.cumulative import with_running_totals
from claimsift.operators.joins import join_lookup
from claimsift.operators.slices import slice_rows
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize

# Maps each lookback span (None for unbounded) to {output column name: expression to sum}.
LookbackSpecs = Mapping[timedelta | None, Mapping[str, Column]]

_MOMENT = "_moment"
_BLOCK = "_block"
_REST = "_rest_of_block"


def with_trailing_sums(
    rows: DataFrame, key: str, time: str, lookbacks: LookbackSpecs
) -> DataFrame:
    """Return the rows with a non-null ``time``, adding trailing sums as in ``sums_before``.

    Keys are counted first to detect skew. Regular keys need one shuffle and window functions; hot
    keys are aggregated in slices and joined back. The input is scanned several times.
    """
    spark = rows.sparkSession
    rows = rows.filter(col(time).isNotNull())
    is_hot = col("count") > slice_rows(spark, rows.count())
    hot_keys = materialize(rows.groupBy(key).count().filter(is_hot))
    if hot_keys.isEmpty():
        return _sum_by_windows(rows, key, time, lookbacks)
    regular_df = _sum_by_windows(
        join_lookup(rows, hot_keys, [key], "left_anti"), key, time, lookbacks
    )
    hot_df = materialize(join_lookup(rows, hot_keys, [key], "left_semi"))
    sum_jobs = [
        partial(
            sums_before,
            hot_df.select(key, time, *alias_columns(amounts)),
            key,
            time,
            list(amounts),
            span,
        )
        for span, amounts in lookbacks.items()
    ]
    for sums in run_concurrently(spark, sum_jobs):
        hot_df = join_lookup(hot_df, sums, [key, time])
    return regular_df.unionByName(hot_df)


def _sum_by_windows(
    rows: DataFrame, key: str, time: str, lookbacks: LookbackSpecs
) -> DataFrame:
    """Sum in blocks like ``sums_before``, because Spark recomputes sliding frames for every row."""

    def cumulative_window(
        end: int, order_col: Column, *partition_cols: str
    ) -> WindowSpec:
        window = Window.partitionBy(key, *partition_cols).orderBy(order_col)
        return window.rangeBetween(Window.unboundedPreceding, end)

    def sum_over(
        amounts: Mapping[str, Column], window: WindowSpec
    ) -> dict[str, Column]:
        return {
            name: zeroifnull(F.sum(amount).over(window))
            for name, amount in amounts.items()
        }

    epoch_micros = col(_MOMENT)
    block_suffix = col(_REST)
    rows = rows.repartition(key).withColumn(_MOMENT, unix_micros(time))
    for span, amounts in lookbacks.items():
        if span is None:
            rows = rows.withColumns(
                sum_over(amounts, cumulative_window(-1, epoch_micros))
            )
            continue
        span_micros = span // timedelta(microseconds=1)
        prefix_sums = sum_over(amounts, cumulative_window(-1, epoch_micros, _BLOCK))
        suffix_sums = sum_over(
            amounts, cumulative_window(0, epoch_micros.desc(), _BLOCK)
        )
        previous_suffix = when(block_suffix[_BLOCK] < col(_BLOCK), block_suffix)
        rows = (
            rows.withColumn(_BLOCK, epoch_micros - pmod(epoch_micros, lit(span_micros)))
            .withColumn(_REST, struct(_BLOCK, *alias_columns(suffix_sums)))
            # Take the block suffix sums from the earliest row in each row's lookback window.
            .withColumn(
                _REST,
                last(block_suffix).over(
                    cumulative_window(span_micros, epoch_micros.desc())
                ),
            )
            .withColumns(
                {n: zeroifnull(previous_suffix[n]) + prefix_sums[n] for n in amounts}
            )
        )
    return rows.drop(_MOMENT, _BLOCK, _REST)


def sums_before(
    rows: DataFrame,
    key: str,
    time: str,
    amounts: Sequence[str],
    span: timedelta | None = None,
) -> DataFrame:
    """Compute trailing sums of ``amounts`` for each ``key`` and non-null ``time`` in ``rows``.

    The lookback window is ``[time - span, time)``, with no lower bound if ``span`` is None. Time is
    bucketed into blocks of one span, so a window is a suffix of one block plus a prefix of the
    next. Both are running totals. Nothing is subtracted, so an empty window sums to exactly 0 and
    large amounts outside the window cause no rounding error.
    """
    epoch_micros = unix_micros(time)
    if span is None:
        block, offset = lit(0), epoch_micros
    else:
        offset = pmod(epoch_micros, lit(span // timedelta(microseconds=1)))
        block = epoch_micros - offset

    def make_event(
        block_start: Column, reverse: bool, position: Column, *, is_query: bool
    ) -> Column:
        """Build an event that either queries a running total or adds to it."""
        return struct(
            block_start.alias("block"),
            lit(reverse).alias("backwards"),
            position.alias("place"),
            when(lit(is_query), col(time)).alias(time),
            *(
                (lit(0) if is_query else zeroifnull(name)).alias(name)
                for name in amounts
            ),
        )

    events = [
        make_event(block, False, offset, is_query=True),
        make_event(block, False, offset + 1, is_query=False),
    ]
    if span is not None:
        previous_block = block - span // timedelta(microseconds=1)
        events += [
            make_event(previous_block, True, -offset, is_query=True),
            make_event(block, True, -offset, is_query=False),
        ]
    partition_cols = [key, "block", "backwards"]
    event_totals = (
        rows.filter(col(time).isNotNull())
        .select(key, inline(array(*events)))
        .groupBy(*partition_cols, "place")
        .agg(F.max(time).alias(time), *(F.sum(name).alias(name) for name in amounts))
    )
    query_results = with_running_totals(
        event_totals, partition_cols, "place", amounts
    ).filter(col(time).isNotNull())
    return query_results.groupBy(key, time).agg(
        *(F.sum(f"{n}_so_far").alias(n) for n in amounts)
    )
