"""Filter helpers for partition pruning and avoiding repeated expression evaluation."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from claimsift.functions.clock import Period
from claimsift.schemas import DATE_PARTITION_COLUMNS


def during(df: DataFrame, timestamp_col: str, *periods: Period) -> DataFrame:
    """Filter to rows whose timestamp falls within any of the periods.

    If the table is partitioned by the date of that timestamp, also filter on the partition column
    to enable partition pruning.
    """
    partition_col = DATE_PARTITION_COLUMNS.get(timestamp_col)
    if partition_col in df.columns:
        df = df.filter(
            reduce(or_, (period.touches(partition_col) for period in periods))
        )
    return df.filter(reduce(or_, (period.covers(timestamp_col) for period in periods)))


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on ``col_name`` so it is evaluated once. Rows are unchanged.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference, which could parse a message dozens of times. It cannot push through a generator, so
    the column is passed through a single-element explode. This also starts a new method in the
    generated code, which the JVM would not compile if it grew too large.
    """
    return df.withColumn(col_name, explode(array(col_name)))
