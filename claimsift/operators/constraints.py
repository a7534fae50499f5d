"""Validation of unique key, not-null and maximum length constraints before inserting rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exists,
    isnull,
    length,
    lit,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from claimsift.operators.ranking import SortOrder
from claimsift.schemas import REJECTION_REASON

_LANE = "_lane"
_FINAL_LANE = -1


def missing_value_reason(required_cols: Sequence[str]) -> Column:
    """Return a message naming the first required column that is null, or null if there is none."""
    return coalesce(*(when(isnull(name), f"{name} is null") for name in required_cols))


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table. An array's length limit applies to its items, which can't be null."""

    key: str
    required: Sequence[str]
    max_lengths: Mapping[str, int]

    def first_violation(self, schema: StructType) -> Column:
        """Return the first row-level constraint violation, or null if there is none."""
        checks = [
            (
                _list_violation_reason(name, limit)
                if isinstance(schema[name].dataType, ArrayType)
                else when(length(name) > limit, f"{name} is longer than {limit}")
            )
            for name, limit in self.max_lengths.items()
        ]
        return coalesce(missing_value_reason(self.required), *checks)


def _list_violation_reason(name: str, limit: int) -> Column:
    too_long = exists(name, lambda item: length(item) > limit)
    return when(exists(name, isnull), f"{name} has a null item").when(
        too_long, f"{name} has an item longer than {limit}"
    )


def validate_inserts(
    df: DataFrame,
    existing_df: DataFrame,
    constraints: TableConstraints,
    dedup_order: SortOrder,
) -> DataFrame:
    """Add a ``REJECTION_REASON`` column to ``df``, which is null for rows that can be inserted.

    Among valid rows with the same key, only the first by ``dedup_order`` is accepted. Deduplication
    runs in two stages so a hot key never ends up in a single task: rows are first ranked within
    each input partition, then only the top row from each partition is ranked globally.
    """
    key = constraints.key
    # Break ties on all columns, preferring non-null values, so input order doesn't matter.
    sort_cols = [
        col(REJECTION_REASON).isNotNull(),
        *dedup_order,
        *map(asc_nulls_last, df.columns),
    ]
    is_first = (
        row_number().over(Window.partitionBy(key, _LANE).orderBy(*sort_cols)) == 1
    )
    existing_keys_df = (
        existing_df.select(key)
        .join(df.select(key).distinct(), key, "left_semi")
        .distinct()
        .withColumns({_LANE: lit(_FINAL_LANE), "_taken": lit(True)})
    )
    is_global_first = is_first & (col(_LANE) == _FINAL_LANE)
    conflict_reason = when(~is_global_first, f"{key} is repeated").when(
        col("_taken"), f"{key} is already stored"
    )
    return (
        df.withColumn(REJECTION_REASON, constraints.first_violation(df.schema))
        .withColumn(_LANE, spark_partition_id())
        .withColumn(_LANE, when(is_first, _FINAL_LANE).otherwise(col(_LANE)))
        .join(existing_keys_df, [key, _LANE], "left")
        .select(
            *df.columns,
            coalesce(REJECTION_REASON, conflict_reason).alias(REJECTION_REASON),
        )
    )


def split_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) DataFrames based on ``REJECTION_REASON``."""
    is_rejected = col(REJECTION_REASON).isNotNull()
    return validated_df.filter(~is_rejected).drop(
        REJECTION_REASON
    ), validated_df.filter(is_rejected)
