"""Helper expressions for aggregations."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
)

_SKETCH_ACCURACY = 2_000


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def asc_nulls_last_keys(*column_names: str) -> list[Column]:
    """Return ``min_by`` ordering keys that sort the columns ascending, nulls last."""
    return [key for name in column_names for key in (isnull(name), col(name))]


def latest_first_keys(time_column: str) -> list[Column]:
    """Return ``min_by`` ordering keys that sort a timestamp column descending, nulls last."""
    return [isnull(time_column), -unix_micros(time_column)]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def approximate_quantiles(column: Column, **probabilities: float) -> list[Column]:
    """Return the named quantiles, computed from one sketch with at most 0.05% rank error."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), _SKETCH_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]
