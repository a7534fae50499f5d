"""DataFrame and Column helpers shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    inline,
    lit,
    struct,
    transform,
)

from claimsift.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, read it back, and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    The optimizer may inline a regular column's expression into a downstream filter. If the filter
    uses it inside an array function, it would be re-evaluated for each element.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def constant(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, keeping query planning cheap for large values."""
    return from_json(lit(json.dumps(value)), data_type)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
