"""Range partitioning of ordered data into slices that can be processed in parallel."""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.functions.draws import uniform
from claimsift.sources.scratch import materialize

SLICE_COL = "slice"

# Maximum rows of one group that a single task may sort. Larger groups are split into slices.
ROWS_PER_TASK_SETTING = "spark.claimsift.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Minimum slice size when shrinking slices to use every core.
_MIN_ROWS = 1_000
# Caps the sample size and the number of boundaries; past this limit, slices grow instead.
_MAX_SLICES = 2**14
_SAMPLE_PER_SLICE = 64


def slice_rows(spark: SparkSession, row_count: int) -> int:
    """Return the target slice size for an input of ``row_count`` rows."""
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return max(
        min(max_rows, max(rows_per_core, _MIN_ROWS)), 1 + row_count // _MAX_SLICES
    )


def get_slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of slices for an input of ``row_count`` rows."""
    return max(1, math.ceil(row_count / slice_rows(spark, row_count)))


def assign_range_slices(df: DataFrame, value_col: str) -> tuple[DataFrame, int]:
    """Return the rows with a ``SLICE_COL`` non-decreasing in ``value_col``, and the slice count.

    Equal values share a slice, so pre-aggregate them to avoid skew. Boundaries are computed from
    a sample and affect only load balancing, not correctness.
    """
    materialized = materialize(df)
    row_count = materialized.count()
    num_slices = get_slice_count(df.sparkSession, row_count)
    if num_slices == 1:
        return materialized.withColumn(SLICE_COL, lit(0.0)), 1
    is_sampled = (
        uniform(0, "slice borders", *materialized.columns) * row_count
        < num_slices * _SAMPLE_PER_SLICE
    )
    sample = np.sort(
        materialized.filter(is_sampled)
        .select(col(value_col).cast("double"))
        .toArrow()[value_col]
    )
    step = max(1, len(sample) // num_slices)
    boundaries = sorted({-math.inf, *sample[step::step].tolist(), math.inf})
    bucketizer = Bucketizer(splits=boundaries, inputCol=value_col, outputCol=SLICE_COL)
    return bucketizer.transform(materialized).withMetadata(SLICE_COL, {}), num_slices
