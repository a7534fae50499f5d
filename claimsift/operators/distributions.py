"""Two-sample Kolmogorov-Smirnov (KS) test for comparing distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from claimsift.operators.cumulative import with_running_totals

_SERIES_TERMS = 100
# Below this value the series converges too slowly, and its limit is 1 to twelve decimal places.
_MIN_SCALED_STATISTIC = 0.2
_MIN_P_VALUE = 1e-12


def unpivot_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to (``feature``, ``value``) rows, casting values to double and dropping nulls."""
    value_cols = [col(name).cast("double").alias(name) for name in features]
    return df.unpivot(list(keys), value_cols, "feature", "value").filter(
        col("value").isNotNull()
    )


def ks_test(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample sizes, exact ``ks_statistic`` and asymptotic ``p_value`` per group.

    ``counts_df`` has one row per group and distinct ``value``, with its frequency in the
    ``baseline`` and ``recent`` samples. Groups with an empty sample are omitted.
    """
    cumulative_df = with_running_totals(
        counts_df, keys, "value", ["baseline", "recent"]
    )
    cdf_diff = try_divide("baseline_so_far", "baseline_total") - try_divide(
        "recent_so_far", "recent_total"
    )
    stats_df = cumulative_df.groupBy(*keys).agg(
        F.sum("baseline").alias("baseline_count"),
        F.sum("recent").alias("recent_count"),
        F.max(F.abs(cdf_diff)).alias("ks_statistic"),
    )
    return with_p_value(stats_df.filter(col("ks_statistic").isNotNull()))


def with_p_value(stats_df: DataFrame) -> DataFrame:
    """Add the asymptotic ``p_value``, computed from ``ks_statistic`` and the two sample sizes."""
    n = col("baseline_count").cast("double")
    m = col("recent_count")
    scaled_statistic = col("ks_statistic") * sqrt(n * m / (n + m))
    return stats_df.withColumn("p_value", kolmogorov_survival(scaled_statistic))


def kolmogorov_survival(scaled_statistic: Column) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution at ``scaled_statistic``."""
    series = aggregate(
        sequence(lit(1), lit(_SERIES_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + 2 * F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * scaled_statistic, 2)),
    )
    return (
        when(scaled_statistic < _MIN_SCALED_STATISTIC, 1.0)
        .when(series < _MIN_P_VALUE, 0.0)
        .otherwise(least(series, lit(1.0)))
    )


def ks_estimate(
    df: DataFrame, features: Sequence[str], is_recent_col: str, max_error: float
) -> DataFrame:
    """Compute sample sizes and a ``ks_estimate`` within ``max_error`` per feature, in one pass.

    A quantile sketch reduces each sample to evenly spaced quantiles, from which the statistic is
    computed. The sketch and the spacing each contribute a fifth of ``max_error`` per sample.
    """
    accuracy = round(5 / max_error)
    num_quantiles = accuracy // 2
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )

    def build_sketch(name: str) -> Column:
        quantiles = percentile_approx(col(name).cast("double"), probabilities, accuracy)
        return struct(count(name).alias("size"), quantiles.alias("points")).alias(name)

    sketches_df = df.groupBy(is_recent_col).agg(*map(build_sketch, features))
    quantiles_df = sketches_df.unpivot(
        is_recent_col, list(features), "feature", "sketch"
    ).select(
        is_recent_col, "feature", "sketch.size", explode("sketch.points").alias("value")
    )
    is_recent = col(is_recent_col)
    # The default frame includes all ties with the current row, so equal values accumulate together.
    cumulative_window = Window.partitionBy("feature").orderBy("value")
    cumulative_diff = F.sum(when(is_recent, 1).otherwise(-1)).over(cumulative_window)
    return (
        quantiles_df.withColumn("lead", cumulative_diff)
        .groupBy("feature")
        .agg(
            F.max(when(~is_recent, col("size"))).alias("baseline_count"),
            F.max(when(is_recent, col("size"))).alias("recent_count"),
            (F.max(F.abs("lead")) / num_quantiles).alias("ks_estimate"),
        )
        .dropna()
    )
