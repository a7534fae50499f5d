"""The grid of feature bins used to train and apply the forest.

Distributed trees split on a few dozen bins per feature rather than on raw values. A cell is one
combination of all seven features' bins, and the forest cannot distinguish claims within a cell.
Explicit cells let any number of claims be aggregated to counts for training and scored by lookup.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log10,
    when,
    zeroifnull,
)

from claimsift.functions.features import FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from claimsift.model.training_set import TARGET
from claimsift.operators.distributions import unpivot_features

CELL_COLUMN = "cell"

# Three numeric features with this many bins and four flags with three bins give at most 8,957,952
# cells. One ninth of them are valid for real claims.
DEFAULT_MAX_BINS = 48
# Each task holds one value per cell in memory, which takes a third of a gigabyte at this limit.
_MAX_BINS_LIMIT = 80

# Chi-squared threshold above which a difference in fraud rate across a bin edge is significant. It
# is high because each edge is the best of hundreds of candidates (multiple comparisons).
_SIGNIFICANCE_THRESHOLD = 12.0

# Significant digits of candidate bin edges. This gives 900 candidates per order of magnitude,
# regardless of the row count.
_BIN_EDGE_DIGITS = 3

# A flag is 0, fractional or 1. Only synthetic rows have fractions; rounding them would make the
# forest predict fraud for far more real claims than one trained on the raw values.
_FLAG_BIN_EDGES = [0.0, math.nextafter(1.0, 0.0)]
_FRACTION, _SET = 1, 2


@dataclass(frozen=True)
class FeatureGrid:
    """Ascending bin edges for each feature. A value equal to an edge belongs to the lower bin."""

    borders: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int = DEFAULT_MAX_BINS) -> "FeatureGrid":
        """Place bin edges where the fraud rate changes, even in sparse tails.

        Spark counts all rows by class and candidate edge. If there are more change points than
        ``max_bins`` allows, those with the lowest gain are dropped.
        """
        if not 2 <= max_bins <= _MAX_BINS_LIMIT:
            raise ValueError(f"A feature can have from 2 to {_MAX_BINS_LIMIT} bins")
        histogram = (
            unpivot_features(df, [TARGET], NUMERIC_FEATURES)
            .groupBy(
                "feature", _round_up_to_significant_digits(col("value")).alias("border")
            )
            .agg(count("*").alias("rows"), F.sum(TARGET).alias("frauds"))
            .collect()
        )
        numeric_edges = {
            name: _compute_bin_edges(
                sorted(row[1:] for row in histogram if row[0] == name), max_bins
            )
            for name in NUMERIC_FEATURES
        }
        return cls({**numeric_edges, **dict.fromkeys(FLAG_FEATURES, _FLAG_BIN_EDGES)})

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(self.borders[name]) + 1 for name in FEATURES)

    def stride(self, name: str) -> int:
        """Return the cell index offset between adjacent bins of the given feature."""
        return math.prod(self.shape[FEATURES.index(name) + 1 :])

    def cell(self) -> Column:
        """Return an expression for a row's cell index. Null values are treated as 0."""

        def build_bin_sql(name: str) -> str:
            value_sql = f"nvl({name}, 0)"
            edges = self.borders[name]
            if name in FLAG_FEATURES:
                return _build_bin_search_sql(value_sql, edges)
            # Outside a lambda, a long search makes the stage's generated code too large for the JVM to compile.
            return f"transform(array(double({value_sql})), x -> {_build_bin_search_sql('x', edges)})[0]"

        return expr(
            " + ".join(
                f"{self.stride(name)} * {build_bin_sql(name)}" for name in FEATURES
            )
        )

    def real_cells(self) -> np.ndarray:
        """Return the cells valid for real claims: binary flags, at most one set per source column."""
        bins = dict(zip(FEATURES, np.indices(self.shape, sparse=True)))
        is_valid = np.ones(self.shape, dtype=bool)
        for flag, (column, _) in FLAG_FEATURES.items():
            exclusive_flags = [
                other
                for other, (source, _) in FLAG_FEATURES.items()
                if source == column
            ]
            is_valid &= (bins[flag] != _FRACTION) & (
                sum(bins[name] == _SET for name in exclusive_flags) <= 1
            )
        return np.flatnonzero(is_valid)


def _compute_bin_edges(
    histogram: Sequence[tuple[float, int, int]], max_bins: int
) -> list[float]:
    """Return bin edges at fraud rate change points, using quantiles for the remaining bins."""
    values, row_counts, fraud_counts = np.array(histogram, float).reshape(-1, 3).T
    if len(values) < 2:
        return []
    split_indices = _find_split_points(row_counts, fraud_counts, max_bins - 1)
    num_quantiles = max_bins - len(split_indices)
    quantile_indices = np.searchsorted(
        row_counts.cumsum(),
        row_counts.sum() * np.arange(1, num_quantiles) / num_quantiles,
    )
    edge_indices = np.unique(
        np.minimum([*split_indices, *quantile_indices], len(values) - 2)
    )
    return (values[edge_indices] / 2 + values[edge_indices + 1] / 2).tolist()


def _find_split_points(
    row_counts: np.ndarray, fraud_counts: np.ndarray, max_splits: int
) -> list[int]:
    """Return the histogram indices after which a single-feature tree, grown best-first, splits."""
    split_indices, heap = [], []

    def push_best_split(start: int, end: int) -> None:
        if split := _find_significant_split(
            row_counts[start:end], fraud_counts[start:end]
        ):
            gain, offset = split
            heapq.heappush(heap, (-gain, start, start + offset, end))

    push_best_split(0, len(row_counts))
    while heap and len(split_indices) < max_splits:
        _, start, split_index, end = heapq.heappop(heap)
        split_indices.append(split_index)
        push_best_split(start, split_index + 1)
        push_best_split(split_index + 1, end)
    return sorted(split_indices)


def _find_significant_split(
    row_counts: np.ndarray, fraud_counts: np.ndarray
) -> tuple[float, int] | None:
    """Return the best split's Gini gain and index, or None if it is not statistically significant."""
    fraud_rate = fraud_counts.sum() / row_counts.sum()
    left_counts = row_counts.cumsum()[:-1]
    residuals = fraud_counts.cumsum()[:-1] - fraud_rate * left_counts
    gains = (
        residuals**2
        * row_counts.sum()
        / (left_counts * (row_counts.sum() - left_counts))
    )
    if gains.max(initial=0) <= _SIGNIFICANCE_THRESHOLD * fraud_rate * (1 - fraud_rate):
        return None
    return gains.max(), int(gains.argmax())


def _round_up_to_significant_digits(value: Column) -> Column:
    """Round ``value`` toward positive infinity to ``_BIN_EDGE_DIGITS`` significant digits."""
    exponent = zeroifnull(floor(log10(F.abs(value)))) + 1 - _BIN_EDGE_DIGITS
    # Positive powers of ten are exact in floating point but their inverses are not, hence two branches.
    scale = F.pow(10.0, least(F.abs(exponent), lit(300)))
    return when(exponent < 0, ceil(value * scale) / scale).otherwise(
        ceil(value / scale) * scale
    )


def _build_bin_search_sql(
    value_sql: str, edges: Sequence[float], first_bin: int = 0
) -> str:
    """Build a SQL expression that finds the bin of ``value_sql`` by binary search."""
    if not edges:
        return str(first_bin)
    middle = len(edges) // 2
    left_sql = _build_bin_search_sql(value_sql, edges[:middle], first_bin)
    right_sql = _build_bin_search_sql(
        value_sql, edges[middle + 1 :], first_bin + middle + 1
    )
    return f"if({value_sql} <= double('{edges[middle]!r}'), {left_sql}, {right_sql})"
