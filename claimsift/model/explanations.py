"""Explain fraud scores with exact Shapley values relative to a baseline claim.

A score depends only on the claim's grid cell, so the 128 feature coalitions are evaluated once per
occupied cell. The number of cells is bounded, and the results are joined back to the claims.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    explode,
    floor,
    get,
    getbit,
    lit,
    sequence,
    when,
    zeroifnull,
)

from claimsift.functions.aggregates import explode_records
from claimsift.functions.features import FEATURES, FLAG_FEATURES
from claimsift.model.forest import SCORE_COLUMN, FraudModel
from claimsift.model.grid import CELL_COLUMN, FeatureGrid
from claimsift.sources.scratch import materialize

# A coalition is a subset of the features, encoded as a bitmask with one bit per feature.
_FULL_COALITION_MASK = 2 ** len(FEATURES) - 1


def compute_feature_contributions(
    claims: DataFrame, model: FraudModel, baseline: Mapping[str, float]
) -> DataFrame:
    """Return each feature's contribution to the score, with one row per claim and feature.

    ``claims`` must contain all seven features. A claim's contributions sum to its ``fraud_score``
    minus the ``baseline_score``. Null values are treated as 0, as they are in scoring.
    """
    binned_df = claims.select(
        "claim_id", *FEATURES, model.grid.cell().alias(CELL_COLUMN)
    )
    shapley_df = _compute_cell_contributions(
        binned_df.select(CELL_COLUMN).distinct(), model, baseline
    )
    records = (
        {
            "feature": name,
            "feature_value": zeroifnull(name).cast("double"),
            "baseline_value": float(baseline[name]),
            SCORE_COLUMN: col(SCORE_COLUMN),
            "baseline_score": col("baseline_score"),
            "contribution": col(f"{name}_share"),
        }
        for name in FEATURES
    )
    return binned_df.join(broadcast(materialize(shapley_df)), CELL_COLUMN).select(
        "claim_id", explode_records(records)
    )


def _compute_cell_contributions(
    cells: DataFrame, model: FraudModel, baseline: Mapping[str, float]
) -> DataFrame:
    grid = model.grid
    coalition = col("coalition")
    score = col(SCORE_COLUMN)
    baseline_bins = {
        name: int(np.searchsorted(grid.borders[name], baseline[name]))
        for name in FEATURES
    }
    in_coalition = {
        name: getbit(coalition, lit(bit)) == 1 for bit, name in enumerate(FEATURES)
    }

    def select_bin(name: str, num_bins: int) -> Column:
        claim_bin = floor(col(CELL_COLUMN) / grid.stride(name)) % num_bins
        return when(in_coalition[name], claim_bin).otherwise(baseline_bins[name])

    # Shapley weights: the fraction of permutations in which a feature follows a given set of k others.
    num_features = len(FEATURES)
    weights = lit(
        [
            1 / (num_features * math.comb(num_features - 1, k))
            for k in range(num_features)
        ]
    )
    size = bit_count(coalition)

    def compute_shapley_value(name: str) -> Column:
        weight = when(in_coalition[name], get(weights, size - 1)).otherwise(
            -get(weights, size)
        )
        return F.round(F.sum(weight * score), 12).alias(f"{name}_share")

    coalition_cell = sum(
        grid.stride(name) * select_bin(name, n) for name, n in zip(FEATURES, grid.shape)
    )
    scores_df = model.scores_of(
        _get_coalition_cells(grid, baseline_bins)
    ).withColumnRenamed(CELL_COLUMN, "mixture")
    return (
        cells.withColumn(
            "coalition", explode(sequence(lit(0), lit(_FULL_COALITION_MASK)))
        )
        .withColumn("mixture", coalition_cell)
        .join(broadcast(scores_df), "mixture")
        .groupBy(CELL_COLUMN)
        .agg(
            F.max(when(coalition == _FULL_COALITION_MASK, score)).alias(SCORE_COLUMN),
            F.max(when(coalition == 0, score)).alias("baseline_score"),
            *map(compute_shapley_value, FEATURES),
        )
    )


def _get_coalition_cells(
    grid: FeatureGrid, baseline_bins: Mapping[str, int]
) -> np.ndarray:
    """Return the cells coalitions map to, including invalid flag combinations such as two statuses."""
    cells = grid.real_cells()
    for flag in FLAG_FEATURES:
        flag_bins = np.unravel_index(cells, grid.shape)[FEATURES.index(flag)]
        cells = np.union1d(
            cells, cells + (baseline_bins[flag] - flag_bins) * grid.stride(flag)
        )
    return cells
