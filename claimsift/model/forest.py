"""Random forest fraud model, trained on per-cell counts and applied as a score lookup table.

Spark aggregates the training rows to per-cell counts in one pass. The grid bounds the size of that
table, so the remaining work is independent of the row count. MLlib's random forest cannot train on
counts because it would sample and count cells instead of rows, and on raw rows it needs one pass
per level for each batch of trees. The trees are therefore fitted with NumPy inside Spark tasks.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, isnull, lit

from claimsift import schemas
from claimsift.functions.features import FEATURES
from claimsift.model import trees
from claimsift.model.grid import CELL_COLUMN, DEFAULT_MAX_BINS, FeatureGrid
from claimsift.model.training_set import SEED, TARGET
from claimsift.model.trees import VOTE_UNIT, TreeLimits, grow_tree, votes_of_cells
from claimsift.schemas import INTEGER, NUMBER
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize

SCORE_COLUMN = "fraud_score"

CELL_SCORES_SCHEMA = schemas.columns(**{CELL_COLUMN: INTEGER, SCORE_COLUMN: NUMBER})

# One row per tree node. ``split_feature`` is an index into ``FEATURES``, or null for a leaf.
NODES_SCHEMA = schemas.columns(
    tree=INTEGER,
    depth=INTEGER,
    first_cell=INTEGER,
    last_cell=INTEGER,
    rows=INTEGER,
    fraud_share=NUMBER,
    split_feature=INTEGER,
    gain=NUMBER,
)

# Serialize the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults are the production settings."""

    trees: int = 200
    limits: TreeLimits = TreeLimits()
    seed: int = SEED
    max_bins: int = DEFAULT_MAX_BINS


@dataclass(frozen=True)
class ModelRelease:
    """The version and training timestamp of a saved model."""

    version: int
    trained_at: datetime


@dataclass(frozen=True)
class FraudModel:
    """A fitted forest: its nodes (``NODES_SCHEMA``) and the fraud probability of each valid cell."""

    grid: FeatureGrid
    nodes: DataFrame
    cell_scores: DataFrame
    importances: Mapping[str, float]
    release: ModelRelease | None = None

    def score(self, df: DataFrame, output_col: str = SCORE_COLUMN) -> DataFrame:
        """Add the fraud probability to a batch or streaming DataFrame with the seven features."""
        # The grid size caps the broadcast at a million rows, regardless of the training data.
        scores_df = broadcast(
            self.cell_scores.withColumnRenamed(SCORE_COLUMN, output_col)
        )
        return (
            df.withColumn(CELL_COLUMN, self.grid.cell())
            .join(scores_df, CELL_COLUMN, "left")
            .drop(CELL_COLUMN)
        )

    def scores_of(self, cells: np.ndarray) -> DataFrame:
        """Return a table like ``cell_scores`` covering ``cells``, even those no claim can map to."""
        if np.isin(cells, self.grid.real_cells()).all():
            return self.cell_scores
        return _compute_cell_scores(
            self.nodes, self.grid, cells, self.nodes.filter("depth = 0").count()
        )


def cell_counts(df: DataFrame, grid: FeatureGrid) -> DataFrame:
    """Count ``rows`` per ``cell`` and ``label``, with partial aggregation before the shuffle."""
    grouped = df.groupBy(grid.cell().alias(CELL_COLUMN), col(TARGET).alias("label"))
    return materialize(grouped.agg(count("*").alias("rows")))


def fit_forest(
    counts_df: DataFrame,
    grid: FeatureGrid,
    settings: ForestSettings,
    class_weights: tuple[float, float] = (1.0, 1.0),
) -> FraudModel:
    """Fit a random forest on ``cell_counts``. The result is independent of cluster size."""
    nodes = materialize(_fit_trees(counts_df, grid, settings, class_weights))
    summary_jobs = [
        partial(_compute_cell_scores, nodes, grid, grid.real_cells(), settings.trees),
        partial(_compute_feature_importances, nodes),
    ]
    return FraudModel(
        grid, nodes, *run_concurrently(counts_df.sparkSession, summary_jobs)
    )


def _fit_trees(
    counts_df: DataFrame,
    grid: FeatureGrid,
    settings: ForestSettings,
    class_weights: tuple[float, float],
) -> DataFrame:
    """Fit the trees across one partition per core, replicating the counts to each partition."""
    tree_count = settings.trees
    limits = settings.limits
    seed = settings.seed
    shape = grid.shape
    num_partitions = min(
        tree_count, counts_df.sparkSession.sparkContext.defaultParallelism
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        counts_table = pa.Table.from_batches(input_batches)
        for tree_id in range(
            counts_table["grove"][0].as_py(), tree_count, num_partitions
        ):
            rng = np.random.default_rng([seed, tree_id])
            for level in grow_tree(counts_table, shape, limits, class_weights, rng):
                yield pa.record_batch(
                    {"tree": np.full(len(level["depth"]), tree_id), **level}
                )

    replicated_df = counts_df.withColumn(
        "grove", explode(lit(list(range(num_partitions))))
    )
    sorted_df = replicated_df.repartitionById(
        num_partitions, "grove"
    ).sortWithinPartitions(CELL_COLUMN, "label")
    return sorted_df.mapInArrow(fit_partition, NODES_SCHEMA)


def _compute_cell_scores(
    nodes: DataFrame, grid: FeatureGrid, cells: np.ndarray, tree_count: int
) -> DataFrame:
    """Score each cell by averaging its leaf's fraud rate across all trees."""
    sum_votes = partial(votes_of_cells, shape=grid.shape, cells=cells.astype(np.int32))
    leaves_df = nodes.filter(isnull("split_feature")).select(
        "first_cell", "last_cell", "fraud_share"
    )
    return materialize(
        leaves_df.mapInArrow(
            sum_votes, schemas.columns(**{CELL_COLUMN: INTEGER}, votes=INTEGER)
        )
        .groupBy(CELL_COLUMN)
        .agg((F.sum("votes") * VOTE_UNIT / tree_count).alias(SCORE_COLUMN))
    )


def _compute_feature_importances(nodes: DataFrame) -> dict[str, float]:
    """Return each feature's normalized decrease in Gini impurity, weighting all trees equally."""
    gain = col("gain")
    importances = dict(
        nodes.filter(gain > 0)
        .groupBy("tree", "split_feature")
        .agg(F.sum(gain).alias("gain"))
        .withColumn("share", gain / F.sum(gain).over(Window.partitionBy("tree")))
        .groupBy("split_feature")
        .sum("share")
        .collect()
    )
    total = sum(importances.values()) or 1.0
    return {
        name: importances.get(index, 0.0) / total for index, name in enumerate(FEATURES)
    }
