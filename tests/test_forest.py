"""Test the random forest trained on per-cell counts against row-level results and MLlib."""

import math
import tracemalloc
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from claimsift.functions.features import FEATURES
from claimsift.model import forest, training
from claimsift.model.grid import FeatureGrid
from claimsift.model.registry import SavedModel
from claimsift.model.scoring import score_claims
from claimsift.model.trees import (
    TreeLimits,
    grow_tree,
    votes_of_cells,
    sum_votes_per_cell,
)
from claimsift.plans.claims import warehouse_rows
from claimsift.queries import learning
from claimsift.schemas import LABEL
from claimsift.session import run_concurrently
from claimsift.sources.catalog import read_table
from claimsift.sources.scratch import materialize
from claimsift.sources.synthetic import ClaimGenerator
from tests.support import (
    NOW,
    assert_same_rows,
    claim,
    executed_plan,
    only,
    records,
    table,
)

GRID_SHAPE = (48, 48, 32, 3, 3, 3, 3)


class NoBootstrapRng:
    """RNG stub that disables bootstrapping by sampling every row exactly once."""

    random = np.random.default_rng(0).random

    @staticmethod
    def poisson(row_counts):
        return row_counts


def gini(labels) -> float:
    return 2 * len(labels) * labels.mean() * (1 - labels.mean())


def test_nodes_have_correct_statistics_and_optimal_split_thresholds():
    shape = (6, 5, 2, 2)
    limits = TreeLimits(max_depth=5, min_leaf_rows=4, min_split_rows=10)
    rng = np.random.default_rng(1)
    bins = rng.integers(0, shape, (400, len(shape)))
    labels = (rng.random(400) < bins[:, :3].sum(axis=1) / 10).astype(int)
    pairs = np.c_[np.ravel_multi_index(bins.T, shape), labels]
    cells, row_counts = np.unique(pairs, axis=0, return_counts=True)
    counts = pa.table({"cell": cells[:, 0], "label": cells[:, 1], "rows": row_counts})

    levels = grow_tree(counts, shape, limits, (1.0, 1.0), NoBootstrapRng)
    nodes = pa.concat_tables(map(pa.table, levels)).to_pylist()
    assert max(node["depth"] for node in nodes) == limits.max_depth
    assert sum(node["rows"] for node in nodes if node["split_feature"] is None) == len(
        labels
    )
    for node in nodes:
        low, high = (
            np.unravel_index(node[bound], shape)
            for bound in ("first_cell", "last_cell")
        )
        in_node = ((low <= bins) & (bins <= high)).all(axis=1)
        assert node["rows"] == in_node.sum() >= limits.min_leaf_rows
        assert node["fraud_share"] == pytest.approx(labels[in_node].mean())
        if node["split_feature"] is not None:
            node_labels, values = labels[in_node], bins[in_node, node["split_feature"]]
            splits = [
                (node_labels[values <= cut], node_labels[values > cut])
                for cut in set(values)
            ]
            valid_splits = [
                split
                for split in splits
                if min(map(len, split)) >= limits.min_leaf_rows
            ]
            best_gain = max(
                gini(node_labels) - sum(map(gini, split)) for split in valid_splits
            )
            assert node["rows"] >= limits.min_split_rows and node[
                "gain"
            ] == pytest.approx(best_gain)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tree_memory_grows_slowly_with_occupied_cells():
    def measure_tree_peak(num_occupied):
        rng = np.random.default_rng(0)
        pairs = np.sort(
            rng.choice(2 * math.prod(GRID_SHAPE), num_occupied, replace=False)
        )
        row_counts = rng.integers(1, 20, num_occupied)
        counts = pa.table({"cell": pairs // 2, "label": pairs % 2, "rows": row_counts})
        return measure_peak_bytes(
            lambda: list(grow_tree(counts, GRID_SHAPE, TreeLimits(), (1.0, 1.0), rng))
        )

    assert measure_tree_peak(1_000_000) < 1.5 * measure_tree_peak(100_000)


def test_vote_aggregation_does_not_copy_grid():
    num_cells = math.prod(GRID_SHAPE)
    leaves = pa.record_batch(
        {"first_cell": [0], "last_cell": [num_cells - 1], "fraud_share": [0.5]}
    )
    assert (sum_votes_per_cell([leaves], GRID_SHAPE) == 2**39).all()
    assert (
        measure_peak_bytes(lambda: sum_votes_per_cell([leaves], GRID_SHAPE))
        < 1.1 * 8 * num_cells
    )


def valid_grid_cells() -> np.ndarray:
    return FeatureGrid(
        {name: range(n - 1) for name, n in zip(FEATURES, GRID_SHAPE)}
    ).real_cells()


def test_tree_does_not_allocate_empty_class_bins():
    rng = np.random.default_rng(0)
    cells = np.sort(rng.choice(valid_grid_cells(), 20_000, replace=False))
    counts = pa.table(
        {"cell": cells, "label": rng.integers(0, 2, 20_000), "rows": [9] * 20_000}
    )
    peak = measure_peak_bytes(
        lambda: list(grow_tree(counts, GRID_SHAPE, TreeLimits(), (1.0, 1.0), rng))
    )
    assert peak < 0.5 * 8 * math.prod(GRID_SHAPE)


def test_vote_aggregation_for_cell_subset_does_not_allocate_full_grid():
    rng = np.random.default_rng(0)
    cells = valid_grid_cells()
    bounds = np.sort(rng.integers(0, GRID_SHAPE, (2, 500, len(GRID_SHAPE))), axis=0)
    first, last = (np.ravel_multi_index(bound.T, GRID_SHAPE) for bound in bounds)
    leaf_columns = {
        "first_cell": first,
        "last_cell": last,
        "fraud_share": rng.random(500),
    }
    leaves = [pa.record_batch(leaf_columns)]

    actual = pa.Table.from_batches(votes_of_cells(leaves, GRID_SHAPE, cells))
    np.testing.assert_array_equal(actual["cell"], cells)
    np.testing.assert_array_equal(
        actual["votes"], sum_votes_per_cell(leaves, GRID_SHAPE)[cells]
    )
    peak = measure_peak_bytes(
        lambda: sum(map(len, votes_of_cells(leaves, GRID_SHAPE, cells)))
    )
    assert peak < 0.4 * 8 * math.prod(GRID_SHAPE)


@pytest.mark.parametrize("rows", [100, 200, 40_000, 3_000_000_000])
def test_tree_row_counts_do_not_overflow(rows):
    counts = pa.table({"cell": [0, 3], "label": [0, 1], "rows": [rows, rows]})
    root, leaves = grow_tree(counts, (2, 2), TreeLimits(), (1.0, 1.0), NoBootstrapRng)
    assert [*root["rows"], *leaves["rows"]] == [2 * rows, rows, rows]


def test_fit_trees_streams_nodes_and_ignores_input_order(spark):
    grid = FeatureGrid(dict.fromkeys(FEATURES, [0.5]))
    settings = forest.ForestSettings(trees=11)
    pairs = np.arange(2 * math.prod(grid.shape))
    counts = pa.table(
        {"cell": pairs // 2, "label": pairs % 2, "rows": 1 + pairs**2 % 7}
    )
    shuffled = spark.createDataFrame(
        counts.take(np.random.default_rng(0).permutation(pairs))
    )
    nodes = forest._fit_trees(shuffled, grid, settings, (1.0, 1.0))
    assert "FlatMapGroups" not in executed_plan(nodes)

    grow_reference_tree = partial(
        grow_tree, counts, grid.shape, settings.limits, (1.0, 1.0)
    )
    expected = [
        {"tree": tree, **node}
        for tree in range(settings.trees)
        for level in grow_reference_tree(np.random.default_rng([settings.seed, tree]))
        for node in pa.table(level).to_pylist()
    ]
    assert_same_rows(nodes, expected)


def test_score_table_matches_tree_predictions(
    spark, sample_dir, awkward_dir, saved_model
):
    model = saved_model.load()
    leaves = model.nodes.where("split_feature IS NULL").toPandas()
    assert leaves["depth"].max() == 15 and leaves["rows"].min() >= 4
    low, high = (
        np.transpose(np.unravel_index(leaves[bound], model.grid.shape))
        for bound in ("first_cell", "last_cell")
    )
    for data_dir, label in product((sample_dir, awkward_dir), (0, 1)):
        features = (
            learning.training_features(spark, data_dir)
            .where(f"is_fraud = {label}")
            .limit(20)
        )
        for row in records(model.score(features)):
            bins = [
                np.searchsorted(model.grid.borders[name], row[name])
                for name in FEATURES
            ]
            matched_leaves = leaves[((low <= bins) & (bins <= high)).all(axis=1)]
            assert sorted(matched_leaves["tree"]) == list(range(200))
            assert row["fraud_score"] == pytest.approx(
                matched_leaves["fraud_share"].mean(), abs=1e-12
            )


def test_holdout_auc_is_comparable_to_mllib_forest(spark, large_dir, tmp_path):
    data = training.prepare_training_data(
        read_table(spark, large_dir, "warehouse_claims")
    )
    run = training.train_and_save(
        data, SavedModel(spark, str(tmp_path)), training.MODEL_VERSIONS["v1"]
    )

    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    mllib_forest = RandomForestClassifier(
        labelCol="is_fraud", numTrees=100, maxDepth=10, seed=42
    )
    predictions = mllib_forest.fit(assemble(data.train)).transform(assemble(data.test))
    mllib_auc = BinaryClassificationEvaluator(labelCol="is_fraud", numBins=0).evaluate(
        predictions
    )
    assert run.roc_auc >= mllib_auc - 0.01


def test_oversampling_between_places_of_service_does_not_inflate_false_positives(spark):
    # Most generated fraud is label noise, so oversampled rows are scattered among non-fraud claims.
    def evaluate_holdout(seed):
        claims = materialize(
            warehouse_rows(ClaimGenerator(seed).batch(spark, 50_000, NOW))
        )
        run = training.fit(
            training.prepare_training_data(claims), training.TrainingConfig()
        )
        return only(run.evaluation().where("threshold = 0.5"))

    results = run_concurrently(
        spark, [partial(evaluate_holdout, seed) for seed in (42, 1, 2)]
    )
    assert all(result["fp"] < 85 and result["fraud_recall"] > 0.2 for result in results)
    assert np.mean([result["fraud_precision"] for result in results]) > 0.48


def test_learns_threshold_above_99th_percentile_of_amounts(spark, tmp_path):
    rng = np.random.default_rng(3)
    amounts = np.r_[rng.uniform(0, 1_000, 19_800), rng.uniform(1_000, 20_000, 200)]
    labels = (amounts > 7_300) != (rng.random(len(amounts)) < 0.02)
    claims = [
        claim(str(n), claim_amount=amount, patient_age=n % 90, **{LABEL: int(label)})
        for n, (amount, label) in enumerate(zip(amounts, labels))
    ]
    model = training.train(table(spark, claims), SavedModel(spark, str(tmp_path))).model
    assert any(
        7_200 < bin_edge < 7_400 for bin_edge in model.grid.borders["claim_amount"]
    )

    # Label noise inflates the scores for individual ages, so average over all ages.
    cases = product((1_500.0, 6_900.0, 7_700.0), range(90))
    test_df = table(
        spark, [claim(claim_amount=amount, patient_age=age) for amount, age in cases]
    )
    means = dict(
        score_claims(test_df, model)
        .groupBy("claim_amount")
        .avg("fraud_score")
        .collect()
    )
    assert means[1_500] < 0.5 and means[6_900] < 0.5 and means[7_700] > 0.95
