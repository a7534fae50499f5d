"""Test nearest-neighbour search and oversampling against brute-force pairwise distances."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimsift import schemas
from claimsift.functions.features import FEATURES
from claimsift.operators.boxes import Boxes
from claimsift.operators.neighbours import _NeighbourSearch, find_nearest_neighbours
from claimsift.operators.oversampling import oversample
from claimsift.operators.ranking import RANK_COL
from claimsift.queries import learning
from tests.support import assert_same_rows, records, table

AXES = ["x", "y", "z"]
SCHEMA = schemas.columns(
    name=schemas.INTEGER, **dict.fromkeys(AXES, schemas.NUMBER), label=schemas.INTEGER
)


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    long_tailed = np.c_[rng.lognormal(6, 2, 1500), rng.integers(0, 90, (1500, 2))]
    return {
        "long tail": long_tailed,
        "a third identical": np.r_[
            long_tailed[:1000], np.tile(long_tailed[0], (500, 1))
        ],
        "lattice full of ties": rng.integers(0, 8, (1500, 3)).astype(float),
        "flat but for outliers": np.c_[
            [0] * 597 + [1e9, -1e9, 5e8], rng.random((600, 2))
        ],
        "all identical": np.ones((40, 3)),
        "signed zeros": np.array([[0.0, -0.0, 1.0], [-0.0, 0.0, 1.0]] * 5),
        "fewer than asked for": long_tailed[:4],
        "alone": long_tailed[:1],
        "nothing": long_tailed[:0],
    }


def points_to_dataframe(spark, points, labels=None):
    labels = np.ones(len(points), dtype=int) if labels is None else labels
    rows = [
        dict(zip(SCHEMA.names, (i, *points[i], labels[i]))) for i in range(len(points))
    ]
    return table(spark, rows, SCHEMA)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - points[None], axis=2)


@pytest.mark.parametrize("shape", make_point_clouds())
def test_exact_search_matches_brute_force(spark, as_if_large, shape):
    points = make_point_clouds()[shape]
    distance_matrix = pairwise_distances(points)
    results = records(
        find_nearest_neighbours(
            points_to_dataframe(spark, points), "name", AXES, 5, region_points=50
        )
    )
    assert sorted(row["id"] for row in results) == list(range(len(points)))
    for row in results:
        neighbour_ids = [neighbour["id"] for neighbour in row["neighbours"]]
        distances = [neighbour["distance"] for neighbour in row["neighbours"]]
        assert len({row["id"], *neighbour_ids}) == len(neighbour_ids) + 1
        np.testing.assert_allclose(distances, distance_matrix[row["id"], neighbour_ids])
        np.testing.assert_allclose(distances, np.sort(distance_matrix[row["id"]])[1:6])


@pytest.mark.parametrize("shape", ["long tail", "lattice full of ties"])
def test_approximate_search_meets_distance_and_recall_bounds(spark, shape):
    points = make_point_clouds()[shape]
    exact_distances = np.sort(pairwise_distances(points))[:, 1:6]
    df = points_to_dataframe(spark, points)
    result_df = find_nearest_neighbours(
        df, "name", AXES, 5, reach=0.5, region_points=50
    ).orderBy("id")
    distances = np.array(
        [[n["distance"] for n in row["neighbours"]] for row in records(result_df)]
    )
    assert np.all(distances <= 2 * exact_distances + 1e-9)
    assert np.mean(distances <= exact_distances[:, -1:] + 1e-9) >= 0.9


def test_region_search_processes_query_batches_lazily():
    rng = np.random.default_rng(0)
    points = rng.random((300, 3))
    query_points = rng.random((9_700, 3))
    columns = {
        "id": [*range(300), *[None] * len(query_points)],
        "point": np.r_[points, query_points].tolist(),
        RANK_COL: [1] * 300 + [None] * len(query_points),
        "radius": [None] * 300 + [3.0] * len(query_points),
    }
    pending_batches = pa.table(columns).to_batches(2_500)
    input_batches = (pending_batches.pop(0) for _ in range(len(pending_batches)))
    output_batches = _NeighbourSearch(
        Boxes.around(points, 300), wanted=6, reach=1.0
    ).find(input_batches)
    first_batch = next(output_batches)
    assert len(pending_batches) == 3 and len(first_batch) < 2_000

    results = pa.Table.from_batches([first_batch, *output_batches]).to_pylist()
    assert sorted(row["point"] for row in results) == sorted(query_points.tolist())
    for row in results:
        expected_ids = np.linalg.norm(points - row["point"], axis=1).argsort()[:6]
        assert [neighbour["id"] for neighbour in row["found"]] == expected_ids.tolist()


@pytest.mark.parametrize(
    "shape", ["long tail", "lattice full of ties", "flat but for outliers"]
)
def test_points_per_box_stay_near_target(shape):
    points = np.unique(make_point_clouds()[shape], axis=0)
    sizes = Counter(Boxes.around(points, 32).home(points)[1]).values()
    assert 8 <= min(sizes) and max(sizes) <= 64


@pytest.mark.parametrize(
    ("query", "recall"),
    [(learning.fraud_neighbours, 1.0), (learning.fraud_neighbours_approx, 0.9)],
)
def test_fraud_neighbour_queries(spark, data_dir, query, recall):
    vectors = {}
    for row in records(
        learning.training_features(spark, data_dir).filter("is_fraud = 1")
    ):
        vector = [row[name] for name in FEATURES]
        vectors[row["claim_id"]] = min(vector, vectors.get(row["claim_id"], vector))
    index_by_id = {claim_id: i for i, claim_id in enumerate(vectors)}
    distance_matrix = pairwise_distances(
        np.array(list(vectors.values())).reshape(-1, len(FEATURES))
    )

    results = records(query(spark, data_dir))
    pairs = [
        (index_by_id[row["claim_id"]], index_by_id[row["neighbour_claim_id"]])
        for row in results
    ]
    assert (
        len({pair for pair in pairs if pair[0] != pair[1]})
        == len(results)
        == 5 * len(vectors)
    )
    assert {(row["claim_id"], row["neighbour_rank"]) for row in results} == {
        (claim_id, rank) for claim_id in vectors for rank in range(1, 6)
    }
    np.testing.assert_allclose(
        [row["distance"] for row in results], [distance_matrix[pair] for pair in pairs]
    )
    assert sum(
        distance_matrix[a, b] <= np.sort(distance_matrix[a])[5] + 1e-9 for a, b in pairs
    ) >= recall * len(pairs)


@pytest.mark.parametrize("rare", [0, 1])
def test_synthetic_rows_interpolate_between_minority_neighbours(
    spark, as_if_large, rare
):
    points = make_point_clouds()["a third identical"]
    is_minority = np.arange(len(points)) % 10 == 0
    labelled_df = points_to_dataframe(spark, points, (is_minority == rare) * 1)
    rows = records(oversample(labelled_df, "name", AXES, "label", 42))
    synthetic = [row for row in rows if row["is_synthetic"]]
    assert Counter(row["label"] for row in rows) == {0: 1350, 1: 1350}
    assert sorted(row["name"] for row in rows if not row["is_synthetic"]) == list(
        range(1500)
    )

    distance_matrix = pairwise_distances(points)
    for row in synthetic:
        base = row["name"]
        neighbour = row["neighbour_name"]
        gap = row["gap"]
        assert (
            base != neighbour
            and is_minority[base]
            and is_minority[neighbour]
            and 0 <= gap < 1
        )
        assert (
            distance_matrix[base, neighbour]
            <= np.sort(distance_matrix[base, is_minority])[5] + 1e-9
        )
        interpolated = points[base] + gap * (points[neighbour] - points[base])
        np.testing.assert_allclose([row[axis] for axis in AXES], interpolated)
    assert np.mean([row["gap"] for row in synthetic]) == pytest.approx(
        0.5, abs=1.5 / 1200**0.5
    )
    assert len({row["name"] for row in synthetic}) > 140


def test_oversampling_is_independent_of_row_order(spark):
    points = make_point_clouds()["lattice full of ties"]
    df = points_to_dataframe(spark, points, (np.arange(len(points)) % 4 == 0) * 1)
    input_dfs = df, df.repartition(3, "z")
    first_df, second_df = (
        oversample(input_df, "name", AXES, "label", 42) for input_df in input_dfs
    )
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(("rare_rows", "added"), [(0, 0), (5, 0), (6, 8), (10, 0)])
def test_oversampling_requires_six_minority_rows(spark, rare_rows, added):
    df = points_to_dataframe(
        spark, make_point_clouds()["long tail"][:20], (np.arange(20) < rare_rows) * 1
    )
    assert oversample(df, "name", AXES, "label", 42).count() == 20 + added


def test_balanced_training_set_preserves_original_rows(spark, data_dir):
    original_df = learning.training_features(spark, data_dir)
    balanced_df = learning.balance_training_set(spark, data_dir)
    cast_columns = [
        balanced_df[name].cast(data_type) for name, data_type in original_df.dtypes
    ]
    assert_same_rows(
        balanced_df.filter("NOT is_synthetic").select(*cast_columns), original_df
    )
    assert (
        balanced_df.filter("is_fraud = 1").count()
        == original_df.filter("is_fraud = 0").count()
    )
