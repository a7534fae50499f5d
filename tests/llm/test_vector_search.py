"""Test that pivot index search returns exactly the same results as brute-force search."""

import math
import re

import numpy as np
import pytest

from claimsift.llm import queries, vector_search
from tests.llm.corpora import make_dataframe, run_sql, with_clashing_columns
from tests.support import assert_same_rows, executed_plan, records

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-math.sumprod(query[: len(v)], v[: len(query)]), row_id)
            for row_id, v in rows
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        for rank, (score, vec_id) in enumerate(top_k, 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def assert_matches_brute_force(spark, rows, query_rows, k, **options):
    index = vector_search.build_index(
        make_dataframe(spark, VECTOR_SCHEMA, rows), **options
    )
    expected = list(brute_force_search(rows, query_rows, k))
    assert_same_rows(
        index.search(make_dataframe(spark, VECTOR_SCHEMA, query_rows * 2), k), expected
    )
    return index, expected


def test_sample_embeddings_match_reference_sql(spark, large_dir):
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, large_dir, "embeddings")
    assert_same_rows(queries.top_inner_products(spark, large_dir), expected)


def test_clustered_search_is_exact_and_prunes_most_cells(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 300, (8, 16))
    points = centroids[rng.integers(8, size=6000)] + rng.normal(0, 20, (6000, 16))
    rows = list(enumerate(points.astype(int).tolist()))
    index, hits = assert_matches_brute_force(spark, rows, rows[::60], 10)
    kth_scores = np.array([hit["score"] for hit in hits if hit["rank"] == 10])
    upper_bounds = vector_search.compute_score_upper_bounds(
        points[::60].astype(int), index.pivots, index.extents
    )
    assert (upper_bounds < kth_scores[:, None]).mean() > 0.6


@pytest.mark.parametrize("cell_values", [300, 2**19])
def test_handles_ties_varying_norms_and_skew(spark, as_if_large, cell_values):
    rng = np.random.default_rng(1)
    points = (rng.integers(-3, 4, (4000, 3)) * rng.integers(1, 30, (4000, 1))).tolist()
    rows = list(enumerate(points + [[50, 50, 50]] * 2000))
    assert_matches_brute_force(
        spark, rows, rows[::75], 7, cell_values=cell_values, sample_rows=4
    )


def test_cell_probes_avoid_broadcast_and_single_task_bottleneck(spark):
    points = np.random.default_rng(2).integers(-300, 300, (2000, 16))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    hits_df = vector_search.build_index(vectors_df).search(
        vectors_df.filter("vec_id % 10 = 0"), 3
    )
    plan = executed_plan(hits_df)
    assert "Broadcast" not in plan
    assert re.search(
        r"Generate explode\(reach.*Exchange hashpartitioning\(key", plan, re.DOTALL
    )


def test_edge_case_vectors_match_brute_force(spark):
    large_vectors = [(10, [2**30 + 1, 1]), (11, [2**30 + 1, 2]), (12, [2**30 + 1, 3])]
    rows = [
        (1, []),
        (2, [0, 0]),
        (3, [5]),
        (4, [1, -2, 3]),
        (4, [1, -2, 3]),
        (4, [9, 9]),
        *large_vectors,
    ]
    assert_matches_brute_force(
        spark, rows, [*rows[:4], large_vectors[0], (99, [1, 1, 1, 7])], 20
    )


def test_quantization_drops_invalid_embeddings(spark):
    invalid_embeddings = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*enumerate(invalid_embeddings), (None, [1.0, 1.0]), (9, [0.5, -0.0001])]
    embeddings_df = make_dataframe(spark, "vec_id long, embedding array<float>", rows)
    input_df = with_clashing_columns(embeddings_df, "scaled")
    assert records(vector_search.quantize_embeddings(input_df)) == [
        {"vec_id": 9, "vector": [512, -1]}
    ]


def top_k_for_first_query(spark, embeddings, k):
    embeddings_df = make_dataframe(
        spark, "vec_id long, embedding array<float>", enumerate(embeddings)
    )
    vectors_df = vector_search.quantize_embeddings(embeddings_df)
    hits_df = vector_search.build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0"), k
    )
    return {hit["vec_id"]: hit["score"] for hit in records(hits_df)}


def test_search_includes_large_norm_vectors(spark):
    embeddings = [[2.0**30, 1.0], [1.0, 0.5], [0.0, 2.0**40], [-(2.0**30), 0.0]]
    assert top_k_for_first_query(spark, embeddings, 2) == {2: 2**60, 1: 2**50 + 2**19}


@pytest.mark.parametrize("other", [2.0**30, -(2.0**30), 1e30])
def test_raises_when_top_score_overflows_int64(spark, other):
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        top_k_for_first_query(spark, [[2.0**30, 1.0], [other, 1.0]], 1)


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_handles_empty_inputs(spark, rows, asked):
    assert_matches_brute_force(spark, rows, asked, 3)
