"""Exact top-k inner product search over a pivot-based distance index.

Each vector is keyed by its nearest pivot and its distance to it. A pivot's vectors are hash
partitioned into cells of bounded size, each sorted by distance and split into annuli. By the
triangle inequality, the gap between an annulus and a query's distance to the pivot is a lower bound
on the query's distance to any vector in that annulus, which gives an upper bound on the score.
A query first searches one cell of its nearest pivot. The k-th score found there is the threshold
for pruning pivots. Within each remaining cell, annuli are scanned until their upper bound falls
below the threshold (based on Jagadish et al., "iDistance", TODS 2005).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsift.functions.draws import uniform
from claimsift.llm.plumbing import with_columns_evaluated_once, constant, stored
from claimsift.operators.slices import get_slice_count

_MAX_PIVOTS = 1024
_KMEANS_ITERATIONS = 5
_ANNULUS_ROWS = 256
_QUERIES_PER_BLOCK = 1024
_OVERFLOW_MESSAGE = "A score does not fit into 64 bits"
# Lower scores are also clamped to this value, and raise an error only if they reach the top k.
_NO_SCORE_THRESHOLD = -(2**63)
# Bounds are widened by this fraction of the squared norms, far more than any rounding error.
_BOUND_TOLERANCE = 1e-6

_HITS_SCHEMA = "query_id long, key long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` multiplied by ``scale`` and floored.

    Drops rows with a null id or vector, or with a null or non-finite component. Raises an error if
    a scaled component overflows 64 bits.
    """

    def quantize_component(x: Column) -> Column:
        overflow_error = raise_error("A scaled component does not fit into 64 bits")
        return when(F.abs(x * scale) < 2.0**63, floor(x * scale)).otherwise(
            overflow_error
        )

    values = col("embedding").cast("array<double>")
    values_df = with_columns_evaluated_once(
        embeddings.select("vec_id", "embedding"), values=values
    )
    # Null comparisons are never true and NaN sorts above everything, so one check covers all cases.
    is_valid = col("vec_id").isNotNull() & forall(
        "values", lambda x: F.abs(x) < math.inf
    )
    return values_df.filter(is_valid).select(
        col("vec_id").cast("long"),
        transform("values", quantize_component).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialized ``cells``, with the cell count and extents of each pivot.

    Each row of ``extents`` holds the minimum distance, maximum distance and maximum squared norm.
    """

    cells: DataFrame
    pivots: np.ndarray
    cell_counts: np.ndarray
    extents: np.ndarray

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` comes from ``quantize_embeddings`` and stays distributed. Rows with the query's
        own id are excluded, and ties go to the smaller id. Duplicate candidates each take a rank.
        Duplicate queries are deduplicated, while different queries that share an id are searched
        separately. Shorter vectors are zero-padded. Raises an error if any of a query's top ``k``
        scores overflows 64 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        assigned_df = _assign_nearest_pivot(
            queries.select("vec_id", "vector").distinct(), self.pivots
        )
        assigned_df = stored(
            assigned_df.withColumn("cell", _assign_cell(self.cell_counts))
        )
        initial_probes_df = assigned_df.withColumn("floor", lit(_NO_SCORE_THRESHOLD))
        initial_hits_df = stored(self._visit(initial_probes_df, k))

        thresholds_df = initial_hits_df.groupBy(
            col("query_id").alias("vec_id"), "key"
        ).agg(when(F.count("*") >= k, F.min("score")).alias("floor"))
        bounded_df = assigned_df.join(thresholds_df, ["vec_id", "key"], "left")
        bounded_df = bounded_df.withColumn(
            "floor", coalesce("floor", lit(_NO_SCORE_THRESHOLD))
        )
        remaining_hits_df = self._visit(self._other_cells(bounded_df), k)

        rank_window = Window.partitionBy("query_id", "key").orderBy(
            desc("score"), "vec_id"
        )
        ranked_df = initial_hits_df.union(remaining_hits_df).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = ranked_df.filter(col("rank") <= k)
        score = when(top_k_df.score > _NO_SCORE_THRESHOLD, top_k_df.score).otherwise(
            raise_error(_OVERFLOW_MESSAGE)
        )
        return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))

    def _other_cells(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every cell of its candidate pivots, except its initial cell."""
        schema = f"{queries.schema.toDDL()}, reach array<int>"
        candidates_df = stored(
            queries.mapInArrow(
                partial(_find_candidate_pivots, self.pivots, self.extents), schema
            )
        )
        # A small query file can fan out into many probes, so base the partition count on those.
        num_partitions = get_slice_count(
            queries.sparkSession, candidates_df.count() * int(self.cell_counts.sum())
        )
        return (
            candidates_df.repartition(num_partitions, "key")
            .withColumn("home", struct("pivot", "cell"))
            .withColumn("pivot", explode("reach"))
            .withColumn(
                "cell",
                explode(sequence(lit(0), _lookup_pivot_count(self.cell_counts) - 1)),
            )
            .filter(struct("pivot", "cell") != col("home"))
        )

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Join each cell to its queries, batched into as few blocks as possible, and search it."""
        queries_per_cell = np.zeros(len(self.pivots))
        for pivot, count in probes.groupBy("pivot").count().collect():
            queries_per_cell[pivot] = count / max(self.cell_counts[pivot], 1)
        block_id = pmod(
            xxhash64("key"),
            _lookup_pivot_count(np.ceil(queries_per_cell / _QUERIES_PER_BLOCK)),
        )
        join_keys = ["pivot", "cell"]
        query_columns = ["vec_id", "key", "floor", "vector"]
        partitioned_df = probes.select(*join_keys, *query_columns).repartition(
            *join_keys
        )
        query_blocks_df = partitioned_df.groupBy(*join_keys, block_id).agg(
            collect_list(struct(*query_columns)).alias("visitors")
        )
        # Neither side is safe to broadcast. Spark estimates their sizes from the files, which
        # reflect neither the replication of queries across cells nor a cell's uncompressed size.
        joined_df = query_blocks_df.join(self.cells.hint("merge"), join_keys).select(
            "pivot", "visitors", "members"
        )
        return joined_df.mapInArrow(
            partial(_search_cells, self.pivots, k), _HITS_SCHEMA
        )


def build_index(
    vectors: DataFrame, cell_values: int = 2**19, sample_rows: int = 8192
) -> PivotIndex:
    """Index the output of ``quantize_embeddings`` in cells of about ``cell_values`` components.

    Pivots are fitted on at most ``sample_rows`` vectors. They affect only how much a search can
    prune, never its results. Duplicate rows are stored once with their count, and pivots with more
    vectors get more cells. An empty input gives an index that returns no results.
    """
    distinct_df = stored(vectors.groupBy("vec_id", "vector").count())
    row_count, dimensions = distinct_df.agg(F.count("*"), F.max(size("vector"))).first()
    sample_key = uniform(0, "pivots", "vec_id", "vector")
    sample = (
        distinct_df.filter(sample_key * row_count < sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    sample = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dimensions or 1)
    pivots = _fit_pivots(sample, min(_MAX_PIVOTS, 1 + math.isqrt(row_count) // 4))

    assigned_df = _assign_nearest_pivot(distinct_df, pivots)
    pivot_stats_df = assigned_df.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("squared_norm")
    )
    cell_counts = np.zeros(len(pivots), int)
    extents = np.zeros((len(pivots), 3))
    for pivot, member_count, *extent in pivot_stats_df.collect():
        cell_counts[pivot] = math.ceil(member_count * pivots.shape[1] / cell_values)
        extents[pivot] = extent
    member = struct("distance", "vec_id", "count", "squared_norm", "vector")
    cells_df = assigned_df.groupBy(
        "pivot", _assign_cell(cell_counts).alias("cell")
    ).agg(sort_array(collect_list(member)).alias("members"))
    return PivotIndex(stored(cells_df), pivots, cell_counts, extents)


def compute_score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, extents: np.ndarray
) -> np.ndarray:
    """Compute a score upper bound per query and annulus. See ``PivotIndex`` for ``extents``."""
    inner_radius, outer_radius, max_sq_norm = extents.T
    distance = _pairwise_distances(queries, pivots)
    query_sq_norm = _squared_norms(queries)[:, None]
    gap = np.maximum(np.maximum(inner_radius - distance, distance - outer_radius), 0)
    distance_bound = (query_sq_norm + max_sq_norm - gap**2) / 2
    direction_bound = queries @ pivots.T + np.sqrt(query_sq_norm) * outer_radius
    return np.minimum(distance_bound, direction_bound) + _BOUND_TOLERANCE * (
        query_sq_norm + max_sq_norm + _squared_norms(pivots)
    )


def _lookup_pivot_count(counts: np.ndarray) -> Column:
    """Look up the count for the row's pivot, with a minimum of 1."""
    return constant([max(int(count), 1) for count in counts], "array<int>")[
        col("pivot")
    ]


def _assign_cell(cell_counts: np.ndarray) -> Column:
    return pmod("key", _lookup_pivot_count(cell_counts)).cast("int")


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components beyond the index's dimensions would be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the centroids after a few k-means iterations."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:num_pivots].astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a hash ``key``, the nearest ``pivot``, the ``distance`` to it and ``squared_norm``."""

    def add_pivot_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            nearest = _pairwise_distances(matrix, pivots).argmin(axis=1)
            distance = np.sqrt(_squared_norms(matrix - pivots[nearest]))
            batch = batch.append_column("pivot", pa.array(nearest, pa.int32()))
            batch = batch.append_column("distance", pa.array(distance))
            yield batch.append_column("squared_norm", pa.array(_squared_norms(matrix)))

    keyed_df = vectors.withColumn("key", xxhash64("vec_id", "vector"))
    added_fields = "pivot int, distance double, squared_norm double"
    return keyed_df.mapInArrow(
        add_pivot_columns, f"{keyed_df.schema.toDDL()}, {added_fields}"
    )


def _find_candidate_pivots(
    pivots: np.ndarray, extents: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = compute_score_upper_bounds(
            _to_matrix(batch["vector"], pivots.shape[1]), pivots, extents
        )
        candidate_pivots = map(
            np.flatnonzero, bounds >= batch["floor"].to_numpy()[:, None]
        )
        yield batch.append_column(
            "reach", pa.array(list(candidate_pivots), pa.list_(pa.int32()))
        )


def _search_cells(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_numpy_columns(rows: pa.StructArray) -> dict[str, np.ndarray]:
        fields = dict(zip(rows.type.names, rows.flatten()))
        vectors = _to_matrix(fields.pop("vector"), pivots.shape[1])
        return {"vector": vectors} | {
            name: field.to_numpy() for name, field in fields.items()
        }

    for batch in batches:
        for pivot, queries, members in zip(*batch.columns):
            centroid = pivots[[pivot.as_py()]]
            yield _search_cell(
                to_numpy_columns(queries.values),
                to_numpy_columns(members.values),
                centroid,
                k,
            )


def _search_cell(
    queries: Mapping[str, np.ndarray],
    cell: Mapping[str, np.ndarray],
    pivot: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Find each query's top ``k`` rows in a cell, scanning annuli by descending upper bound."""
    starts = np.arange(0, len(cell["vec_id"]), _ANNULUS_ROWS)
    outer_radius, max_sq_norm = (
        np.maximum.reduceat(cell[x], starts) for x in ("distance", "squared_norm")
    )
    annuli = np.column_stack([cell["distance"][starts], outer_radius, max_sq_norm])
    bounds = compute_score_upper_bounds(queries["vector"], pivot, annuli)
    thresholds = queries["floor"].copy()
    query_indices = np.arange(len(bounds))
    top_hits = np.zeros((3, 0), np.int64)
    for next_annuli in np.argsort(-bounds, axis=1).T:
        is_active = bounds[query_indices, next_annuli] >= thresholds
        if not is_active.any():
            break
        hit_arrays = [top_hits]
        for annulus in np.unique(next_annuli[is_active]):
            active_indices = np.flatnonzero(is_active & (next_annuli == annulus))
            rows = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            ids = cell["vec_id"][rows]
            is_candidate = ids != queries["vec_id"][active_indices, None]
            scores = _compute_inner_products(
                queries["vector"][active_indices], cell["vector"][rows], is_candidate
            )
            is_hit = (scores >= thresholds[active_indices, None]) & is_candidate
            query_idx, row_idx = np.nonzero(is_hit)
            hits = np.array(
                [active_indices[query_idx], ids[row_idx], scores[query_idx, row_idx]]
            )
            hit_arrays.append(
                np.repeat(hits, np.minimum(cell["count"][rows][row_idx], k), axis=1)
            )
        top_hits, rank = _rank_hits(np.concatenate(hit_arrays, axis=1))
        thresholds[top_hits[0, rank == k]] = top_hits[2, rank == k]
        top_hits = top_hits[:, rank <= k]
    query_idx, vec_id, score = top_hits
    query_columns = {
        "query_id": queries["vec_id"][query_idx],
        "key": queries["key"][query_idx],
    }
    return pa.record_batch(query_columns | {"vec_id": vec_id, "score": score})


def _compute_inner_products(
    queries: np.ndarray, candidates: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using much faster doubles when the sums are small enough."""
    magnitude_bound = (
        float(np.abs(queries).max())
        * float(np.abs(candidates).max())
        * queries.shape[1]
    )
    if magnitude_bound >= 2**62:
        scores = np.where(
            is_candidate, queries.astype(object) @ candidates.astype(object).T, 0
        )
        if scores.max() >= 2**63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        return np.maximum(scores, _NO_SCORE_THRESHOLD).astype(np.int64)
    dtype = np.float64 if magnitude_bound < 2**53 else np.int64
    return (queries.astype(dtype) @ candidates.astype(dtype).T).astype(np.int64)


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, id, score) columns sorted best first per query, and their 1-based ranks."""
    # Sort on the bitwise complement, because negating the minimum score would overflow.
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    return hits, 1 + np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
