"""Distributed k-nearest-neighbour (k-NN) self-join using Euclidean distance.

The feature space is partitioned into regions of roughly equal point counts, and Spark groups the
points by region:

1. Each point computes an upper bound on its k-NN search radius within its own region.
2. The point is replicated as a query to every region within that radius, usually just its own.
3. The results from all regions are merged.

Rows with identical features share a single query, and are capped as candidates at the size of one
result. No step computes all pairwise distances within a region.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, isnull, sort_array
from pyspark.sql.types import ArrayType, IntegerType

from claimsift import schemas
from claimsift.functions.draws import uniform
from claimsift.operators import boxes
from claimsift.operators.boxes import Boxes, group_by_box, find_k_nearest
from claimsift.operators.joins import join_lookup
from claimsift.operators.ranking import RANK_COL, top_per_group
from claimsift.operators.slices import get_slice_count
from claimsift.sources.scratch import materialize

POINTS_PER_REGION = 50_000

# Caps the sample used to compute region boundaries; past this limit, regions grow instead.
_MAX_REGIONS = 2**17
_SAMPLE_PER_REGION = 32
_POINTS_PER_BLOCK = 96
# A region can receive any number of queries, so they are processed in batches.
_QUERY_BATCH_SIZE = 1_024

# Pickle both modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(boxes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbours(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    *,
    reach: float = 1.0,
    region_points: int = POINTS_PER_REGION,
) -> DataFrame:
    """Return each row's ``id``, feature vector (``point``) and ``k`` nearest ``neighbours``.

    Neighbours are structs of ``distance``, ``id`` and ``point``, nearest first. IDs must be unique
    and features non-null. ``reach`` scales the search radius across boundaries: 1 is exact, while
    smaller values are cheaper and keep each distance within a factor of ``1 / reach`` of optimal.
    """
    point = array(*(col(name).cast("double") for name in feature_cols))
    points = df.select(col(id_col).alias("id"), point.alias("point"))
    # Search for one extra neighbour because each row also matches itself.
    search_k = k + 1
    candidates = materialize(top_per_group(points, ["point"], ["id"], search_k))
    search = _NeighbourSearch(
        _build_regions(candidates, search_k, region_points), search_k, reach
    )

    id_type, point_type = (candidates.schema[name].dataType for name in ("id", "point"))
    assigned_schema = schemas.extend_schema(candidates.schema, region=IntegerType())
    query_schema = schemas.columns(
        region=IntegerType(), point=point_type, radius=schemas.NUMBER
    )
    neighbour_schema = schemas.columns(
        distance=schemas.NUMBER, id=id_type, point=point_type
    )
    match_schema = schemas.columns(point=point_type, found=ArrayType(neighbour_schema))

    def partition_by_region(input_df: DataFrame) -> DataFrame:
        return input_df.repartitionById(len(search.regions), "region")

    assigned = candidates.mapInArrow(search.place, assigned_schema)
    regions = partition_by_region(assigned.drop("id")).groupBy("region")
    queries = regions.applyInArrow(lambda region: search.probe(region), query_schema)
    combined = partition_by_region(
        assigned.unionByName(queries, allowMissingColumns=True)
    )
    matches = combined.sortWithinPartitions(isnull(RANK_COL)).mapInArrow(
        search.find, match_schema
    )
    merged = F.slice(sort_array(flatten(collect_list("found"))), 1, search_k)
    nearest = matches.groupBy("point").agg(merged.alias("found"))
    excluding_self = F.filter("found", lambda neighbour: neighbour["id"] != col("id"))
    return join_lookup(points, nearest, ["point"]).select(
        "id", "point", F.slice(excluding_self, 1, k).alias("neighbours")
    )


def _build_regions(candidates: DataFrame, k: int, region_points: int) -> Boxes:
    """Compute region boundaries from a bounded sample. They affect balance, not correctness."""
    row_count = candidates.count()
    target_regions = max(
        get_slice_count(candidates.sparkSession, row_count), row_count // region_points
    )
    num_regions = min(target_regions, _MAX_REGIONS)
    per_region = max(_SAMPLE_PER_REGION, 4 * k)
    is_sampled = (
        uniform(0, "region borders", "point", RANK_COL) * row_count
        < num_regions * per_region
    )
    return Boxes.around(
        _extract_points(candidates.filter(is_sampled).select("point").toArrow()),
        per_region,
    )


def _extract_points(table: pa.Table) -> np.ndarray:
    values = table["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))


def _sort_deterministically(region: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort a region and its points so that tie-breaking is independent of input order."""
    points = _extract_points(region)
    sort_idx = np.lexsort((region[RANK_COL].to_numpy(), *points.T))
    return region.take(sort_idx), points[sort_idx]


def _take_first_per_group(
    group_ids: np.ndarray, sort_idx: np.ndarray, limit: int
) -> np.ndarray:
    """Return the first ``limit`` indices per group. ``sort_idx`` must sort by group first."""
    sorted_groups = group_ids[sort_idx]
    return sort_idx[
        np.arange(len(sort_idx)) - np.searchsorted(sorted_groups, sorted_groups) < limit
    ]


@dataclass(frozen=True)
class _NeighbourSearch:
    """Executor-side search steps. Regions are split into blocks small enough for brute force."""

    regions: Boxes
    wanted: int
    reach: float

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each candidate to its region."""
        for batch in batches:
            row_idx, region_ids = self.regions.home(_extract_points(pa.table(batch)))
            yield batch.take(row_idx).append_column("region", pa.array(region_ids))

    def probe(self, region: pa.Table) -> pa.Table:
        """Bound each distinct point's radius using its block; emit a query per region in range."""
        points = _extract_points(region)
        radii = np.empty(len(points))
        for _, member_idx in group_by_box(*self._blocks(points).home(points)):
            radii[member_idx] = find_k_nearest(
                points[member_idx], points[member_idx], self.wanted
            )[1].max(axis=1)
        distinct_idx = np.flatnonzero(region[RANK_COL].to_numpy() == 1)
        query_idx, region_ids = self.regions.near(
            points[distinct_idx], radii[distinct_idx] * self.reach**2
        )
        row_idx = distinct_idx[query_idx]
        queries = {
            "region": region_ids,
            "point": region["point"].take(row_idx),
            "radius": radii[row_idx],
        }
        return pa.table(queries)

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer one region's candidates, then process its queries (the rows with a null rank)."""
        candidate_batches = []
        for batch in batches:
            num_candidates = len(batch) - batch[RANK_COL].null_count
            candidate_batches.append(
                batch.slice(0, num_candidates).select(["id", "point", RANK_COL])
            )
            if num_candidates < len(batch):
                break
        else:
            return
        region, points = _sort_deterministically(
            pa.Table.from_batches(candidate_batches)
        )
        candidate_batches.clear()
        blocks = self._blocks(points)
        block_members = dict(group_by_box(*blocks.home(points)))
        for input_batch in chain([batch.slice(num_candidates)], batches):
            queries = pa.table(input_batch.select(["point", "radius"]))
            # Sort queries by block so that each batch touches only a few blocks.
            row_idx, block_ids = blocks.home(_extract_points(queries))
            sort_idx = row_idx[block_ids.argsort()]
            for start in range(0, len(sort_idx), _QUERY_BATCH_SIZE):
                query_batch = queries.take(sort_idx[start : start + _QUERY_BATCH_SIZE])
                yield from self._answer(
                    query_batch, region, points, blocks, block_members
                ).to_batches()

    def _answer(
        self,
        queries: pa.Table,
        region: pa.Table,
        points: np.ndarray,
        blocks: Boxes,
        block_members: Mapping[int, np.ndarray],
    ) -> pa.Table:
        """Return this region's nearest candidates within each query point's radius."""
        query_points = _extract_points(queries)
        radii = queries["radius"].to_numpy()
        matches = []
        for block_id, row_idx in group_by_box(
            *blocks.near(query_points, radii * self.reach**2)
        ):
            nearest, distances = find_k_nearest(
                query_points[row_idx], points[block_members[block_id]], self.wanted
            )
            in_radius = np.nonzero(distances <= radii[row_idx, None])
            matches.append(
                (
                    row_idx[in_radius[0]],
                    distances[in_radius],
                    block_members[block_id][nearest[in_radius]],
                )
            )
        query_idx, sq_distances, match_idx = map(np.concatenate, zip(*matches))
        top_k = _take_first_per_group(
            query_idx, np.lexsort((match_idx, sq_distances, query_idx)), self.wanted
        )

        neighbours = (
            region.select(["id", "point"]).take(match_idx[top_k]).combine_chunks()
        )
        entries = neighbours.add_column(
            0, "distance", [np.sqrt(sq_distances[top_k])]
        ).to_struct_array()
        offsets = np.searchsorted(query_idx[top_k], np.arange(len(queries) + 1))
        neighbour_lists = pa.ListArray.from_arrays(offsets, entries.combine_chunks())
        return pa.table({"point": queries["point"], "found": neighbour_lists})

    def _blocks(self, points: np.ndarray) -> Boxes:
        return Boxes.around(points, max(_POINTS_PER_BLOCK, 4 * self.wanted))
