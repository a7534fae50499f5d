"""Hamming distance search over 64-bit fingerprints using the general pigeonhole principle.

The bits are split into ``m`` partitions, with thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold in some
partition. Thresholds are chosen per fingerprint to minimize the estimated candidate count. Grouping
correlated bits confines skew to a few partitions, which can be skipped with a threshold of -1
(Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from claimsift.llm.batches import split_batch_by_size
from claimsift.llm.plumbing import constant, stored
from claimsift.operators.components import find_component_roots
from claimsift.operators.joins import join_lookup

FINGERPRINT_BITS = 64

# Bit flags for a fingerprint's role in a bucket; both may be set.
_INDEXED, _PROBING = 1, 2
# Shuffling a row costs about as much as verifying this many candidates.
_ROW_COST = 8
# Number of most frequent values, across all partitions, counted exactly for cost estimation.
_MAX_FREQUENT_VALUES = 512
_MEMBERS_PER_BATCH = 2**14


@dataclass(frozen=True)
class BitPartition:
    """A subset of ``bits``, its most frequent ``values`` and their ``counts``.

    ``rest`` is the number of rows with any other value.
    """

    bits: Sequence[int]
    values: np.ndarray
    counts: np.ndarray
    rest: float

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the probe cost for each threshold from -1 to ``distance``."""
        distances = np.bitwise_count(
            (fingerprints & _build_bitmask(self.bits))[:, None] ^ self.values
        )
        cost_per_probe = _ROW_COST + self.rest / 2 ** len(self.bits)
        costs = np.zeros((distance + 2, len(fingerprints)))
        num_probes = 0
        for threshold in range(distance + 1):
            num_probes += math.comb(len(self.bits), threshold)
            costs[threshold + 1] = (
                num_probes * cost_per_probe + (distances <= threshold) @ self.counts
            )
        return costs


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = 512
) -> DataFrame:
    """Return spanning edges (``source``, ``target``) for the graph of all pairs within ``distance``.

    ``fingerprints`` is scanned several times and must be unique on ``fingerprint``. Tasks reduce
    their verified pairs to a spanning forest, so a dense cluster's edge count is linear in its size.
    Buckets larger than ``max_bucket_size`` are split repeatedly by the pigeonhole principle until
    they are small enough.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}")
    generate_members = partial(
        _index_and_probe, _build_bit_partitions(fingerprints, distance), distance
    )
    members = fingerprints.select("fingerprint").mapInArrow(
        generate_members, "partition long, value long, fingerprint long, role long"
    )
    bucket = xxhash64("partition", "value")
    members = members.select(bucket.alias("bucket"), "fingerprint", "role")
    needs_split = (col("size") > max_bucket_size) & (bit_count("varying") > distance)
    final_member_dfs = []
    while True:
        members = stored(members)
        buckets = stored(_find_candidate_buckets(members))
        members_with_stats = join_lookup(members, buckets, ["bucket"])
        final_member_dfs.append(members_with_stats.filter(~needs_split))
        if buckets.filter(needs_split).isEmpty():
            break
        members = _split_buckets(members_with_stats.filter(needs_split), distance)

    grouped = reduce(DataFrame.union, final_member_dfs).groupBy("bucket")
    member_lists = grouped.agg(
        collect_list(struct("fingerprint", "role")).alias("members")
    )
    return member_lists.drop("bucket").mapInArrow(
        partial(_verify_candidates, distance), "source long, target long"
    )


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[list[int]]:
    """Greedily build groups of near-equal size, each seeded with the most correlated unassigned bit."""
    abs_corr = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal thresholds by partition and fingerprint, and the cost per fingerprint.

    ``costs[p][u, f]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``.
    The ``u`` values must sum to the distance plus one, which makes this a knapsack problem.
    """
    budget = costs[0].shape[0] - 1
    row_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: allocated + 1] + min_costs[allocated::-1]
            for allocated in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(row_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, row_indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1, min_costs[budget]


def partition_count(rows: int, distance: int) -> int:
    """Return the lowest-cost bit partition count for ``rows`` uniformly distributed fingerprints.

    Larger corpora get fewer, wider partitions, trading more probes for smaller buckets.
    """

    def estimate_cost(count: int) -> float:
        uniform_partition = BitPartition(
            range(FINGERPRINT_BITS // count), np.zeros(0, np.uint64), np.zeros(0), rows
        )
        _, probe_costs = allocate_thresholds(
            [uniform_partition.costs(np.zeros(1, np.uint64), distance)] * count
        )
        return probe_costs[0]

    return min(range(1, distance + 2), key=estimate_cost)


def _build_bitmask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _build_bit_partitions(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Build bit partitions and frequency estimates from fixed-size statistics over all fingerprints."""
    row_count, correlation = _compute_bit_correlation(fingerprints)
    groups = group_correlated_bits(correlation, partition_count(row_count, distance))
    masked = [
        col("fingerprint").bitwiseAND(int(_build_bitmask(bits).view(np.int64)))
        for bits in groups
    ]
    frequent_values = (
        fingerprints.select(posexplode(array(*masked)).alias("partition", "value"))
        .groupBy("partition", "value")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"), "partition", "value")
        .limit(_MAX_FREQUENT_VALUES)
    )
    partition_ids, values, counts = (
        np.array(frequent_values.collect(), np.int64).reshape(-1, 3).T
    )
    row_masks = (partition_ids == partition_id for partition_id in range(len(groups)))
    return [
        BitPartition(
            bits,
            values[mask].view(np.uint64),
            counts[mask] * 1.0,
            row_count - counts[mask].sum(),
        )
        for bits, mask in zip(groups, row_masks)
    ]


def _compute_bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the correlation matrix of the bits."""
    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        _count_bit_cooccurrences, "bit long, counts array<long>"
    )
    totals = partial_sums.groupBy("bit").agg(
        *(F.sum(get("counts", i)) for i in range(FINGERPRINT_BITS + 1))
    )
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for bit, *counts in totals.collect():
        cooccurrences[bit] = counts
    row_count = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    probs = cooccurrences[:FINGERPRINT_BITS] / max(row_count, 1)
    covariance = probs[:, :FINGERPRINT_BITS] - np.outer(
        probs[:, FINGERPRINT_BITS], probs[:, FINGERPRINT_BITS]
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return row_count, covariance / np.outer(stddev, stddev)


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count how often each pair of bits is set. An extra always-set bit provides the row count."""
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), np.int64)
    for batch in batches:
        bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
        bits[:, :FINGERPRINT_BITS] = (
            _to_uint64(batch[0])[:, None]
            >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
            & 1
        )
        cooccurrences += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch(
        {"bit": np.arange(FINGERPRINT_BITS + 1), "counts": cooccurrences.tolist()}
    )


def _index_and_probe(
    partitions: Sequence[BitPartition], distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_member_batch(
        partition_id: int,
        values: np.ndarray,
        fingerprints: np.ndarray,
        role: np.ndarray,
    ):
        return pa.record_batch(
            {
                "partition": np.full(len(fingerprints), partition_id),
                "value": values.view(np.int64),
                "fingerprint": fingerprints.view(np.int64),
                "role": role,
            }
        )

    for batch in batches:
        fingerprints = _to_uint64(batch[0])
        thresholds, _ = allocate_thresholds(
            [partition.costs(fingerprints, distance) for partition in partitions]
        )
        for partition_id, (partition, threshold) in enumerate(
            zip(partitions, thresholds)
        ):
            values = fingerprints & _build_bitmask(partition.bits)
            yield build_member_batch(
                partition_id,
                values,
                fingerprints,
                _INDEXED + _PROBING * (threshold >= 0),
            )
            for num_flips in range(1, threshold.max(initial=0) + 1):
                probe_rows = np.flatnonzero(threshold >= num_flips)
                role = np.full(len(probe_rows), _PROBING)
                for flipped in combinations(partition.bits, num_flips):
                    yield build_member_batch(
                        partition_id,
                        values[probe_rows] ^ _build_bitmask(flipped),
                        fingerprints[probe_rows],
                        role,
                    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        bit_or("role").alias("roles"),
    )
    return buckets.filter((col("size") > 1) & (col("roles") == _INDEXED + _PROBING))


def _split_buckets(members: DataFrame, distance: int) -> DataFrame:
    """Split each bucket by assigning its varying bits round-robin to ``distance + 1`` parts.

    Members within ``distance`` of each other match exactly on at least one part.
    """
    bit_masks = constant(
        [int(_build_bitmask([bit]).view(np.int64)) for bit in range(FINGERPRINT_BITS)],
        "array<long>",
    )
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)
    part_bits = F.filter(
        varying_bits, lambda _, index: index % (distance + 1) == col("part")
    )
    mask = aggregate(
        part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    bucket = xxhash64("bucket", "part", col("fingerprint").bitwiseAND(mask))
    exploded = members.withColumn("part", explode(sequence(lit(0), lit(distance))))
    return exploded.select(bucket.alias("bucket"), "fingerprint", "role")


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, batch[0].value_lengths(), _MEMBERS_PER_BATCH
        ):
            members = chunk[0].flatten()
            bucket_sizes = chunk[0].value_lengths().to_numpy()
            fingerprints = _to_uint64(members.field("fingerprint"))
            roles = members.field("role").to_numpy()
            nodes, node_ids = np.unique(
                fingerprints.view(np.int64), return_inverse=True
            )
            left, right = _find_near_pairs(fingerprints, roles, bucket_sizes, distance)
            roots = nodes[
                find_component_roots(node_ids[left], node_ids[right], len(nodes))
            ]
            is_non_root = roots != nodes
            yield pa.record_batch(
                {"source": nodes[is_non_root], "target": roots[is_non_root]}
            )


def _find_near_pairs(
    fingerprints: np.ndarray, roles: np.ndarray, bucket_sizes: np.ndarray, distance: int
) -> np.ndarray:
    """Return the positions of probe/index pairs that share a bucket and are within ``distance``."""
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    left = np.arange(len(fingerprints))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_end[left]]
        is_candidate = (roles[left] | roles[left + offset]) == _INDEXED + _PROBING
        is_within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= distance
        )
        matched = left[is_candidate & is_within_distance]
        pairs.append(np.array([matched, matched + offset]))
    return np.concatenate(pairs, axis=1)
