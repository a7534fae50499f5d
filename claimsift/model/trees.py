"""Task-local decision tree training and leaf vote aggregation on a grid of binned features.

Each node is a box of grid cells, identified by its first and last cell. All nodes at the same depth
are split together. Row counts per box come from prefix sums over the grid, so after one pass over
the counts, memory use and time per node are independent of the number of occupied cells.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

# Fixed-point unit for summing probabilities, so the result doesn't depend on summation order.
VOTE_UNIT = 2.0**-40

# Process cells and candidate (node, feature) pairs in batches to keep intermediate arrays small.
_CELLS_PER_CHUNK = 2**17
_SPLIT_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria for tree growth. Row counts refer to the bootstrap sample."""

    max_depth: int = 15
    min_leaf_rows: int = 4
    min_split_rows: int = 10


@dataclass(frozen=True)
class _PrefixSums:
    """Per class and cell, the number of sampled rows at or below the cell's bin in every feature.

    A cell's index in ``values`` is ``starts[label]`` plus ``steps[feature, bin, label]`` for each
    feature. A bin with no rows for a class adds nothing and shares the previous bin's index.
    """

    values: np.ndarray
    starts: np.ndarray
    steps: np.ndarray


def grow_tree(
    counts: pa.Table,
    shape: tuple[int, ...],
    limits: TreeLimits,
    class_weights: tuple[float, float],
    dice: np.random.Generator,
) -> Iterator[dict]:
    """Train a tree on the ``rows`` count per ``cell`` and ``label``, yielding nodes by level."""
    sums = _build_bootstrap_prefix_sums(counts, shape, dice)
    low = np.zeros((1, len(shape)), dtype=np.int64)
    high = np.array([shape]) - 1

    for depth in range(limits.max_depth + 1):
        total = _count_rows_in_boxes(
            sums, low, high, np.zeros((len(low), 2, 1), np.int64)
        )[:, :, 0]
        can_split = total.all(axis=0) & (total.sum(axis=0) >= limits.min_split_rows)
        can_split &= depth < limits.max_depth
        find_thresholds = partial(
            _find_best_thresholds, sums, low, high, total, limits, class_weights
        )
        feature, split_bin, gain = _find_best_splits(
            find_thresholds, (high - low) * can_split[:, None], dice
        )
        is_split = gain > 0
        non_fraud, fraud = total * np.array(class_weights)[:, None]
        yield {
            "depth": np.full(len(low), depth),
            "first_cell": np.ravel_multi_index(low.T, shape),
            "last_cell": np.ravel_multi_index(high.T, shape),
            "rows": total.sum(axis=0).astype(np.int64),
            "fraud_share": _share(fraud, non_fraud + fraud),
            "split_feature": pa.array(feature, mask=~is_split),
            "gain": gain,
        }
        parents = np.flatnonzero(is_split)
        if not len(parents):
            return

        left_child = 2 * np.cumsum(is_split) - 2
        low = low[parents].repeat(2, axis=0)
        high = high[parents].repeat(2, axis=0)
        high[left_child[parents], feature[parents]] = split_bin[parents]
        low[left_child[parents] + 1, feature[parents]] = split_bin[parents] + 1


def _build_bootstrap_prefix_sums(
    counts: pa.Table, shape: tuple[int, ...], dice: np.random.Generator
) -> _PrefixSums:
    """Draw a bootstrap sample and compute its prefix sums.

    Feature axes are reversed because summing is fastest with the longest axes innermost.
    """
    batches = counts.to_batches(_CELLS_PER_CHUNK)
    # Each row is sampled Poisson(1) times, so a cell with n rows gets Poisson(n) samples.
    sampled_counts = [dice.poisson(batch["rows"].to_numpy()) for batch in batches]
    bin_mask = _build_bin_mask(batches, shape)
    sizes = bin_mask.sum(axis=1)
    bin_offsets = (bin_mask.cumsum(axis=1) - 1) * (sizes.cumprod(axis=0) // sizes)[
        :, None
    ]
    class_offsets = np.array([0, sizes[:, 0].prod()])
    values = np.zeros(
        sizes.prod(axis=0).sum(), np.min_scalar_type(sum(map(np.sum, sampled_counts)))
    )

    # A cell's index is the offset of its first feature's bin plus the offset of its remaining bins.
    rest_offsets = class_offsets[:, None]
    for offsets, size in zip(bin_offsets[:0:-1], shape[:0:-1]):
        rest_offsets = (offsets.T[:, :size, None] + rest_offsets[:, None]).reshape(
            2, -1
        )
    for batch, row_counts in zip(batches, sampled_counts):
        label, first_bin, rest_idx = _decode_label_and_bins(batch, shape)
        values[bin_offsets[0, first_bin, label] + rest_offsets[label, rest_idx]] = (
            row_counts
        )
    for class_values, size in zip(np.split(values, class_offsets[1:]), sizes.T):
        _cumsum_in_place(class_values.reshape(size[::-1]))
    return _PrefixSums(values, class_offsets, bin_offsets)


def _decode_label_and_bins(
    counts: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    """Return each record's label, first feature bin and the flat index of its remaining bins."""
    cell, label = (
        counts[name].to_numpy().astype(np.int64) for name in ("cell", "label")
    )
    stride = math.prod(shape[1:])
    first_bin = cell // stride
    return label, first_bin, cell - first_bin * stride


def _build_bin_mask(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    """Build a (feature, bin, class) mask selecting bin 0 and every bin where the class has rows."""
    bin_mask = np.zeros((len(shape), max(shape), 2), dtype=bool)
    rest_mask = np.zeros((2, math.prod(shape[1:])), dtype=bool)
    for batch in batches:
        label, first_bin, rest_idx = _decode_label_and_bins(batch, shape)
        bin_mask[0, first_bin, label] = rest_mask[label, rest_idx] = True
    for feature, size in enumerate(shape[1:], 1):
        by_bin = rest_mask.reshape(2, size, -1)
        bin_mask[feature, :size], rest_mask = by_bin.any(axis=2).T, by_bin.any(axis=1)
    bin_mask[:, 0] = True
    return bin_mask


def _cumsum_in_place(values: np.ndarray) -> None:
    """Compute cumulative sums along all axes, in place."""
    if values.size > _CELLS_PER_CHUNK:
        for i, subarray in enumerate(values):
            _cumsum_in_place(subarray)
            if i:
                subarray += values[i - 1]
    elif values.any():
        for axis in range(values.ndim):
            values.cumsum(axis, values.dtype, out=values)


def _count_rows_in_boxes(
    sums: _PrefixSums, low: np.ndarray, high: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count rows by class, box and offset. Offsets shift the box's corner indices in ``sums``.

    Uses inclusion-exclusion: take the prefix sum at the box's last cell and subtract the rows
    below the box on each axis.
    """
    upper, lower = (
        sums.steps[np.arange(low.shape[1]), bins] for bins in (high, low - 1)
    )
    box = np.arange(len(low))
    corner = sums.starts + upper.sum(axis=1)
    subtractions = []
    for is_inner, width in zip(low.T > 0, (upper - lower).swapaxes(0, 1)):
        inner_idx = np.flatnonzero(is_inner[box])
        subtractions.append((inner_idx, slice(len(box), len(box) + len(inner_idx))))
        corner = np.concatenate([corner, corner[inner_idx] - width[box[inner_idx]]])
        box = np.concatenate([box, box[inner_idx]])
    counts = sums.values.take(offsets.take(box, axis=0) + corner[:, :, None])
    for inner_idx, lower_corners in reversed(subtractions):
        counts[inner_idx] = counts.take(inner_idx, axis=0) - counts[lower_corners]
    return np.ascontiguousarray(counts[: len(low)].swapaxes(0, 1), dtype=float)


def _find_best_splits(
    find_thresholds: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    num_thresholds: np.ndarray,
    dice: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature, last bin of the left child and Gini gain (0 for a leaf).

    Each node evaluates a random subset of features, and uses others only until it finds a split.
    ``num_thresholds`` holds the number of candidate thresholds per node and feature.
    """
    num_nodes, num_features = num_thresholds.shape
    feature_rank = dice.random((num_nodes, num_features)).argsort(axis=1)
    is_sampled = feature_rank < math.isqrt(num_features)
    gains = np.zeros(feature_rank.shape)
    split_bins = np.zeros_like(feature_rank)
    for feature_mask in is_sampled, ~is_sampled:
        is_candidate = (
            feature_mask & (num_thresholds > 0) & ~gains.any(axis=1, keepdims=True)
        )
        # Each batch is padded to its widest box, so sort by width to minimize padding.
        candidates = np.argwhere(is_candidate)[num_thresholds[is_candidate].argsort()]
        for start in range(0, len(candidates), _SPLIT_SEARCH_BATCH_SIZE):
            node, feature = candidates[start : start + _SPLIT_SEARCH_BATCH_SIZE].T
            gains[node, feature], split_bins[node, feature] = find_thresholds(
                node, feature
            )

    first_valid_rank = np.where(gains > 0, feature_rank, num_features).min(
        axis=1, keepdims=True
    )
    gains *= is_sampled | (feature_rank == first_valid_rank)
    best_feature = gains.argmax(axis=1)
    return (
        best_feature,
        split_bins[np.arange(num_nodes), best_feature],
        gains.max(axis=1),
    )


def _find_best_thresholds(
    sums: _PrefixSums,
    low: np.ndarray,
    high: np.ndarray,
    total: np.ndarray,
    limits: TreeLimits,
    class_weights: tuple[float, float],
    node: np.ndarray,
    feature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best Gini gain and the left child's last bin for each (node, feature) pair."""

    def gini_impurity(counts: np.ndarray) -> np.ndarray:
        non_fraud = counts[0] * class_weights[0]
        fraud = counts[1] * class_weights[1]
        return 2 * non_fraud * _share(fraud, non_fraud + fraud)

    # Along the split feature, count from bin 0 to each candidate bin and to the bin before the box.
    start = low[node]
    end = high[node]
    split_axis_idx = (np.arange(len(node)), feature)
    first_bin = start[split_axis_idx][:, None]
    last_bin = end[split_axis_idx][:, None]
    start[split_axis_idx] = end[split_axis_idx] = 0
    bins = np.clip(first_bin + np.arange(-1, (last_bin - first_bin).max()), 0, last_bin)
    counts = _count_rows_in_boxes(
        sums, start, end, sums.steps[feature[:, None], bins].swapaxes(1, 2)
    )
    left = counts[:, :, 1:] - counts[:, :, :1] * (first_bin > 0)
    parent = total[:, node, None]
    right = parent - left
    gains = gini_impurity(parent) - gini_impurity(left) - gini_impurity(right)
    gains *= np.minimum(left.sum(axis=0), right.sum(axis=0)) >= limits.min_leaf_rows
    return gains.max(axis=1, initial=0), first_bin[:, 0] + gains.argmax(axis=1)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, np.finfo(float).tiny)


def votes_of_cells(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...], cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the ``votes`` for each requested ``cell`` on a compact grid of only those cells' bins."""
    chunks = np.array_split(cells, 1 + len(cells) * len(shape) // _CELLS_PER_CHUNK)
    bin_masks = [np.zeros(size, dtype=bool) for size in shape]
    for chunk in chunks:
        for mask, bins in zip(bin_masks, np.unravel_index(chunk, shape)):
            mask[bins] = True
    bin_maps = [np.r_[0, mask.cumsum()] for mask in bin_masks]
    compact_shape = tuple(bin_map[-1] for bin_map in bin_maps)

    def to_compact_bins(cell_ids: np.ndarray, offset: int = 0) -> np.ndarray:
        bins = np.unravel_index(cell_ids, shape)
        return np.array(
            [bin_map[bin_idx + offset] for bin_map, bin_idx in zip(bin_maps, bins)]
        )

    def to_compact_grid(leaves: pa.RecordBatch) -> pa.RecordBatch:
        first_bins = to_compact_bins(leaves["first_cell"].to_numpy())
        last_bins = to_compact_bins(leaves["last_cell"].to_numpy(), 1) - 1
        is_nonempty = (first_bins <= last_bins).all(axis=0)
        boxes = {
            "first_cell": np.ravel_multi_index(
                first_bins[:, is_nonempty], compact_shape
            ),
            "last_cell": np.ravel_multi_index(last_bins[:, is_nonempty], compact_shape),
            "fraud_share": leaves["fraud_share"].to_numpy()[is_nonempty],
        }
        return pa.record_batch(boxes)

    votes = sum_votes_per_cell(map(to_compact_grid, batches), compact_shape).reshape(
        compact_shape
    )
    for chunk in chunks:
        chunk_votes = votes[tuple(to_compact_bins(chunk))]
        yield pa.record_batch({"cell": chunk.astype(np.int64), "votes": chunk_votes})


def sum_votes_per_cell(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``fraud_share`` over the leaves containing each cell, in multiples of ``VOTE_UNIT``.

    Uses a difference array: each leaf updates only the corners of its box, then cumulative sums
    along each axis fill in all boxes.
    """
    votes = np.zeros(shape, dtype=np.int64)
    for leaves in batches:
        np.add.at(votes.ravel(), *_compute_corner_deltas(leaves, shape))
    _cumsum_in_place(votes)
    return votes.ravel()


def _compute_corner_deltas(
    leaves: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    start = np.array(np.unravel_index(leaves["first_cell"].to_numpy(), shape))
    stop = np.array(np.unravel_index(leaves["last_cell"].to_numpy(), shape)) + 1
    leaf = np.arange(len(leaves))
    cell = leaves["first_cell"].to_numpy()
    delta = np.rint(leaves["fraud_share"].to_numpy() / VOTE_UNIT).astype(np.int64)
    for axis, size in enumerate(shape):
        in_bounds = np.flatnonzero((stop[axis] < size)[leaf])
        width = (stop[axis] - start[axis]) * math.prod(shape[axis + 1 :])
        cell = np.concatenate([cell, cell[in_bounds] + width[leaf[in_bounds]]])
        leaf = np.concatenate([leaf, leaf[in_bounds]])
        delta = np.concatenate([delta, -delta[in_bounds]])
    return cell, delta
