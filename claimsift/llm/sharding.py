"""Range-partition records into size-balanced shards, using splitters from a size-weighted sample.

Records are sorted by a hash of their text, which randomizes the order and co-locates duplicates.
Sampled quantiles split that order into many small ranges. Their exact sizes are then computed, and
oversized ranges are resampled and split again. Consecutive ranges make up a file, and consecutive
files a shard, so no task has to hold a whole shard. Everything runs in the JVM.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    first,
    get,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimsift.functions.draws import uniform
from claimsift.llm.documents import text_or_empty
from claimsift.llm.plumbing import with_columns_evaluated_once, constant, stored

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 8

_SORT_KEY = ("group", "member", "copy")
_SORT_KEYS_SCHEMA = "array<struct<group: long, member: long, copy: long>>"
_MIN_LONG = -(2**63)

_RANGES_PER_SHARD = 64
# Bounds the sample size and the number of splitters; beyond this, ranges get larger instead.
_MAX_RANGES = 2**16
_SAMPLE_PER_RANGE = 16
_COPIES_PER_BLOCK = 10_000

SortKey = tuple[int, int, int]


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``RECORD_OVERHEAD_BYTES``."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame, num_shards: int, file_bytes: int = 2**29, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most a few ranges (1/64 of a shard each), plus a record at each end.
    Identical texts are co-located unless they overflow a range; then they are split, even if their
    ``doc_id`` is identical or null. Null texts count as empty. Small inputs may leave some shards
    empty, and empty input returns an empty result. Existing ``shard`` or ``slot`` columns are
    replaced, and all others are preserved. Each task sorts about ``file_bytes``.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    records = documents.drop("shard", "slot").select(
        xxhash64(lit(seed), text_or_empty()).alias("group"),
        xxhash64("doc_id").alias("member"),
        lit(0).cast("long").alias("copy"),
        record_size().alias("size"),
        struct("*").alias("row"),
    )
    key_stats = _aggregate_by_key(records)
    total_bytes = key_stats.agg(F.sum("size")).first()[0] or 1
    num_ranges = min(
        max(num_shards * _RANGES_PER_SHARD, math.ceil(2 * total_bytes / file_bytes)),
        _MAX_RANGES,
    )
    range_bytes = total_bytes / max(num_ranges, num_shards)

    # Each skewed key exceeds the range size, so there are fewer of them than ranges.
    skewed_keys = key_stats.filter((col("records") > 1) & (col("size") > range_bytes))
    if not skewed_keys.isEmpty():
        records = _number_duplicates(records, skewed_keys)
        key_stats = _aggregate_by_key(records)
    splitters, range_stats = _compute_splitters(key_stats, range_bytes, seed)
    assignments = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, num_shards, file_bytes
    )

    assignment_lookup = constant(
        assignments, "array<struct<shard: int, file: int, first_slot: long>>"
    )
    assigned = _assign_ranges(records, splitters).select(
        "*", inline(array(assignment_lookup[col("range")]))
    )
    file_window = Window.partitionBy("file").orderBy(*_SORT_KEY, _tie_breaker())
    return assigned.repartitionById(assignments[-1]["file"] + 1, "file").select(
        "row.*",
        "shard",
        (col("first_slot") + row_number().over(file_window) - 1).alias("slot"),
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, **options: int
) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, and read it back."""
    assigned = assign_shards(documents, num_shards, **options)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(assigned.schema).parquet(path)


def _tie_breaker() -> Column:
    """Hash the non-text columns so that rows with the same id and text sort deterministically."""
    return xxhash64(to_json(col("row").dropFields("text")))


def _aggregate_by_key(records: DataFrame) -> DataFrame:
    """Return the number of ``records`` and their total ``size`` for each sort key."""
    aggregations = F.count("*").alias("records"), F.sum("size").alias("size")
    return stored(records.groupBy(*_SORT_KEY).agg(*aggregations))


def _number_duplicates(records: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt each record of ``skewed_keys`` with its own ``copy`` so splitters can separate them.

    Identical rows are indistinguishable, so they are counted and regenerated in blocks.
    """
    join_keys = ["group", "member"]
    skewed_keys = broadcast(skewed_keys)
    last_index = col("copies") - 1
    block_indices = sequence(
        "block", least(col("block") + _COPIES_PER_BLOCK - 1, last_index)
    )
    salted = (
        records.join(skewed_keys, join_keys, "left_semi")
        .groupBy(*join_keys, "size", _tie_breaker().alias("variant"))
        .agg(F.count("*").alias("copies"), first("row").alias("row"))
        .withColumn(
            "block", explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(
            records.sparkSession.sparkContext.defaultParallelism,
            *join_keys,
            "variant",
            "block",
        )
        .withColumn("number", explode(block_indices))
        .select(*join_keys, xxhash64("variant", "number").alias("copy"), "size", "row")
    )
    return records.join(skewed_keys, join_keys, "left_anti").unionByName(salted)


def _assign_ranges(df: DataFrame, splitters: Sequence[SortKey]) -> DataFrame:
    """Add ``range``, the number of splitters at or below the row's key, using binary search."""
    sorted_splitters = constant(
        [dict(zip(_SORT_KEY, splitter)) for splitter in splitters], _SORT_KEYS_SCHEMA
    )
    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(sorted_splitters, position + stride - 1) <= struct(*_SORT_KEY)
        return when(can_advance, position + stride).otherwise(position)

    return with_columns_evaluated_once(
        df, range=aggregate(constant(strides, "array<int>"), lit(0), advance)
    )


def _compute_splitters(
    key_stats: DataFrame, range_bytes: float, seed: int
) -> tuple[list[SortKey], list[Row]]:
    """Return splitters that leave no range oversized, and the exact sizes of non-empty ranges."""
    splitters: list[SortKey] = []
    bytes_per_sample = range_bytes / _SAMPLE_PER_RANGE
    for attempt in count():
        with_ranges = _assign_ranges(key_stats, splitters)
        range_stats_df = with_ranges.groupBy("range").agg(
            F.sum("records").alias("records"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
            F.min("group").alias("first_group"),
        )
        range_stats = sorted(range_stats_df.collect())
        oversized = {
            r.range: r for r in range_stats if r.bytes - r.largest > 2 * range_bytes
        }
        if not oversized:
            return splitters, range_stats

        oversized_mask = constant(
            [range_id in oversized for range_id in range(len(splitters) + 1)],
            "array<boolean>",
        )
        is_sampled = uniform(
            seed, f"splitters {attempt}", *_SORT_KEY
        ) * bytes_per_sample < col("size")
        samples = defaultdict(list)
        for row in with_ranges.filter(
            is_sampled & oversized_mask[col("range")]
        ).collect():
            # Weight each sampled record by its size divided by its inclusion probability.
            weight = max(row.size, bytes_per_sample)
            samples[row.range].append(((row.group, row.member, row.copy), weight))
        for range_id, sample in samples.items():
            splitters += _select_quantile_splitters(
                sorted(sample), oversized[range_id].first_group, range_bytes
            )
        splitters = sorted(set(splitters))


def _select_quantile_splitters(
    sample: Sequence[tuple[SortKey, float]], first_group: int, range_bytes: float
) -> list[SortKey]:
    """Select a splitter every ``range_bytes``, at a group boundary unless one group fills the range."""
    splitters, accumulated_bytes = [], 0.0
    for key, weight in sample:
        if accumulated_bytes >= range_bytes:
            splitters.append(
                key if key[0] == first_group else (key[0], _MIN_LONG, _MIN_LONG)
            )
            first_group, accumulated_bytes = key[0], 0.0
        accumulated_bytes += weight
    return splitters


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int, file_bytes: int
) -> list[dict]:
    """Return each range's shard (chosen by its byte midpoint), file, and that file's first slot."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    stats_by_range = {stats.range: stats for stats in range_stats}
    assignments = []
    assignment = {"shard": 0, "file": 0, "first_slot": 0}
    byte_offset = current_file_bytes = slot = 0
    for range_id in range(num_ranges):
        if stats := stats_by_range.get(range_id):
            shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
            if shard != assignment["shard"] or current_file_bytes >= file_bytes:
                slot = slot if shard == assignment["shard"] else 0
                assignment = {
                    "shard": shard,
                    "file": assignment["file"] + 1,
                    "first_slot": slot,
                }
                current_file_bytes = 0
            byte_offset += stats.bytes
            current_file_bytes += stats.bytes
            slot += stats.records
        assignments.append(assignment)
    return assignments
