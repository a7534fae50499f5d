"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from claimsift.llm import hamming, queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dataframe,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_stored_records


def reference_fingerprint(text):
    tokens = [word.lower() for word in words(text)]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    within_distance = np.triu(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(fingerprints[i], fingerprints[j]) for i, j in np.argwhere(within_distance)]


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[value]] = min(
                doc_id, min_doc_ids.get(roots[value], doc_id)
            )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min_doc_ids.get(roots[value]),
        }
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_records(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), reference_components(rows)
    )


def test_edge_case_rows_match_reference(spark, tmp_path, as_if_large):
    long_text = prose(0, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ÀÉ",
        "àé",
        long_text,
        long_text + " and more",
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "all alone"),
        (3, "one"),
        (3, "other text"),
    ]
    input_df = with_clashing_columns(documents(spark, rows), "fingerprint", "first")
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(tmp_path)), reference_components(rows)
    )


def make_skewed_fingerprints():
    """Generate a dense cluster, a hot bucket sharing 32 bits, a long chain and some outliers."""
    rng = random.Random(1)

    def flip_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    center = rng.getrandbits(64)
    shared_bits = rng.getrandbits(32)
    chain = [rng.getrandbits(64)]
    cluster = [
        flip_bits(center, range(0, 64, 2), rng.randrange(7)) for _ in range(1200)
    ]
    hot_bucket = [rng.getrandbits(32) << 32 | shared_bits for _ in range(800)]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], range(64), rng.randrange(1, 4)))
    base_values = hot_bucket + [rng.getrandbits(64) for _ in range(300)]
    near_duplicates = [
        flip_bits(value, range(64), rng.randrange(1, 6)) for value in base_values
    ]
    return sorted(
        {value - 2**63 for value in cluster + chain + base_values + near_duplicates}
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_rows"),
    [(2, 3, 64), (2, 2, 512), (4, 4, 512), (0, 1, 512)],
)
def test_spanning_edges_match_all_pairs_components(
    spark, monkeypatch, distance, partitions, bucket_rows
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: partitions)
    fingerprints = make_skewed_fingerprints()
    df = make_dataframe(spark, "fingerprint long", zip(fingerprints))
    edges = hamming.find_spanning_edges(df, distance, bucket_rows).collect()
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds, total = hamming.allocate_thresholds(list(costs))
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    assert total == pytest.approx(
        np.min([costs[range(3), units].sum(0) for units in allocations], 0)
    )
    assert total == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum((0, 1))
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()


def test_only_hot_key_fingerprints_skip_skewed_partition():
    no_hot_keys = np.zeros(0, np.uint64), np.zeros(0), 1000
    partitions = [
        hamming.BitPartition(
            range(21), np.array([5], np.uint64), np.array([1e6]), 1000
        ),
        hamming.BitPartition(range(21, 42), *no_hot_keys),
        hamming.BitPartition(range(42, 64), *no_hot_keys),
    ]
    costs = [
        partition.costs(np.array([5, 6], np.uint64), 2) for partition in partitions
    ]
    assert hamming.allocate_thresholds(costs)[0].T.tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_correlated_bits_are_grouped_and_large_corpora_get_wide_partitions():
    parity = np.arange(64) % 2
    assert hamming.group_correlated_bits(parity[:, None] == parity, 2) == [
        [*range(p, 64, 2)] for p in (0, 1)
    ]
    assert [
        hamming.partition_count(row_count, 2) for row_count in (10**6, 10**10)
    ] == [3, 2]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, as_if_large):
    text, other_text = prose(1, 3000), prose(2, 80)
    unique_rows = [(2, text, "de"), (2, other_text), (4, None), (None, "all alone")]
    duplicate_rows = [
        (2, text, "en"),
        (3, text + " end"),
        (None, text),
        (5, " "),
        *unique_rows * 50,
    ]
    input_df, expected_df = (
        with_clashing_columns(documents(spark, r))
        for r in (duplicate_rows + unique_rows, unique_rows)
    )
    assert_same_rows(simhash.drop_near_duplicates(input_df), expected_df)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
