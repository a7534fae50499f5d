"""Connected components of an undirected graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from claimsift import schemas
from claimsift.operators.joins import join_lookup
from claimsift.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` with an edge (``source``, ``target``) to another.

    Each component is identified by one of its nodes. The graph is contracted until no edges remain:
    each iteration ranks the nodes randomly and merges every node into the lowest-ranked node it is
    known to be connected to. An iteration removes a constant fraction of the nodes on average, so
    even a long chain takes only O(log n) iterations (randomised contraction; Bögeholz, Brand and
    Todor, ICDE 2020).
    """
    edges_df = _deduplicate_edges(edges_df)
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialize(_find_representatives(edges_df, step=len(mappings)))
        mappings.append(mapping_df)
        edges_df = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "source", mapping_df), "target", mapping_df
            )
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for previous_mapping_df in reversed(mappings):
        components_df = _relabel_nodes(previous_mapping_df, "component", components_df)
    return components_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    normalized_df = edges_df.filter(col("source") != col("target")).select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return materialize(normalized_df.distinct())


def _find_representatives(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node connected to it within any batch of edges.

    Ranks are random and seeded by ``step``.
    """
    node_type = edges_df.schema["source"].dataType
    rank_cols = {
        f"{endpoint}_turn": xxhash64(lit(step), endpoint)
        for endpoint in ("source", "target")
    }
    output_schema = schemas.columns(
        node=node_type, leader=node_type, turn=schemas.INTEGER
    )
    return (
        edges_df.withColumns(rank_cols)
        .mapInArrow(_find_batch_representatives, output_schema)
        .groupBy("node")
        .agg(min_by("leader", "turn").alias("component"))
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve components locally within each batch to reduce iterations and shuffled rows."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["source"], batch["target"]])
        ranks = np.concatenate([batch["source_turn"], batch["target_turn"]])
        order = np.argsort(ranks)
        # Encode nodes in rank order so the lowest index in a component is its representative.
        nodes = endpoints.take(order).dictionary_encode()
        source, target = nodes.indices.to_numpy()[np.argsort(order)].reshape(2, -1)
        roots = find_component_roots(source, target, len(nodes.dictionary))
        _, first_occurrence = np.unique(nodes.indices, return_index=True)
        yield pa.record_batch(
            {
                "node": nodes.dictionary,
                "leader": nodes.dictionary.take(roots),
                "turn": ranks[order][first_occurrence][roots],
            }
        )


def find_component_roots(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component. Nodes are indexed from 0."""
    parent = np.arange(num_nodes)
    while (parent[source] != parent[target]).any():
        endpoint_roots = parent[source], parent[target]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace nodes in ``node_col`` with their representatives, leaving unmapped nodes as is."""
    joined_df = join_lookup(
        df, mapping_df.toDF(node_col, "_merged"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("_merged", node_col)).drop("_merged")
