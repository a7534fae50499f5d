"""Test connected components against a reference implementation that merges sets."""

import random
from collections import defaultdict

import pytest

from claimsift import schemas
from claimsift.operators.components import connected_components
from tests.support import records, table

EDGE_SCHEMA = schemas.columns(source=schemas.INTEGER, target=schemas.INTEGER)
RNG = random.Random(3)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(400)],
    "star": [(0, n) for n in range(1, 500)],
    "sparse": [(RNG.randrange(600), RNG.randrange(600)) for _ in range(330)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, 4), (4, 5)],
    "empty": [],
}


@pytest.mark.parametrize("batch_edges", [3, 10_000])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference(spark, configure, shape, batch_edges):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges})
    expected = []
    for nodes in filter(lambda nodes: len(nodes) == 2, map(set, GRAPHS[shape])):
        overlapping = [group for group in expected if group & nodes]
        expected = [group for group in expected if not group & nodes] + [
            nodes.union(*overlapping)
        ]

    edges = table(
        spark,
        [dict(zip(EDGE_SCHEMA.names, edge)) for edge in GRAPHS[shape]],
        EDGE_SCHEMA,
    )
    actual = defaultdict(list)
    for row in records(connected_components(edges)):
        actual[row["component"]].append(row["node"])
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in members for component_id, members in actual.items())
