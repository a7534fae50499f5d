"""Compare each query that has a SQL equivalent with DuckDB's result for that statement."""

import re

import pytest

from claimsift.index import QUERIES
from claimsift.queries.statements import load_sql_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, capsys, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )
