"""Helpers for building small test tables and comparing results. All claims are synthetic."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimsift import schemas
from claimsift.sources.catalog import TABLE_SCHEMAS, table_path
from claimsift.sources.tables import create_dataframe

NOW = datetime(2025, 7, 1, 8, tzinfo=timezone.utc)


def claim(claim_id="C1", **values) -> dict:
    """Build a claim with defaults for the required fields; `values` adds or overrides fields."""
    defaults = {"patient_id": "P1", "provider_id": "V1", "claim_amount": 100.0}
    return {"claim_id": claim_id, **defaults, **values}


def table(spark, records, schema=schemas.CLAIMS) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with nulls."""
    return create_dataframe(spark, records, schema)


def write_parquet(path, records, schema=schemas.CLAIMS) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)
    return str(path)


def read_stored_records(data_dir, table_name) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def only(df: DataFrame) -> dict:
    (record,) = records(df)
    return record


def collect_column(df: DataFrame, column: str) -> list:
    return [record[column] for record in records(df)]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_task_failures(df):
    """Make each task fail midway through its first attempt and reorder its rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("lost")
            yield batch[::-1]

    return df.mapInArrow(fail_first_attempt, df.schema)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Doubles are compared with a tolerance because summation order can vary.
    """
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            name: expected_row[name]
            for name in expected_row
            if _close(actual_row.get(name), expected_row[name])
        }
        assert {**actual_row, **within_tolerance} == expected_row


def _close(left, right) -> bool:
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return both_doubles and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)


def _sort_key(record: dict):
    values = [record[name] for name in sorted(record)]
    exact_key = [
        "double" if isinstance(value, float) else f"{type(value).__name__} {value}"
        for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]
