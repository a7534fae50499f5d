"""Test physical plans for scalability and results for correctness under task retries."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from claimsift.functions.features import FEATURES, FLAG_FEATURES
from claimsift.model.grid import DEFAULT_MAX_BINS, FeatureGrid
from claimsift.operators.cumulative import compute_exact_medians
from claimsift.operators.joins import join_lookup
from claimsift.operators.oversampling import oversample
from claimsift.operators.ranking import rank_per_group
from claimsift.operators.sampling import stratified_split
from claimsift.plans import drift, lookups, messages, quality
from claimsift.queries import operations
from claimsift.sources.catalog import read_path, read_table
from claimsift.sources.day_table import claims_table
from tests.support import NOW, assert_same_rows, executed_plan, inject_task_failures

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def message_steps(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "claim_messages")
    validated_df = messages.validate_messages(raw_df)
    curated_df = messages.validate_messages(raw_df, curating=True)
    claim_dfs = messages.to_ingested_claims(validated_df), messages.to_curated_claims(
        curated_df
    )
    return [validated_df, curated_df, *claim_dfs, messages.to_error_rows(validated_df)]


def test_message_steps_use_codegen_without_shuffle(message_steps, capsys):
    for step_df in message_steps:
        assert not re.search("Exchange|Python|Arrow", executed_plan(step_df))
        step_df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_full_grid_aggregation_stays_under_jit_limit(spark, capsys):
    bins = {name: 3 if name in FLAG_FEATURES else DEFAULT_MAX_BINS for name in FEATURES}
    grid = FeatureGrid(
        {name: [float(n) for n in range(bins[name] - 1)] for name in FEATURES}
    )
    df = spark.range(50).select(*(col("id").alias(name) for name in FEATURES))
    counts_df = df.groupBy(grid.cell()).count()
    cells = [
        sum(grid.stride(name) * min(n, bins[name] - 1) for name in bins)
        for n in range(50)
    ]
    assert dict(counts_df.collect()) == {cell: cells.count(cell) for cell in cells}
    counts_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_single_column_projections_parse_json_once(message_steps):
    for step_df in message_steps[2:]:
        for name in step_df.columns:
            assert executed_plan(step_df.select(name).dropna()).count("from_json") == 1


def test_repartitions_only_inputs_with_too_few_files(spark, tmp_path, large_dir):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df = read_table(spark, large_dir, "claim_messages").select(
        "message_id", "payload"
    )
    assert ("Exchange" in executed_plan(single_file_df)) == (parallelism > 1)
    single_file_df.repartition(parallelism).write.parquet(f"{tmp_path}/many")
    assert "Exchange" not in executed_plan(
        read_path(spark, f"{tmp_path}/many", "claim_messages")
    )


@pytest.mark.parametrize(
    "report", [quality.processed_today, drift.data_gate, drift.drift_estimates]
)
def test_reports_prune_date_partitions(spark, tmp_path, awkward_dir, report):
    history_df = read_table(spark, awkward_dir, "warehouse_claims")
    claims_table(spark, str(tmp_path)).append(history_df, "history")
    # Add a corrupt file to a partition outside every reporting period; scanning it would fail.
    (tmp_path / "processing_date=2025-04-17" / "garbage.parquet").write_text(
        "not Parquet"
    )
    partitioned_df = read_path(spark, str(tmp_path), "warehouse_claims")
    result_df, expected_df = (
        report(df, NOW).drop("ks_estimate") for df in (partitioned_df, history_df)
    )
    assert_same_rows(result_df, expected_df)


def test_lookup_pushes_down_filter_and_prunes_columns(spark, sample_dir):
    claims_df = read_table(spark, sample_dir, "store_claims")
    scan = executed_plan(lookups.get_patient_history(claims_df, "P1")).split(
        "FileScan"
    )[1]
    assert "EqualTo(patient_id,P1)" in scan and "billing_npi" not in scan


def test_patient_history_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = executed_plan(operations.patient_claim_history(spark, sample_dir))
    assert re.search(r"Exchange.*WindowGroupLimit [^\n]*100, Partial", plan, re.DOTALL)


def test_lookup_uses_skew_join_between_aggregations(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        join_key.alias("key"), F.hash("id").alias("n")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.sum("n"), F.sum("count"))
    )


@pytest.fixture
def skewed(spark):
    return spark.range(600, numPartitions=3).selectExpr(
        "id % 50 AS name", "double(id * id % 41) AS value", "int(id % 10 = 0) AS label"
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rank_per_group(df, ["label"], ["value", "name"]),
        lambda df: compute_exact_medians(df, ["label"], "value"),
        lambda df: stratified_split(df, "label", 0.2, seed=1),
        lambda df: oversample(df, "name", ["value"], "label", seed=1),
    ],
    ids=["ranking", "medians", "split", "oversampling"],
)
def test_task_retries_do_not_change_results(as_if_large, skewed, operator):
    assert_same_rows(operator(inject_task_failures(skewed)), operator(skewed))


def test_task_retries_do_not_write_duplicates(spark, tmp_path, awkward_dir):
    history_df = read_table(spark, awkward_dir, "warehouse_claims")
    target = claims_table(spark, str(tmp_path))
    target.append(inject_task_failures(history_df), "history", gather=False)
    assert_same_rows(target.read(), history_df)
