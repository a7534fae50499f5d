"""End-to-end CLI tests covering data generation, training, streaming and reporting."""

from pathlib import Path

import pytest

from claimsift.cli import build_parser, main
from claimsift.index import JOBS, QUERIES
from claimsift.schemas import LABEL
from claimsift.sources.catalog import TABLE_SCHEMAS, read_table, table_path
from tests.support import only

GENERATED_CLAIM_COUNT = 3_000


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", [*JOBS, "query"])
def test_every_command_has_help_text(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name.replace("_", "-"), "--help"])
    assert "positional arguments" in capsys.readouterr().out
    assert name.replace("_", "-") in build_parser().format_help()


def test_every_command_and_query_is_documented():
    root = Path(__file__).parent.parent
    readme = (root / "README.md").read_text()
    query_docs = (root / "docs/queries.md").read_text()
    assert not [name for name in JOBS if f"`{name.replace('_', '-')}`" not in readme]
    assert not [name for name in QUERIES if f"`{name}`" not in query_docs]


def test_unknown_query_error_lists_valid_queries(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "nothing", "somewhere"])
    stderr = capsys.readouterr().err
    assert all(name in stderr for name in QUERIES)


def test_now_option_sets_report_date(spark, run, sample_dir, tmp_path):
    options = ("--now", "2025-06-03T01:00+05:00", "--output", tmp_path / "report")
    run("query", "daily_quality_checks", sample_dir, *options)
    assert (
        str(only(spark.read.parquet(f"{tmp_path}/report"))["report_date"])
        == "2025-06-02"
    )


def test_pipeline_end_to_end(spark, run, tmp_path):
    paths = {name: table_path(tmp_path, name) for name in TABLE_SCHEMAS}
    incoming = paths["incoming_claims"]
    claims = paths["warehouse_claims"]
    errors = paths["processing_errors"]
    store = paths["store_claims"]
    alerts = paths["fraud_alerts"]
    models = tmp_path / "models"
    feed = tmp_path / "feed"
    text_options = ("--source-format", "text")

    def count_rows(name):
        return read_table(spark, str(tmp_path), name).count()

    run("generate-claims", incoming, "--count", GENERATED_CLAIM_COUNT)
    assert f"loaded={GENERATED_CLAIM_COUNT}" in run("bulk-load", incoming, claims)
    assert "fraud_recall" in run("train", claims, models)
    class_counts = (
        spark.read.parquet(incoming).dropna(subset="patient_age").groupBy(LABEL).count()
    )
    test_size = sum(round(size / 5) for _, size in class_counts.collect())
    assert f"'test_size': {test_size}," in run("validate-model", models)
    high_risk_claim = (
        '{"claim_amount": 18000, "patient_age": 2, "days_to_submission": 85}'
    )
    assert "|true    |" in run("score-claim", high_risk_claim, models)

    run("publish-claims", incoming, feed)
    outputs = (claims, errors, tmp_path / "predictions", alerts)
    run("ingest-and-alert", feed, *outputs, tmp_path / "live", models, *text_options)
    assert (
        count_rows("warehouse_claims") + count_rows("processing_errors")
        == 2 * GENERATED_CLAIM_COUNT
    )
    assert "MODEL_SCORE" in run("show-open-alerts", alerts)
    assert "|OK " in run("check-quality", claims, errors)

    run(
        "feed-store",
        feed,
        store,
        tmp_path / "unstored",
        tmp_path / "storing",
        *text_options,
    )
    run("compact-store", store)
    run("refresh-providers", store, paths["providers"])
    assert (count_rows("store_claims"), count_rows("providers")) == (
        GENERATED_CLAIM_COUNT,
        8,
    )
    assert "DEMO-ALDER" in run("query", "providers_by_risk", tmp_path)
    assert "[99203]" in run("query", "claims_with_codes", tmp_path)


def test_generated_messages_can_be_ingested(spark, run, tmp_path):
    feed = tmp_path / "feed"
    tables = (tmp_path / "claims", tmp_path / "errors")
    run(
        "generate-messages",
        feed,
        tmp_path / "sending",
        "--claims-per-second",
        50,
        "--seconds",
        8,
    )
    run("ingest", feed, *tables, tmp_path / "reading", "--source-format", "text")
    accepted, rejected = (
        spark.read.schema("claim_id string").parquet(str(t)) for t in tables
    )
    assert accepted.count() > rejected.count()
    assert accepted.count() + rejected.count() == spark.read.text(str(feed)).count()
