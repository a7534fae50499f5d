"""Test that streaming output is unaffected by micro-batch boundaries and failures."""

import json
import random
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_compact

from claimsift import schemas
from claimsift.model.scoring import score_claims, score_incoming
from claimsift.plans import alerts, claims, messages, store
from claimsift.queries import streams
from claimsift.sources import feeds
from claimsift.sources.catalog import TABLE_SCHEMAS, keyed_table, read_table
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import claims_table, errors_table
from claimsift.sources.tables import stream_parquet
from claimsift.streaming import dashboards, dedup, ingest, scoring
from claimsift.streaming.ingest import start_store_feed
from claimsift.streaming.runner import StreamRunner
from tests import plain_rules as plain
from tests.awkward_messages import message
from tests.support import (
    NOW,
    assert_same_rows,
    claim,
    collect_column,
    only,
    records,
    read_stored_records,
    table,
    write_parquet,
)


class FailBeforeCommitRunner(StreamRunner):
    """Runner that fails after writing a micro-batch but before Spark commits it."""

    def for_each_batch(self, rows, sink, output_mode="append"):
        def write_then_fail(batch_df, load_id):
            sink(batch_df, load_id)
            raise ConnectionError("lost")

        return super().for_each_batch(rows, write_then_fail, output_mode)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that replays batches, restarting the stream for each one.

    By default, the second batch fails once before its commit and is retried.
    """

    def replay_batches(table_name, batches, start_query, inject_failure=True):
        source_dir = f"{tmp_path}/feed"
        checkpoint_dir = f"{tmp_path}/checkpoint"
        for batch_index, batch in enumerate(batches):
            write_parquet(
                f"{source_dir}/{batch_index}.parquet", batch, TABLE_SCHEMAS[table_name]
            )
            stream_df = stream_parquet(spark, source_dir, TABLE_SCHEMAS[table_name])
            if inject_failure and batch_index == 1:
                with pytest.raises(StreamingQueryException, match="lost"):
                    start_query(
                        stream_df, FailBeforeCommitRunner(checkpoint_dir)
                    ).awaitTermination()
            start_query(stream_df, StreamRunner(checkpoint_dir)).awaitTermination()

    return replay_batches


@pytest.fixture
def thirds(awkward_dir):
    def split_into_batches(table_name):
        rows = read_stored_records(awkward_dir, table_name)
        random.Random(2).shuffle(rows)
        return table_name, [rows[offset::3] for offset in range(3)]

    return split_into_batches


@pytest.fixture
def warehouse(spark, tmp_path):
    return claims_table(spark, f"{tmp_path}/claims"), errors_table(
        spark, f"{tmp_path}/errors"
    )


def test_ingest_writes_each_delivery_exactly_once(
    spark, awkward_dir, replay, thirds, warehouse
):
    replay(
        *thirds("claim_messages"),
        lambda df, runner: ingest.start_ingest(df, *warehouse, runner),
    )
    validated_df = messages.validate_messages(
        read_table(spark, awkward_dir, "claim_messages")
    )
    accepted_df, rejected_df = (target.read() for target in warehouse)
    assert_same_rows(
        accepted_df,
        messages.to_ingested_claims(validated_df).select(*schemas.CLAIMS.names),
    )
    assert_same_rows(rejected_df, messages.to_error_rows(validated_df))


def test_two_streams_can_share_the_warehouse(spark, tmp_path, warehouse):
    write_parquet(f"{tmp_path}/feed/0.parquet", [message()], schemas.MESSAGES)
    for name in ("east", "west"):
        stream_df = stream_parquet(spark, f"{tmp_path}/feed", schemas.MESSAGES)
        ingest.start_ingest(
            stream_df, *warehouse, StreamRunner(f"{tmp_path}/{name}")
        ).awaitTermination()
    assert warehouse[0].read().count() == 2


def test_running_stream_ingests_published_claims(spark, tmp_path, warehouse):
    def publish_claim(claim_id):
        record = claim(claim_id, patient_age=30, **{schemas.LABEL: 1})
        incoming_df = table(spark, [record], schemas.INCOMING_CLAIMS)
        feeds.publish(claims.serialize_claims(incoming_df), f"{tmp_path}/feed")

    publish_claim("before")
    runner = StreamRunner(f"{tmp_path}/checkpoint", interval="200 milliseconds")
    stream_df = feeds.stream_text_messages(spark, f"{tmp_path}/feed")
    query = ingest.start_ingest(stream_df, *warehouse, runner)
    try:
        query.processAllAvailable()
        publish_claim("during")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_column(warehouse[0].read(), "claim_id")) == [
        "before",
        "during",
    ]


def test_provider_totals_update_from_initially_empty_table(spark, tmp_path, warehouse):
    source_table = warehouse[0].create_if_missing()
    totals_table = dashboards.provider_totals_table(spark, f"{tmp_path}/totals")
    stream_df = stream_parquet(spark, source_table.path, schemas.CLAIMS)
    runner = StreamRunner(f"{tmp_path}/checkpoint", interval="200 milliseconds")
    query = dashboards.start_provider_totals(stream_df, totals_table, runner)
    try:
        for days in range(2):
            batch_df = table(spark, [claim(processing_timestamp=NOW + timedelta(days))])
            source_table.append(batch_df, f"load-{days}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert only(totals_table.read())["total_claims"] == 2


def test_kafka_records_get_distinct_ids(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = spark.createDataFrame(
        [(0, 1, NOW, b"a"), (1, 0, NOW, b"b"), (1, 1, NOW, None)], schema
    )
    messages_df = feeds.from_kafka_records(kafka_df)
    assert len(set(collect_column(messages_df, "message_id"))) == 3
    assert collect_column(messages_df, "payload") == [b"a", b"b", b""]


@pytest.fixture
def feed_store(replay, warehouse):
    def replay_into_store(target, table_name, batches):
        replay(
            table_name,
            batches,
            lambda df, runner: start_store_feed(df, target, warehouse[1], runner),
        )

    return replay_into_store


def test_store_feed_keeps_the_earliest_message(
    spark, tmp_path, awkward_dir, thirds, feed_store
):
    target = ClaimStore(spark, f"{tmp_path}/store")
    feed_store(target, *thirds("claim_messages"))
    columns = [*schemas.STORE_CLAIMS.names[:-1], *plain.LIST_COLUMNS]
    expected_df = table(
        spark, plain.curated(read_stored_records(awkward_dir, "claim_messages"))
    )
    expected_df = expected_df.withColumns(
        {name: array_compact(name) for name in plain.LIST_COLUMNS}
    )
    assert_same_rows(
        store.with_code_lists(target.read()).select(*columns),
        expected_df.select(*columns),
    )
    target.compact()
    assert_same_rows(
        store.with_code_lists(target.read()).select(*columns),
        expected_df.select(*columns),
    )


def test_store_feed_does_not_overwrite_claims_from_other_writers(
    spark, tmp_path, feed_store
):
    target = ClaimStore(spark, f"{tmp_path}/store")
    target.add(
        table(spark, [claim(processing_timestamp=NOW, diagnosis_codes=["kept"])])
    )
    earlier_message = message(1, NOW - timedelta(days=1), diagnosis_codes=["ignored"])
    feed_store(target, "claim_messages", [[earlier_message]])
    assert only(store.with_code_lists(target.read()))["diagnosis_codes"] == ["kept"]


@pytest.mark.parametrize("restarts", [True, False])
def test_store_feed_preserves_external_writes_after_startup(
    spark, tmp_path, warehouse, restarts
):
    target = ClaimStore(spark, f"{tmp_path}/store")
    runner = StreamRunner(f"{tmp_path}/checkpoint", "200 milliseconds")
    (tmp_path / "feed").mkdir()
    stream_df = stream_parquet(spark, f"{tmp_path}/feed", schemas.MESSAGES)

    def publish_and_process(*claim_ids):
        batch = [
            message(i, claim_id=claim_id, claim_amount=7)
            for i, claim_id in enumerate(claim_ids)
        ]
        staged_file = Path(write_parquet(tmp_path / "draft", batch, schemas.MESSAGES))
        staged_file.rename(tmp_path / f"feed/{len(batch)}.parquet")
        query.processAllAvailable()

    query = start_store_feed(stream_df, target, warehouse[1], runner)
    try:
        publish_and_process("C1")
        target.add(table(spark, [claim("C2")]))
        if restarts:
            query.stop()
            query = start_store_feed(stream_df, target, warehouse[1], runner)
        publish_and_process("C1", "C3")
        publish_and_process("C1", "C3", "C2")
    finally:
        query.stop()
    stored_df = target.read().claims.select("claim_id", "claim_amount")
    assert sorted(stored_df.collect()) == [("C1", 7), ("C2", 100), ("C3", 7)]
    assert target.version() == 3


def measure_incremental_read_bytes(
    spark, base_dir, table_name, history, batch, start_query
):
    """Return the file bytes a running stream reads for `batch` after processing `history`."""

    def get_total_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    write_parquet(f"{base_dir}/feed/0.parquet", history, TABLE_SCHEMAS[table_name])
    staged_file = Path(
        write_parquet(f"{base_dir}/later.parquet", batch, TABLE_SCHEMAS[table_name])
    )
    stream_df = stream_parquet(spark, f"{base_dir}/feed", TABLE_SCHEMAS[table_name])
    query = start_query(
        stream_df, StreamRunner(f"{base_dir}/checkpoint", "200 milliseconds")
    )
    try:
        query.processAllAvailable()
        baseline_bytes = get_total_bytes_read()
        staged_file.rename(f"{base_dir}/feed/1.parquet")
        query.processAllAvailable()
        return get_total_bytes_read() - baseline_bytes
    finally:
        query.stop()


@pytest.fixture
def counted_reads(configure):
    """Disable vectored reads, which Hadoop's filesystem statistics do not track."""
    configure({"parquet.hadoop.vectored.io.enabled": "false"})


def test_store_batch_reads_do_not_grow_with_history(spark, tmp_path, counted_reads):
    def measure_bytes_read(history_size):
        base_dir = tmp_path / str(history_size)
        tables = ClaimStore(spark, f"{base_dir}/store"), errors_table(
            spark, f"{base_dir}/errors"
        )
        history = [message(i, claim_id=uuid4().hex) for i in range(history_size)]
        batch = [message(-1), {**history[0], "message_id": -2}]

        def start_query(stream_df, runner):
            return start_store_feed(stream_df, *tables, runner)

        bytes_read = measure_incremental_read_bytes(
            spark, base_dir, "claim_messages", history, batch, start_query
        )
        assert tables[0].read().claims.count() == history_size + 1
        return bytes_read

    assert measure_bytes_read(10_000) < 1.2 * measure_bytes_read(1_000)


def test_turnaround_batch_reads_do_not_grow_with_history(
    spark, tmp_path, counted_reads
):
    def make_request(alert_id, request_type, hours):
        metadata = {"request_id": hours, "request_ts": NOW + timedelta(hours=hours)}
        return {
            **metadata,
            "alert_id": alert_id,
            "request_type": request_type,
            "resolution": f"at {hours}",
        }

    def measure_bytes_read(history_days):
        base_dir = tmp_path / str(history_days)
        states_table = dashboards.alert_states_table(spark, f"{base_dir}/states")
        history = [
            make_request(uuid4().hex, "RESOLVE", -48 - i // 20)
            for i in range(history_days * 480)
        ]
        history += [
            make_request("late", "RESOLVE", hours) for hours in (-1, 30, 31, 60)
        ]
        batch = [make_request("late", "CREATE", 0)]

        def start_query(stream_df, runner):
            return dashboards.start_alert_turnaround(stream_df, states_table, runner)

        bytes_read = measure_incremental_read_bytes(
            spark, base_dir, "alert_requests", history, batch, start_query
        )
        assert states_table.read().select("resolution", "turnaround").collect() == [
            ("at 30", "late")
        ]
        return bytes_read

    assert measure_bytes_read(20) < 1.2 * measure_bytes_read(2)


def test_dedup_keeps_one_row_per_claim_from_its_earliest_batch(
    spark, tmp_path, replay, thirds
):
    table_name, batches = thirds("incoming_claims")
    output_path = f"{tmp_path}/passed"
    replay(
        table_name,
        batches,
        lambda df, runner: dedup.start_claim_dedup(df, output_path, runner),
        inject_failure=False,
    )
    first_batch_by_claim = {
        row["claim_id"]: batch for batch in reversed(batches) for row in batch
    }
    deduplicated_rows = records(spark.read.parquet(output_path))
    assert sorted(row["claim_id"] for row in deduplicated_rows) == sorted(
        first_batch_by_claim.keys() - {None}
    )
    assert all(
        row in first_batch_by_claim[row["claim_id"]] for row in deduplicated_rows
    )


def test_dedup_query(spark, data_dir):
    deduplicated_df = streams.dedup_claims_stream(spark, data_dir)
    incoming_df = read_table(spark, data_dir, "incoming_claims").select(
        *deduplicated_df.columns
    )
    assert_same_rows(
        deduplicated_df.select("claim_id"),
        incoming_df.select("claim_id").dropna().distinct(),
    )
    assert deduplicated_df.exceptAll(incoming_df).isEmpty()


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, replay
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    batches = [[claim()]]
    output_path = f"{tmp_path}/passed"
    replay(
        "incoming_claims",
        batches,
        lambda df, runner: dedup.start_claim_dedup(df, output_path, runner),
    )
    offset_metadata = json.loads(
        Path(f"{tmp_path}/checkpoint/offsets/0").read_text().splitlines()[1]
    )
    assert "RocksDB" in offset_metadata["conf"][
        config_key
    ] and "RocksDB" not in spark.conf.get(config_key)


@pytest.mark.parametrize(
    ("name", "open_table", "start", "at_once"),
    [
        (
            "claim_messages",
            dashboards.window_counts_table,
            dashboards.start_window_counts,
            streams.minute_counts_stream,
        ),
        (
            "warehouse_claims",
            dashboards.provider_totals_table,
            dashboards.start_provider_totals,
            streams.provider_totals_stream,
        ),
        (
            "alert_requests",
            dashboards.alert_states_table,
            dashboards.start_alert_turnaround,
            streams.alert_turnaround_stream,
        ),
    ],
)
def test_incremental_dashboards_match_single_run(
    spark, tmp_path, awkward_dir, replay, thirds, name, open_table, start, at_once
):
    target = open_table(spark, f"{tmp_path}/table")
    replay(*thirds(name), lambda df, runner: start(df, target, runner))
    assert_same_rows(target.read(), at_once(spark, awkward_dir))


def test_window_size_is_configurable(spark, awkward_dir):
    windows = records(streams.minute_counts_stream(spark, awkward_dir, seconds=3600))
    assert {row["window_end"] - row["window_start"] for row in windows} == {
        timedelta(hours=1)
    }
    assert len(windows) == 25


def test_streaming_scores_match_batch_scores(
    spark, tmp_path, awkward_dir, replay, thirds, saved_model
):
    output_path = f"{tmp_path}/predictions"
    replay(
        *thirds("incoming_claims"),
        lambda df, runner: scoring.start_scoring(df, saved_model, output_path, runner),
        inject_failure=False,
    )
    expected_df = score_incoming(
        read_table(spark, awkward_dir, "incoming_claims"), saved_model.load()
    )
    assert_same_rows(spark.read.parquet(output_path), expected_df)


def test_each_fraud_message_raises_one_alert(
    spark, tmp_path, awkward_dir, replay, thirds, warehouse, saved_model
):
    tables = {
        "claims": warehouse[0],
        "errors": warehouse[1],
        "predictions": scoring.predictions_table(spark, f"{tmp_path}/predictions"),
        "alerts": keyed_table(spark, f"{tmp_path}/alerts", "fraud_alerts"),
    }
    replay(
        *thirds("claim_messages"),
        lambda df, runner: scoring.start_alerting(df, saved_model, runner, **tables),
    )

    validated_df = messages.validate_messages(
        read_table(spark, awkward_dir, "claim_messages")
    )
    predictions_df = tables["predictions"].read()
    columns = ["message_id", "claim_id", "fraud_score", "risk_level", "model_version"]
    assert set(collect_column(predictions_df, "model_version")) == {
        saved_model.metrics()["model_version"]
    }
    expected_df = score_claims(
        messages.to_ingested_claims(validated_df), saved_model.load()
    )
    assert_same_rows(
        predictions_df.select(*columns), expected_df.select(*columns).distinct()
    )
    assert_same_rows(tables["claims"].read(), expected_df.select(*schemas.CLAIMS.names))
    assert_same_rows(tables["errors"].read(), messages.to_error_rows(validated_df))

    fraud_predictions = [
        row for row in records(predictions_df) if row["fraud_score"] > 0.5
    ]
    assert (
        len(set(collect_column(predictions_df, "alert_id")) - {None})
        == len(fraud_predictions)
        > 0
    )
    expected_alerts = [
        {
            "alert_id": row["alert_id"],
            "claim_id": row["claim_id"],
            "alert_timestamp": row["publish_time"],
            "alert_type": alerts.SCORE_ALERT,
            "severity": row["risk_level"],
            "investigated": False,
        }
        for row in fraud_predictions
    ]
    assert_same_rows(
        tables["alerts"].read().select(*expected_alerts[0]), expected_alerts
    )
