"""Tests for table idempotency, failure recovery and concurrent writes."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error, rand, when

from claimsift import schemas
from claimsift.session import run_concurrently
from claimsift.sources import scratch, versions
from claimsift.sources.claim_store import ClaimStore
from claimsift.sources.day_table import claims_table, errors_table
from claimsift.sources.files import Location
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.versions import VersionedFolder
from tests.support import NOW, assert_same_rows, claim, collect_column, records, table

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.INTEGER)


def pairs(spark, **values):
    return table(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def content(keyed_table):
    return sorted(map(tuple, keyed_table.read().collect()))


def with_failing_column(df, col_name):
    """Return a DataFrame that raises an error when the given column is evaluated."""
    failing_col = when(rand() < 2, raise_error("lost")).otherwise(col(col_name))
    return df.repartition(2).withColumn(col_name, failing_col)


def test_new_day_table_is_empty_with_expected_schema(spark, tmp_path):
    df = claims_table(spark, f"{tmp_path}/claims").create_if_missing().read()
    assert df.schema == schemas.CLAIMS and df.isEmpty()


def test_day_table_rejects_schema_mismatch(spark, tmp_path):
    claims_table(spark, str(tmp_path)).create_if_missing()
    with pytest.raises(ValueError, match="another schema"):
        errors_table(spark, str(tmp_path)).create_if_missing()


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    day_table = claims_table(spark, str(tmp_path)).create_if_missing()
    timestamps = [NOW, NOW - timedelta(hours=8, microseconds=1), None]
    df = table(spark, [claim(processing_timestamp=ts) for ts in timestamps])
    for load_id in ("first", "first", "second"):
        day_table.append(df, load_id)
    assert_same_rows(day_table.read(), records(df) * 2)
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("processing_date=2*")
    ) == [
        "processing_date=2025-06-30",
        "processing_date=2025-07-01",
    ]


def test_retry_completes_failed_load(spark, tmp_path, monkeypatch):
    day_table = claims_table(spark, str(tmp_path)).create_if_missing()
    df = table(
        spark, [claim(processing_timestamp=NOW - timedelta(days=n)) for n in range(3)]
    )
    with pytest.raises(Exception, match="lost"):
        day_table.append(with_failing_column(df, "notes"), "monday")
    assert day_table.read().isEmpty()

    def fail_on_finished_marker(marker, original_create=Location.create_empty):
        if str(marker).endswith("finished"):
            raise ConnectionError("lost")
        original_create(marker)

    # Simulate a partial write: the load fails after writing two of the three date partitions.
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "create_empty", fail_on_finished_marker)
        day_table.append(df.limit(2), "monday")
    assert day_table.read().count() == 2

    day_table.append(df, "monday")
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("processing_date"), df)


def test_day_table_supports_concurrent_appends(spark, tmp_path):
    day_table = claims_table(spark, str(tmp_path)).create_if_missing()
    df = table(
        spark, [claim(processing_timestamp=NOW - timedelta(days=n)) for n in range(5)]
    )
    run_concurrently(
        spark, [partial(day_table.append, df, f"load-{n}") for n in range(8)]
    )
    assert_same_rows(day_table.read(), records(df) * 8)
    assert not list(tmp_path.glob("_temporary/*"))


def test_append_detects_cleanup_by_failed_concurrent_append(spark, tmp_path):
    day_table = claims_table(spark, str(tmp_path)).create_if_missing()
    with pytest.raises(OSError, match="disturbed"), Location(
        spark, tmp_path
    ).shared_append():
        with pytest.raises(Exception, match="lost"):
            day_table.append(
                with_failing_column(table(spark, [claim()]), "notes"),
                "other",
                gather=False,
            )


def test_versioned_writes_avoid_directory_listing_and_base_rewrite(
    spark, tmp_path, monkeypatch
):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    bytes_rewritten = 0

    def write_version(num_bytes, replaced_versions=()):
        with versioned_folder.new_version(replaced_versions) as version:
            Path(versioned_folder.folder("rows", version)).mkdir(parents=True)
            Path(versioned_folder.folder("rows", version), "data").write_bytes(
                bytes(num_bytes)
            )

    def get_total_bytes(version_ids):
        return sum(
            Path(versioned_folder.folder("rows", v), "data").stat().st_size
            for v in version_ids
        )

    monkeypatch.delattr(Location, "names")
    write_version(100_000)
    for _ in range(300):
        if versions_to_compact := versioned_folder.due_for_merging("rows"):
            bytes_rewritten += get_total_bytes(versions_to_compact)
            write_version(get_total_bytes(versions_to_compact), versions_to_compact)
        write_version(10)
    assert bytes_rewritten < 5 * 3000

    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda path: exists_calls.append(path) or original_exists(path),
    )
    current_versions = VersionedFolder(spark, str(tmp_path)).current()
    assert (
        len(exists_calls) < 40
        and len(current_versions) <= versions.MAX_CURRENT_VERSIONS
    )
    assert current_versions[0] == 1 and get_total_bytes(current_versions) == 103_000


def test_claim_store_compacts_versions_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_CURRENT_VERSIONS", 3)
    store = ClaimStore(spark, str(tmp_path))
    store.add(table(spark, [claim(uuid4().hex) for _ in range(3000)] + [claim("C0")]))
    for step, claim_id in enumerate(["C0", "C1", "C2", "C1", "C3"]):
        batch_df = table(spark, [claim(claim_id, diagnosis_codes=[str(step)])])
        store.add(batch_df, superseded=batch_df)
    current_versions = store.versions.current()
    assert (
        len(current_versions) <= 3
        and current_versions[0] == 1
        and store.read().claims.count() == 3004
    )
    codes_df = store.read().codes["diagnosis"].select("claim_id", "diagnosis_code")
    assert sorted(codes_df.collect()) == [
        ("C0", "0"),
        ("C1", "3"),
        ("C2", "2"),
        ("C3", "4"),
    ]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_CURRENT_VERSIONS", 4)
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    expected = {}
    assert content(keyed_table) == []
    for step, keys in enumerate(["abc", "b", "bd", "", "a", "de"]):
        updates = dict.fromkeys(keys, step)
        keyed_table.upsert(pairs(spark, **updates))
        expected.update(updates)
        assert content(keyed_table) == sorted(expected.items())
        assert len(keyed_table.versions.current()) <= 4


def test_insert_missing_skips_existing_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key").replace(
        pairs(spark, a=1)
    )
    keyed_table.insert_missing(pairs(spark, a=2, b=2))
    assert content(keyed_table) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key").replace(
        pairs(spark, a=1)
    )
    with pytest.raises(Exception, match="lost"):
        keyed_table.replace(with_failing_column(pairs(spark, a=2), "value"))
    assert content(keyed_table) == [("a", 1)]
    keyed_table.upsert(pairs(spark, b=3))
    assert content(keyed_table) == [("a", 1), ("b", 3)]


def test_read_snapshot_is_isolated_from_later_write(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key").replace(
        pairs(spark, a=1)
    )
    snapshot_df = keyed_table.read()
    keyed_table.replace(pairs(spark, b=2))
    assert (collect_column(snapshot_df, "key"), content(keyed_table)) == (
        ["a"],
        [("b", 2)],
    )


def test_claims_and_codes_are_written_atomically(spark, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    claims_df = table(
        spark, [claim(diagnosis_codes=["A", None, "C"], procedure_codes=["X"])]
    )
    with pytest.raises(Exception, match="lost"):
        store.add(with_failing_column(claims_df, "procedure_codes"))
    assert store.read().claims.isEmpty() and store.read().codes["diagnosis"].isEmpty()

    store.add(claims_df)
    diagnoses_df = (
        store.read().codes["diagnosis"].select("code_sequence", "diagnosis_code")
    )
    assert collect_column(store.read().claims, "claim_id") == ["C1"]
    assert sorted(diagnoses_df.collect()) == [(0, "A"), (2, "C")]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = scratch.materialize(spark.range(10)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
