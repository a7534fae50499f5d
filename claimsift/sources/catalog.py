"""Catalog of the insurer's tables, read by name from plain Parquet or versioned storage."""

from pyspark.sql import DataFrame, SparkSession

from claimsift import schemas
from claimsift.session import configure_json_parsing
from claimsift.sources.claim_store import ClaimStore, StoreTables
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.tables import repartition_for_parsing
from claimsift.sources.versions import VERSION, VersionedFolder

# Each table is a file or directory named ``<name>.parquet`` in the data directory.
TABLE_SCHEMAS = {
    "claim_messages": schemas.MESSAGES,
    "incoming_claims": schemas.INCOMING_CLAIMS,
    "warehouse_claims": schemas.CLAIMS,
    "processing_errors": schemas.ERRORS,
    "store_claims": schemas.STORE_CLAIMS,
    "store_diagnosis_codes": schemas.STORE_CODES["diagnosis"],
    "store_procedure_codes": schemas.STORE_CODES["procedure"],
    "providers": schemas.PROVIDERS,
    "patients": schemas.PATIENTS,
    "fraud_alerts": schemas.ALERTS,
    "alert_requests": schemas.ALERT_REQUESTS,
    "score_requests": schemas.SCORE_REQUESTS,
}

# Primary keys of the tables that jobs upsert into.
PRIMARY_KEYS = {
    "providers": "provider_id",
    "patients": "patient_id",
    "fraud_alerts": "alert_id",
}

# Maps warehouse tables to their names inside a curated or deduplicated copy.
_REBUILT_TABLES = {"warehouse_claims": "claims", "processing_errors": "errors"}

_RAW_JSON_TABLES = ("claim_messages", "score_requests")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a catalog table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def keyed_table(spark: SparkSession, path: str, table_name: str) -> KeyedTable:
    """Open a table listed in ``PRIMARY_KEYS`` for updates."""
    return KeyedTable(spark, path, TABLE_SCHEMAS[table_name], PRIMARY_KEYS[table_name])


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a catalog table from ``path``, including its date partition column if it has one."""
    if table_name in _RAW_JSON_TABLES:
        configure_json_parsing(spark)
        return repartition_for_parsing(
            spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path), path
        )
    versions = VersionedFolder(spark, path)
    if not versions.current():
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    if table_name in PRIMARY_KEYS:
        return keyed_table(spark, path, table_name).read()
    if table_name in _REBUILT_TABLES:
        return versions.read(
            _REBUILT_TABLES[table_name], TABLE_SCHEMAS[table_name]
        ).drop(VERSION)
    if table_name == "store_claims":
        return (
            ClaimStore(spark, path)
            .read()
            .claims.select(*TABLE_SCHEMAS[table_name].names)
        )
    raise ValueError(f"{path} holds no {table_name}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalog table from ``data_dir``."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def read_store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    """Read the ``ClaimStore`` at ``store_claims``, falling back to three plain Parquet tables."""
    store = ClaimStore(spark, table_path(data_dir, "store_claims"))
    if store.version():
        return store.read()
    return StoreTables(
        read_table(spark, data_dir, "store_claims"),
        {
            kind: read_table(spark, data_dir, f"store_{kind}_codes")
            for kind in schemas.CODE_KINDS
        },
    )
