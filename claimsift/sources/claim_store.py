"""The operational store: a claims table and two code tables that are committed together."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, posexplode

from claimsift import schemas
from claimsift.sources.tables import conform_to_schema, pad_to_schema
from claimsift.sources.versions import VERSION, VersionedFolder

# Streamed claims record their source stream and message IDs.
_CLAIMS = schemas.extend_schema(
    schemas.STORE_CLAIMS, stream_id=schemas.TEXT, message_id=schemas.INTEGER
)
# Tombstones: each one invalidates a claim's rows in all earlier versions.
_SUPERSEDED = schemas.columns(claim_id=schemas.TEXT)

# IDs are random, so point lookups need Bloom filters to skip row groups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#claim_id": "true",
    "parquet.bloom.filter.enabled#patient_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class StoreTables:
    """A snapshot of the claims table and the code tables, keyed by code kind."""

    claims: DataFrame
    codes: Mapping[str, DataFrame]

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "StoreTables":
        """Apply ``transform`` to all three tables."""
        codes = {kind: transform(df) for kind, df in self.codes.items()}
        return StoreTables(transform(self.claims), codes)


class ClaimStore:
    """A versioned claim store with incremental writes and compaction of small versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = VersionedFolder(spark, path)

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        return max(self.versions.current(), default=0)

    def read(self, after_version: int = 0) -> StoreTables:
        """Read a snapshot of the three tables, or only the rows written after ``after_version``.

        Each row includes the version that wrote it. Later writes don't affect the DataFrames.
        """
        return self._read([v for v in self.versions.current() if v > after_version])

    def _read(self, versions: Sequence[int]) -> StoreTables:
        tombstones = self.versions.read("superseded", _SUPERSEDED, versions).toDF(
            "gone_id", "gone_in"
        )
        is_superseded = (col("claim_id") == col("gone_id")) & (
            col(VERSION) < col("gone_in")
        )
        codes = {
            kind: self.versions.read(f"{kind}_codes", schema, versions)
            for kind, schema in schemas.STORE_CODES.items()
        }
        tables = StoreTables(self.versions.read("claims", _CLAIMS, versions), codes)
        return tables.each(lambda df: df.join(tombstones, is_superseded, "left_anti"))

    def replace(self, tables: StoreTables) -> "ClaimStore":
        """Overwrite the store with ``tables``."""
        self.versions.replace(_build_writers(tables))
        return self

    def add(self, claims: DataFrame, superseded: DataFrame | None = None) -> None:
        """Append claims, exploding their code arrays into the code tables.

        ``superseded`` holds the ``claim_id`` of each stored claim to delete along with its codes.
        """
        if versions_to_compact := self.versions.due_for_merging("claims"):
            self._merge(versions_to_compact)
        codes = {
            kind: explode_codes(claims, [kind])
            .dropna()
            .withColumnRenamed("code", f"{kind}_code")
            for kind in schemas.CODE_KINDS
        }
        self.versions.add(_build_writers(StoreTables(claims, codes), superseded))

    def compact(self) -> None:
        """Compact all versions into one."""
        self._merge(self.versions.current())

    def _merge(self, latest_versions: Sequence[int]) -> None:
        tables = self._read(latest_versions).each(lambda df: df.hint("rebalance"))
        is_partial = latest_versions != self.versions.current()
        superseded = (
            self.versions.read("superseded", _SUPERSEDED, latest_versions)
            if is_partial
            else None
        )
        self.versions.add(
            _build_writers(tables, superseded), in_place_of=latest_versions
        )


def _build_writers(
    tables: StoreTables, superseded: DataFrame | None = None
) -> dict[str, DataFrameWriter]:
    writers = {
        "claims": pad_to_schema(tables.claims, _CLAIMS).write.options(
            **_BLOOM_FILTER_OPTIONS
        )
    }
    for kind, df in tables.codes.items():
        writers[f"{kind}_codes"] = conform_to_schema(
            df, schemas.STORE_CODES[kind]
        ).write
    if superseded is not None:
        writers["superseded"] = conform_to_schema(superseded, _SUPERSEDED).write
    return writers


def explode_codes(
    claims: DataFrame, kinds: Sequence[str] = schemas.CODE_KINDS
) -> DataFrame:
    """Explode code arrays into rows with a zero-based sequence, skipping claims with a null ID."""
    codes_by_kind = create_map(
        *(arg for kind in kinds for arg in (lit(kind), f"{kind}_codes"))
    )
    return (
        claims.filter(col("claim_id").isNotNull())
        .select("claim_id", explode(codes_by_kind).alias("code_kind", "codes"))
        .select(
            "claim_id", "code_kind", posexplode("codes").alias("code_sequence", "code")
        )
        .withColumn("code_sequence", col("code_sequence").cast("bigint"))
    )
