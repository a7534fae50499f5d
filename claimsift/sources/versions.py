"""Atomic, versioned writes to plain Parquet directories."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimsift import schemas
from claimsift.session import run_concurrently
from claimsift.sources.files import Location
from claimsift.sources.tables import empty_dataframe

VERSION = "version"

# Frequently written tables are compacted once they reach this many active versions.
MAX_CURRENT_VERSIONS = 16

_STARTED, _FINISHED = "started", "finished"
_VERSIONS_PER_MARKER_FOLDER = 1000


class VersionedFolder:
    """A group of tables committed atomically, laid out as ``<table>/version=<n>/``.

    Each write goes to new version directories and then creates a single commit marker listing the
    versions in the new snapshot. A failed run therefore has no visible effect, and nothing is ever
    overwritten or deleted. Markers and versions are never discovered by directory listing, so write
    cost does not grow with the history. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)
        self._last_seen = 0

    def _marker(self, version: int, state: str) -> Location:
        return (
            self._root
            / f"_versions/{version // _VERSIONS_PER_MARKER_FOLDER}/{version}.{state}"
        )

    def _last_started(self) -> int:
        """Find the last started version by exponential search; version numbers are contiguous."""
        last, step = self._last_seen, 1
        while step:
            if self._marker(last + step, _STARTED).exists():
                last, step = last + step, 2 * step
            else:
                step //= 2
        self._last_seen = last
        return last

    def is_finished(self, version: int) -> bool:
        """Return whether the version was committed."""
        return self._marker(version, _FINISHED).exists()

    def history(self) -> Iterator[int]:
        """Iterate over all committed versions, including superseded ones, newest first."""
        return filter(self.is_finished, range(self._last_started(), 0, -1))

    def current(self) -> list[int]:
        """Return the versions in the current snapshot, oldest first."""
        latest = next(self.history(), None)
        return json.loads(self._marker(latest, _FINISHED).read_text()) if latest else []

    def due_for_merging(self, table: str) -> list[int]:
        """Return the newest active versions to compact, or an empty list if below the limit.

        A version is included once the later ones combined are at least as large, measured on
        ``table``; if none qualifies, the last two are used. This limits write amplification: small
        writes never trigger a rewrite of a large base, and each row is rewritten only a few times.
        """
        current = self.current()
        if len(current) < MAX_CURRENT_VERSIONS:
            return []
        sizes = [
            (self._root / f"{table}/{VERSION}={version}").size() for version in current
        ]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return current[next(start_indices, -2) :]

    def folder(self, table: str, version: int) -> str:
        """Return the directory path for one version of a table."""
        return f"{self.path}/{table}/{VERSION}={version}"

    @contextmanager
    def new_version(self, in_place_of: Collection[int] = ()) -> Iterator[int]:
        """Reserve a version number and commit it if the block exits without an error."""
        retained = [version for version in self.current() if version not in in_place_of]
        version = self._last_seen + 1
        self._marker(version, _STARTED).create_empty()
        yield version
        self._marker(version, _FINISHED).create_with(json.dumps([*retained, version]))

    def add(
        self, tables: Mapping[str, DataFrameWriter], in_place_of: Collection[int] = ()
    ) -> int:
        """Commit the tables as a new version, superseding any versions in ``in_place_of``."""
        with self.new_version(in_place_of) as version:
            writes = [
                partial(writer.parquet, self.folder(table, version))
                for table, writer in tables.items()
            ]
            run_concurrently(self.spark, writes)
        return version

    def replace(self, tables: Mapping[str, DataFrameWriter]) -> int:
        """Commit the tables as a new version that replaces the entire snapshot."""
        return self.add(tables, in_place_of=self.current())

    def read(
        self, table: str, schema: StructType, versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given versions of a table (default: active ones), with a ``VERSION`` column."""
        read_schema = schemas.extend_schema(schema, **{VERSION: schemas.INTEGER})
        root = self._root / table
        paths = [
            self.folder(table, version)
            for version in (self.current() if versions is None else versions)
            if (root / f"{VERSION}={version}").exists()
        ]
        if not paths:
            return empty_dataframe(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", str(root))
            .parquet(*paths)
        )
