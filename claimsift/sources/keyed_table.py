"""Primary-key tables that support upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from claimsift.operators.joins import anti_join_large_table
from claimsift.operators.ranking import first_per_group
from claimsift.sources.tables import conform_to_schema
from claimsift.sources.versions import VERSION, VersionedFolder

_ROWS_TABLE = "rows"


class KeyedTable:
    """A merge-on-read table: upserts write deltas, and reads apply them to the base snapshot.

    Deltas are compacted together as they accumulate, and into the base once they approach its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self.schema = schema
        self.key = key
        self.versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Later writes don't affect the DataFrame."""
        return self._overlaid(self.versions.current())

    def _overlaid(self, versions: Sequence[int]) -> DataFrame:
        df = self.versions.read(_ROWS_TABLE, self.schema, versions[:1])
        if len(versions) > 1:
            delta_df = self.versions.read(_ROWS_TABLE, self.schema, versions[1:])
            unchanged_df = df.join(delta_df, self.key, "left_anti")
            if len(versions) > 2:
                delta_df = first_per_group(delta_df, [self.key], [desc(VERSION)])
            df = unchanged_df.unionByName(delta_df)
        return df.select(*self.schema.names)

    def keys(self) -> DataFrame:
        """Return existing keys, possibly with duplicates. Unlike ``read``, this needs no join."""
        return self.versions.read(_ROWS_TABLE, self.schema).select(self.key)

    def replace(self, df: DataFrame) -> "KeyedTable":
        """Overwrite the table with ``df``, which must have unique keys."""
        self.versions.replace({_ROWS_TABLE: conform_to_schema(df, self.schema).write})
        return self

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, which must have unique keys."""
        if versions_to_compact := self.versions.due_for_merging(_ROWS_TABLE):
            self.versions.add(
                {
                    _ROWS_TABLE: self._overlaid(versions_to_compact)
                    .hint("rebalance")
                    .write
                },
                versions_to_compact,
            )
        self.versions.add({_ROWS_TABLE: conform_to_schema(df, self.schema).write})

    def insert_missing(
        self, df: DataFrame, pruning_filter: Column | None = None
    ) -> None:
        """Insert the rows whose key is not in the table yet. ``df`` must have unique keys.

        ``pruning_filter`` must hold for every existing row whose key appears in ``df``. It lets
        the lookup skip files with no matching rows.
        """
        existing_df = self.versions.read(_ROWS_TABLE, self.schema)
        self.upsert(
            anti_join_large_table(
                df,
                (
                    existing_df
                    if pruning_filter is None
                    else existing_df.filter(pruning_filter)
                ),
                self.key,
            )
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        latest = self.versions.current()[-1:]
        return self.versions.read(_ROWS_TABLE, self.schema, latest).drop(VERSION)
