"""Track the source files ingested into a table to prevent duplicate loads."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from claimsift import schemas
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.tables import create_dataframe

_LEDGER_SCHEMA = schemas.columns(
    file_id=schemas.TEXT, load_id=schemas.TEXT, finished=schemas.BOOLEAN
)

# A file is treated as new if its size or modification time changes.
_FILE_ID_EXPR = """md5(concat_ws(' ',
    _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time)))"""


class FileLedger:
    """Assigns each source file to a single load before that load is written."""

    def __init__(self, spark: SparkSession, table_path: str, namespace: str) -> None:
        self._spark, self._purpose = spark, namespace
        self._files = KeyedTable(
            spark, f"{table_path}/_sources/{namespace}", _LEDGER_SCHEMA, "file_id"
        )

    def due_loads(self, source_df: DataFrame) -> Iterator[tuple[DataFrame, str]]:
        """Yield ``(df, load_id)`` for each pending load of the file-based ``source_df``.

        A load is marked finished when the caller advances the iterator. Failed loads are retried
        first, with the same ID and whichever of their files still exist. Unassigned files follow
        as a new load. Rows from other files are not read.
        """
        if not source_df.inputFiles():
            return
        ledger_df = self._files.read()
        source_files = source_df.select(expr(_FILE_ID_EXPR).alias("file_id")).distinct()
        # Spark has already listed these files on the driver, so their IDs fit in driver memory.
        pending_ids = source_files.join(
            ledger_df.filter("finished"), "file_id", "left_anti"
        )
        pending_ids = {row.file_id for row in pending_ids.collect()}
        unfinished_loads = (
            ledger_df.filter("NOT finished")
            .groupBy("load_id")
            .agg(collect_set("file_id"))
        )

        for load_id, file_ids in unfinished_loads.collect():
            if retry_ids := pending_ids.intersection(file_ids):
                yield _filter_by_file_ids(source_df, retry_ids), load_id
                unassigned_entries = [
                    {"file_id": file_id} for file_id in set(file_ids) - retry_ids
                ]
                self._record(
                    _build_entries(retry_ids, load_id, finished=True)
                    + unassigned_entries
                )
                pending_ids -= retry_ids
        if pending_ids:
            load_id = f"{self._purpose}-{uuid4().hex}"
            self._record(_build_entries(pending_ids, load_id, finished=False))
            yield _filter_by_file_ids(source_df, pending_ids), load_id
            self._record(_build_entries(pending_ids, load_id, finished=True))

    def _record(self, entries: list[dict]) -> None:
        self._files.upsert(
            create_dataframe(self._spark, entries, _LEDGER_SCHEMA).coalesce(1)
        )


def _build_entries(file_ids: set[str], load_id: str, *, finished: bool) -> list[dict]:
    return [
        {"file_id": file_id, "load_id": load_id, "finished": finished}
        for file_id in file_ids
    ]


def _filter_by_file_ids(source_df: DataFrame, file_ids: set[str]) -> DataFrame:
    return source_df.filter(f"{_FILE_ID_EXPR} IN ({', '.join(map(repr, file_ids))})")
