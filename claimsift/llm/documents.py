"""Document key and word-splitting helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

# Ids may be null or duplicated, so the join key for a document is its id plus a hash of its text.
DOCUMENT_KEY = ("doc_id", "text_key")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, matching ``bytes.split()``."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def wrap_with_document_key(documents_df: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all input columns in ``row`` to avoid name collisions."""
    return documents_df.select(*key_columns(), struct("*").alias("row"))
