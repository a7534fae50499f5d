"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
    "es": "de la que el en y los se las del un por".split(),
}
_SYLLABLES = "ka lo mi ren tus va pe dor shi nu bel gra".split()


def make_dataframe(spark, schema: str, rows) -> DataFrame:
    """Create a multi-partition DataFrame from tuples, padding short tuples with nulls."""
    struct = StructType.fromDDL(schema)
    return table(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    ).repartition(3)


def documents(spark, rows) -> DataFrame:
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = (
        "row",
        "key",
        "text_key",
        "words",
        "count",
        "size",
        "odd.name",
        *extra_names,
    )
    return df.select("*", *(lit(f"my {name}").alias(name) for name in names))


def prose(seed, num_words: int, lang: str = "en") -> str:
    """Generate text with the language's stop words at roughly their natural frequencies."""
    rng = random.Random(f"{seed}/{lang}")
    stop_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(stop_words) + 1)]

    def sample_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(stop_words, weights)[0]
        return "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice([""] * 8 + [",", "."])

    return " ".join(sample_word() for _ in range(num_words))


def run_sql(query: str, data_dir: str, table_name: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003here \x1c\x85 ÀÉ İ 😀 日本語 \x00",
    "a b\n\na b\n a b\na b\r\n \n \n#*$%&|<>",
    "again " * 300,
    "tick tock " * 150,
    "x" * 50_000,
]
