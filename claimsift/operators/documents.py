"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is
wrapped in an array and followed by a random sentinel that senders cannot guess. The sentinel is
parsed as the second element only if the text contains exactly one JSON value.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from claimsift import schemas
from claimsift.operators.filters import with_pushdown_barrier

DOCUMENT_COL = "document"

_SENTINEL_KEY = f"seal_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}


def with_json_object(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` into ``DOCUMENT_COL``, which is null unless it is exactly one JSON object.

    Fields in ``schema`` are declared as string or VARIANT, both of which accept any JSON type. For
    duplicate keys, the last value is used. Inside a VARIANT, Spark supports this only through a
    session setting, which ``build_session`` and the raw JSON readers enable.
    """
    element_schema = schemas.extend_schema(schema, **{_SENTINEL_KEY: schemas.BOOLEAN})
    envelope_schema = schemas.columns(
        **{_SENTINEL_KEY: ArrayType(element_schema)}, broken=schemas.TEXT
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )

    elements = col("_envelope")[_SENTINEL_KEY]
    is_valid = isnull("_envelope.broken") & get(elements, 1)[_SENTINEL_KEY]
    parsed_df = df.withColumn(
        "_envelope", from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    unwrapped_df = with_pushdown_barrier(parsed_df, "_envelope").withColumn(
        DOCUMENT_COL, when(is_valid, elements[0])
    )
    return unwrapped_df.drop("_envelope")


def is_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any type."""
    parsed_array = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_KEY}"]')))
    return try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(_SENTINEL_KEY)
