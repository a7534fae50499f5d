"""JSON value accessors that distinguish missing keys, nulls and type mismatches."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, substring, try_variant_get, when
from pyspark.sql.types import DataType

from claimsift import schemas

# Maps each JSON type to the four-letter prefixes of the VARIANT types it parses to.
JSON_TYPES = {
    "null": ["VOID"],
    "string": ["STRI"],
    "number": ["BIGI", "DECI", "DOUB"],
    "boolean": ["BOOL"],
    "array": ["ARRA"],
    "object": ["OBJE"],
}

_PLAIN_DECIMAL = r"\A *[+-]?(\d+(\.\d*)?|\.\d+) *\z"
_PLAIN_INTEGER = r"\A *[+-]?\d+ *\z"


class JsonValue:
    """A JSON field stored as a VARIANT. Accessors return null if the conversion fails."""

    def __init__(self, value: Column) -> None:
        self._value = value

    def _as(self, data_type: DataType) -> Column:
        return try_variant_get(self._value, "$", data_type.simpleString())

    def is_absent(self) -> Column:
        """Return whether the key is missing. An explicit JSON null counts as present."""
        return self._value.isNull()

    def type_code(self) -> Column:
        """Return the value's VARIANT type prefix, as listed in ``JSON_TYPES``."""
        return substring(schema_of_variant(self._value), 1, 4)

    def is_a(self, json_type: str) -> Column:
        """Return whether the key is present and has the given type from ``JSON_TYPES``."""
        return ~self.is_absent() & self.type_code().isin(JSON_TYPES[json_type])

    def is_integer(self) -> Column:
        """Return whether the value is any JSON number or an integer string, of any magnitude."""
        return self.is_a("number") | self.text().rlike(_PLAIN_INTEGER)

    def text(self) -> Column:
        """Return strings unchanged and other values serialized as JSON."""
        return self._as(schemas.TEXT)

    def read_as(
        self, data_type: DataType, if_absent: str | int | None = None
    ) -> Column:
        """Cast the value to ``data_type``, defaulting to ``if_absent`` if the key is missing.

        Numbers may also be plain decimal strings. Integers may be numbers (truncated toward
        zero) or strings with no fractional part, and must fit in 64 bits.
        """
        value = self._as(data_type)
        if data_type == schemas.NUMBER:
            value = when(self.is_a("number") | self.text().rlike(_PLAIN_DECIMAL), value)
        elif data_type == schemas.INTEGER:
            value = when(self.is_integer(), value)
        return (
            value
            if if_absent is None
            else when(self.is_absent(), if_absent).otherwise(value)
        )
