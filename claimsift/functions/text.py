"""String helpers for decoding bytes and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, encode, regexp_replace, when

# Placeholders the streaming ingest writes to string columns for null values and missing keys.
NULL_PLACEHOLDER = "None"
MISSING_PLACEHOLDER = ""

# Matches well-formed UTF-8 sequences of two to four bytes (RFC 3629), one character per byte.
_UTF8_MULTIBYTE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def is_placeholder(text: Column) -> Column:
    """Return whether a string is the placeholder for a null or missing value."""
    return text.isin(NULL_PLACEHOLDER, MISSING_PLACEHOLDER)


def decode_valid_utf8(data: Column) -> Column:
    """Decode a binary column as UTF-8, dropping invalid bytes.

    Invalid bytes are dropped before decoding, so replacement characters in the input are preserved.
    """
    sanitized = regexp_replace(
        decode(data, "ISO-8859-1"), rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    return encode(sanitized, "ISO-8859-1").cast("string")


def format_double(number: Column) -> Column:
    """Format a double as a plain decimal (25000000.0, not 2.5E7), except for extreme values."""
    default_str = number.cast("string")
    padded = default_str.try_cast("decimal(38,20)").cast("string")
    trimmed = regexp_replace(padded, r"(\.\d+?)0*\z", "$1")
    return when(F.abs(number).between(1e-4, 1e16), trimmed).otherwise(default_str)
