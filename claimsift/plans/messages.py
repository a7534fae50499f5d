"""Parse and validate raw claim messages into claim rows and error rows.

Every step is a narrow transformation that runs in the JVM and supports both batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    format_string,
    greatest,
    is_valid_utf8,
    isnull,
    json_object_keys,
    least,
    lit,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from claimsift import schemas
from claimsift.functions.clock import parse_iso_timestamp
from claimsift.functions.json_values import JsonValue
from claimsift.functions.risk import FRAUD_THRESHOLD, rule_score
from claimsift.functions.text import (
    MISSING_PLACEHOLDER,
    NULL_PLACEHOLDER,
    format_double,
    decode_valid_utf8,
)
from claimsift.operators.documents import DOCUMENT_COL, is_json_value, with_json_object
from claimsift.operators.filters import with_pushdown_barrier
from claimsift.plans.claims import with_parsed_dates
from claimsift.schemas import CODE_ARRAY_COLUMNS, LABEL

# Keys required in every message. Missing keys are reported in this order.
REQUIRED_KEYS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "claim_amount",
    "service_date",
    "submission_date",
    "claim_status",
)

# Valid ranges (inclusive) for amounts in dollars and ages in years.
AMOUNT_RANGE = (0, 1_000_000)
AGE_RANGE = (0, 150)

UNKNOWN_CLAIM_ID = "UNKNOWN"
VALID = "valid"

_ID_KEYS = ("claim_id", "patient_id", "provider_id")
_OPTIONAL_INTEGERS = ("patient_age", LABEL)
# Fields whose JSON type matters. All others are parsed as strings, which is much cheaper.
_TYPED_KEYS = ("claim_amount", *_OPTIONAL_INTEGERS, *CODE_ARRAY_COLUMNS)
_CLAIM_SCHEMA = schemas.columns(
    **{
        key: schemas.VARIANT if key in _TYPED_KEYS else schemas.TEXT
        for key in schemas.INCOMING_CLAIMS.names
    }
)
_PARSE_ERRORS = {
    "bad_encoding": "The message is not valid UTF-8",
    "bad_json": "The message is not exactly one JSON value",
    "not_object": "The message is not a JSON object",
}


def payload_text() -> Column:
    """Cast the binary message payload to a string."""
    return col("payload").cast("string")


def parse_messages(
    messages: DataFrame, schema: StructType = _CLAIM_SCHEMA
) -> DataFrame:
    """Parse each payload with ``schema`` and add ``parse_status``.

    The status is one of ok, bad_encoding, bad_json or not_object.
    """
    status = (
        when(col(DOCUMENT_COL).isNotNull(), "ok")
        .when(~is_valid_utf8(payload_text()), "bad_encoding")
        .when(
            ~payload_text().rlike(r"\A\s*\{") & is_json_value(payload_text()),
            "not_object",
        )
        .otherwise("bad_json")
    )
    parsed = with_json_object(messages, try_validate_utf8(payload_text()), schema)
    return parsed.withColumn("parse_status", status)


def is_parsed() -> Column:
    """Return whether the payload was parsed as a single JSON object."""
    return col("parse_status") == "ok"


def unparseable_text() -> Column:
    """Return the decodable text of an unparseable payload, or null if parsing succeeded."""
    return when(~is_parsed(), decode_valid_utf8(col("payload")))


def sent_value(key: str) -> JsonValue:
    """Return the raw JSON value of a numeric or code array field in a parsed message."""
    return JsonValue(col(f"{DOCUMENT_COL}.{key}"))


def parse_claims(messages: DataFrame) -> DataFrame:
    """Parse messages and add the incoming claim columns, with null for unparseable values."""
    claim_cols = {
        field.name: (
            sent_value(field.name).read_as(field.dataType)
            if field.name in _TYPED_KEYS
            else col(f"{DOCUMENT_COL}.{field.name}")
        )
        for field in schemas.INCOMING_CLAIMS
    }
    claim_cols["ingest_ts"] = parse_iso_timestamp(claim_cols["ingest_ts"])
    return parse_messages(messages).withColumns(claim_cols)


def validate_messages(messages: DataFrame, *, curating: bool = False) -> DataFrame:
    """Parse claims and add a ``verdict`` column holding ``VALID`` or the first failed check.

    Ingestion treats a null as a present value, so it accepts a null id and rejects a null age or
    label as unparseable. With ``curating``, nulls count as missing: a null id is rejected, and a
    null age or label is treated as absent. Only rejected messages retain their raw payload.
    """
    amount, age, label = map(sent_value, ("claim_amount", *_OPTIONAL_INTEGERS))
    status = col("verdict")
    diagnostic_cols = {
        "sent_as_text": amount.is_a("string") | age.is_a("string"),
        "payload": when(~is_valid(), col("payload")),
        "bad_value": when(status == "amount_unreadable", amount.text())
        .when(status.isin("age_unreadable", "age_out_of_range"), age.text())
        .when(status == "label_unreadable", label.text()),
    }
    validated = (
        parse_claims(messages)
        .withColumn("absent_keys", _absent_keys())
        .withColumn("verdict", _validation_status(curating))
        .withColumns(diagnostic_cols)
    )
    return with_pushdown_barrier(validated.drop(DOCUMENT_COL), "verdict")


def _absent_keys() -> Column:
    """Return the claim keys absent from the payload, excluding the optional integers.

    Null and absent strings both parse as null, so payload keys are inspected if any field is null.
    """
    keys = [key for key in _CLAIM_SCHEMA.names if key not in _OPTIONAL_INTEGERS]
    has_nulls = greatest(*map(isnull, keys))
    absent = array_except(lit(keys), json_object_keys(payload_text()))
    return when(is_parsed() & has_nulls, absent).otherwise(array())


def _is_absent(key: str) -> Column:
    return array_contains("absent_keys", key)


def missing_keys() -> Column:
    """Return the ``REQUIRED_KEYS`` missing from a validated message."""
    return array_intersect(lit(list(REQUIRED_KEYS)), "absent_keys")


def _validation_status(curating: bool) -> Column:
    def is_unparseable(key: str) -> Column:
        is_present = ~sent_value(key).is_absent()
        if curating:
            is_present &= ~sent_value(key).is_a("null")
        return isnull(key) & is_present

    age_overflows = isnull("patient_age") & sent_value("patient_age").is_integer()
    status = (
        when(~is_parsed(), "malformed")
        .when(array_size(missing_keys()) > 0, "missing_fields")
        .when(isnull("claim_amount"), "amount_unreadable")
        .when(~col("claim_amount").between(*AMOUNT_RANGE), "amount_out_of_range")
        .when(
            ~col("patient_age").between(*AGE_RANGE) | age_overflows, "age_out_of_range"
        )
        .when(is_unparseable("patient_age"), "age_unreadable")
        .when(is_unparseable(LABEL), "label_unreadable")
    )
    if curating:
        status = status.when(greatest(*map(isnull, _ID_KEYS)), "null_id")
    return status.otherwise(VALID)


def is_valid() -> Column:
    """Return whether a message passed validation."""
    return col("verdict") == VALID


def with_ingested_columns(validated: DataFrame) -> DataFrame:
    """Derive the claim columns stored by ingestion. They are only meaningful for valid messages.

    Missing values get defaults: 'None' for null strings, and '', 0 or an empty array for absent
    keys. A claim is ``scored`` only if both dates parse and neither amount nor age was sent as a
    string; otherwise its score is 0.
    """
    defaults = {
        **{name: lit(0) for name in _OPTIONAL_INTEGERS},
        **{name: when(_is_absent(name), array()) for name in CODE_ARRAY_COLUMNS},
        **{
            field.name: when(_is_absent(field.name), MISSING_PLACEHOLDER).otherwise(
                NULL_PLACEHOLDER
            )
            for field in schemas.CLAIMS
            if field.dataType == schemas.TEXT
        },
    }
    is_scored = col("days_to_submission").isNotNull() & ~col("sent_as_text")
    claims = _enrich_claims(
        validated, when(is_scored, _label_or_rule_score()).otherwise(0.0)
    )
    filled_cols = {name: coalesce(name, default) for name, default in defaults.items()}
    return claims.withColumns({"scored": is_scored, **filled_cols})


def to_ingested_claims(validated: DataFrame) -> DataFrame:
    """Convert valid messages to ingested claim rows, keeping ``message_id``."""
    claims = with_ingested_columns(validated.filter(is_valid()))
    return claims.select("message_id", "scored", *schemas.CLAIMS.names)


def to_curated_claims(validated: DataFrame) -> DataFrame:
    """Convert all valid messages to scored claims without placeholders, keeping ``message_id``."""
    claims = _enrich_claims(validated.filter(is_valid()), _label_or_rule_score())
    code_arrays = {name: coalesce(name, array()) for name in CODE_ARRAY_COLUMNS}
    return claims.withColumns(code_arrays).select("message_id", *schemas.CLAIMS.names)


def _label_or_rule_score() -> Column:
    return when(isnull(LABEL), rule_score()).otherwise(
        least(LABEL, lit(1)).cast("double")
    )


def _enrich_claims(validated: DataFrame, score: Column) -> DataFrame:
    return (
        with_parsed_dates(validated)
        .withColumns(
            {"processing_timestamp": col("publish_time"), "fraud_risk_score": score}
        )
        .withColumn(
            "high_risk_flag", FRAUD_THRESHOLD.passed_by(col("fraud_risk_score"))
        )
    )


def to_error_rows(validated: DataFrame) -> DataFrame:
    """Convert rejected messages, both malformed and invalid, to error table rows."""
    return validated.filter(~is_valid()).select(
        reported_claim_id().alias("claim_id"),
        _error_text().alias("error"),
        col("publish_time").alias("error_timestamp"),
        when(col("verdict") == "missing_fields", payload_text()).alias("raw_claim"),
        unparseable_text().alias("raw_message"),
    )


def reported_claim_id() -> Column:
    """Return a validated message's claim id, or ``UNKNOWN_CLAIM_ID`` if the key is absent."""
    return when(_is_absent("claim_id"), UNKNOWN_CLAIM_ID).otherwise(col("claim_id"))


def _error_text() -> Column:
    def format_field_error(key: str) -> Column:
        return format_string(f"Unreadable {key}: %s", "bad_value")

    parse_errors = (
        when(col("parse_status") == status, text)
        for status, text in _PARSE_ERRORS.items()
    )
    missing = array_join(missing_keys(), "', '")
    amount = format_double(col("claim_amount"))
    age = coalesce(col("patient_age").cast("string"), trim("bad_value"))
    error_messages = {
        "malformed": coalesce(*parse_errors),
        "missing_fields": format_string("Missing required fields: ['%s']", missing),
        "amount_unreadable": format_field_error("claim_amount"),
        "amount_out_of_range": format_string("Invalid claim_amount: %s", amount),
        "age_unreadable": format_field_error("patient_age"),
        "age_out_of_range": format_string("Invalid patient_age: %s", age),
        "label_unreadable": format_field_error(LABEL),
        "null_id": lit(f"None of {', '.join(_ID_KEYS)} may be null"),
    }
    return coalesce(
        *(
            when(col("verdict") == status, text)
            for status, text in error_messages.items()
        )
    )
