"""Reports on each ingestion stage, and field profiling of raw messages.

Redeliveries of a message are identical and produce identical results. Deduplication runs after
projection to avoid shuffling the payloads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    inline,
    json_object_keys,
    map_entries,
    sort_array,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from claimsift import schemas
from claimsift.functions.aggregates import alias_columns
from claimsift.functions.json_values import JSON_TYPES, JsonValue
from claimsift.plans.messages import (
    validate_messages,
    to_ingested_claims,
    is_parsed,
    missing_keys,
    parse_messages,
    payload_text,
    reported_claim_id,
    unparseable_text,
)
from claimsift.sources.scratch import materialize

_EMPTY_SCHEMA = schemas.columns()


def build_parse_report(messages: DataFrame) -> DataFrame:
    """Report each message's parse status with its keys, or its raw text if parsing failed."""
    keys = sort_array(array_distinct(json_object_keys(payload_text())))
    report = parse_messages(messages, _EMPTY_SCHEMA).select(
        "message_id",
        "parse_status",
        when(is_parsed(), keys).alias("field_names"),
        unparseable_text().alias("raw_message"),
    )
    return report.distinct()


def build_validation_report(messages: DataFrame) -> DataFrame:
    """Report each message's claim id, validation status and missing required keys."""
    report = validate_messages(messages).select(
        "message_id",
        reported_claim_id().alias("claim_id"),
        "verdict",
        when(col("verdict") == "missing_fields", missing_keys()).alias(
            "missing_fields"
        ),
    )
    return report.distinct()


def build_enrichment_report(messages: DataFrame) -> DataFrame:
    """Report the submission delay, risk score and flag added to each valid message."""
    report = to_ingested_claims(validate_messages(messages)).select(
        "message_id",
        "days_to_submission",
        "scored",
        "fraud_risk_score",
        "high_risk_flag",
    )
    return report.distinct()


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count, per top-level key, the parseable messages that omit it or use each JSON type.

    Most messages share the same keys and types, so they are pre-aggregated by that shape before
    being exploded into fields.
    """
    fields = try_variant_get(try_parse_json(payload_text()), "$", "map<string,variant>")
    shape = map_entries(
        transform_values(fields, lambda _, value: JsonValue(value).type_code())
    )
    parsed = parse_messages(messages, _EMPTY_SCHEMA).filter(is_parsed())
    shape_counts = materialize(
        parsed.select("message_id", shape.alias("shape"))
        .distinct()
        .groupBy("shape")
        .count()
    )
    type_counts = {
        f"{name}_count": F.sum(
            when(col("value").isin(codes), col("count")).otherwise(0)
        )
        for name, codes in JSON_TYPES.items()
    }
    absent_count = shape_counts.select(F.sum("count")).scalar() - col("present")
    return (
        shape_counts.select("count", inline("shape"))
        .groupBy(col("key").alias("field_name"))
        .agg(F.sum("count").alias("present"), *alias_columns(type_counts))
        .select("field_name", absent_count.alias("absent_count"), *type_counts)
    )
