"""Transformations of typed incoming claims for bulk loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json, zeroifnull

from claimsift import schemas
from claimsift.functions.clock import days_between, parse_iso_date
from claimsift.functions.risk import FRAUD_THRESHOLD, evaluate_risk_rules, rule_score
from claimsift.schemas import LABEL

# Serialize null fields, since ingestion distinguishes a null value from a missing key.
_MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def with_parsed_dates(incoming: DataFrame) -> DataFrame:
    """Parse both date columns (null if invalid) and add the signed ``days_to_submission``."""
    dates = {
        name: parse_iso_date(col(name)) for name in ("service_date", "submission_date")
    }
    delay = days_between(col("service_date"), col("submission_date"))
    return incoming.withColumns(dates).withColumn("days_to_submission", delay)


def with_default_score(claims: DataFrame) -> DataFrame:
    """Add the default risk score and flag for claims that bypass ingestion."""
    return claims.withColumns(
        {"fraud_risk_score": lit(0.0), "high_risk_flag": lit(False)}
    )


def warehouse_rows(incoming: DataFrame) -> DataFrame:
    """Convert incoming claims to warehouse rows for a bulk load.

    Rows get the default score, an absolute submission delay and ``ingest_ts`` as processing time.
    """
    conversions = {
        "processing_timestamp": col("ingest_ts"),
        "days_to_submission": F.abs("days_to_submission"),
        "diagnosis_codes": coalesce("diagnosis_codes", array()),
        "procedure_codes": coalesce("procedure_codes", array()),
        "notes": coalesce("notes", lit("")),
        LABEL: zeroifnull(LABEL),
    }
    return (
        with_default_score(with_parsed_dates(incoming))
        .withColumns(conversions)
        .select(*schemas.CLAIMS.names)
    )


def compute_rule_scores(incoming: DataFrame) -> DataFrame:
    """Return each claim's risk rule results, rule-based score and high-risk flag."""
    return with_parsed_dates(incoming).select(
        "claim_id",
        "days_to_submission",
        *(triggered.alias(rule) for rule, triggered in evaluate_risk_rules().items()),
        rule_score().alias("rule_score"),
        FRAUD_THRESHOLD.passed_by(rule_score()).alias("high_risk_flag"),
    )


def serialize_claims(incoming: DataFrame) -> DataFrame:
    """Serialize each claim to a single-line JSON ``message`` in the ingestion format."""
    claim = struct(*schemas.INCOMING_CLAIMS.names)
    return incoming.select(to_json(claim, _MESSAGE_JSON_OPTIONS).alias("message"))
