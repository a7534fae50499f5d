"""Batch processing of scoring service requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from claimsift import schemas
from claimsift.functions.aggregates import alias_columns
from claimsift.functions.features import (
    FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    build_flag_features,
)
from claimsift.functions.json_values import JsonValue
from claimsift.model.forest import SCORE_COLUMN, FraudModel
from claimsift.model.scoring import DEFAULT_CLAIM_ID, verdict_columns
from claimsift.operators.documents import DOCUMENT_COL, with_json_object

# Default values for keys missing from a claim.
_CLAIM_DEFAULTS = {"claim_id": DEFAULT_CLAIM_ID, **dict.fromkeys(NUMERIC_FEATURES, 0)}
_TEXT_FIELDS = {column: schemas.TEXT for column, _ in FLAG_FEATURES.values()}
_CLAIM_SCHEMA = schemas.columns(
    **dict.fromkeys(_CLAIM_DEFAULTS, schemas.VARIANT), **_TEXT_FIELDS
)
_BODY_SCHEMA = schemas.extend_schema(_CLAIM_SCHEMA, claims=schemas.VARIANT)

_IDENTITY_COLS = ("request_id", "claim_index", "ok", "claim_id")


def extract_request_features(requests: DataFrame) -> DataFrame:
    """Return one feature row per claim, or a single row with ``ok`` false per failed request."""
    return _explode_requests(requests).drop("error")


def answer_requests(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Return each claim's probability, prediction and risk level, or the request's error."""
    predictions = _null_unless_ok(
        {SCORE_COLUMN: col(SCORE_COLUMN), **verdict_columns()}
    )
    return model.score(_explode_requests(requests)).select(
        *_IDENTITY_COLS, *alias_columns(predictions), "error"
    )


def _null_unless_ok(columns: dict[str, Column]) -> dict[str, Column]:
    return {name: when(col("ok"), value) for name, value in columns.items()}


def _explode_requests(requests: DataFrame) -> DataFrame:
    body = col(DOCUMENT_COL)
    batch_claims = JsonValue(body["claims"]).read_as(ArrayType(_CLAIM_SCHEMA))
    claims = when(col("endpoint") == "single", array(_parse_claim(body))).otherwise(
        transform(batch_claims, _parse_claim)
    )
    exploded_claims = posexplode_outer(when(isnull("error"), col("claims")))
    return (
        with_json_object(requests, col("request_body"), _BODY_SCHEMA)
        .withColumn("claims", claims)
        .withColumn("error", _request_error())
        .select("request_id", "error", exploded_claims.alias("position", "claim"))
        .withColumns({"claim_index": zeroifnull("position"), "ok": isnull("error")})
        .select("*", "claim.*")
        .withColumns(_null_unless_ok(build_flag_features()))
        .select(*_IDENTITY_COLS, *FEATURES, "error")
    )


def _parse_claim(sent: Column) -> Column:
    """Parse a claim, applying defaults. Unparseable fields and non-object claims become null."""
    fields = {
        name: JsonValue(sent[name]).read_as(
            schemas.CLAIMS[name].dataType, if_absent=default
        )
        for name, default in _CLAIM_DEFAULTS.items()
    }
    fields.update({name: sent[name] for name in _TEXT_FIELDS})
    return when(sent.isNotNull(), struct(*alias_columns(fields)))


def _request_error() -> Column:
    """Return the validation error, or null if valid. One invalid claim fails the whole request."""
    is_nonempty_object = col("request_body").rlike(r'\A\s*\{\s*"')
    error = (
        when(~col("endpoint").isin("single", "batch"), "Unknown endpoint")
        .when(
            isnull(DOCUMENT_COL) | ~is_nonempty_object,
            "The body is not one JSON object with content",
        )
        .when(zeroifnull(array_size("claims")) == 0, "No claims provided")
        .when(exists("claims", isnull), "A claim is not an object")
    )
    for name in NUMERIC_FEATURES:
        error = error.when(exists(f"claims.{name}", isnull), f"Unreadable {name}")
    return error
