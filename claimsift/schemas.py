"""Schemas of the feeds and tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
CODE_ARRAY = ArrayType(TEXT)
VARIANT = VariantType()

LABEL = "synthetic_label_is_fraud"
REJECTION_REASON = "refusal"
CODE_KINDS = ("diagnosis", "procedure")
CODE_ARRAY_COLUMNS = tuple(f"{kind}_codes" for kind in CODE_KINDS)

# Maps each timestamp column to the partition column that holds its UTC date.
DATE_PARTITION_COLUMNS = {
    "processing_timestamp": "processing_date",
    "error_timestamp": "error_date",
    "ingest_ts": "ingest_date",
    "publish_time": "publish_date",
    "request_ts": "request_date",
}


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


MESSAGES = columns(message_id=INTEGER, publish_time=TIMESTAMP, payload=BinaryType())

INCOMING_CLAIMS = columns(
    claim_id=TEXT,
    patient_id=TEXT,
    provider_id=TEXT,
    billing_npi=TEXT,
    claim_amount=NUMBER,
    diagnosis_codes=CODE_ARRAY,
    procedure_codes=CODE_ARRAY,
    service_date=TEXT,
    submission_date=TEXT,
    claim_status=TEXT,
    provider_region=TEXT,
    patient_age=INTEGER,
    patient_gender=TEXT,
    place_of_service=TEXT,
    notes=TEXT,
    ingest_ts=TIMESTAMP,
    synthetic_label_is_fraud=INTEGER,
)

CLAIMS = columns(
    claim_id=TEXT,
    patient_id=TEXT,
    provider_id=TEXT,
    billing_npi=TEXT,
    claim_amount=NUMBER,
    diagnosis_codes=CODE_ARRAY,
    procedure_codes=CODE_ARRAY,
    service_date=DATE,
    submission_date=DATE,
    claim_status=TEXT,
    provider_region=TEXT,
    patient_age=INTEGER,
    patient_gender=TEXT,
    place_of_service=TEXT,
    notes=TEXT,
    ingest_ts=TIMESTAMP,
    processing_timestamp=TIMESTAMP,
    days_to_submission=INTEGER,
    fraud_risk_score=NUMBER,
    high_risk_flag=BOOLEAN,
    synthetic_label_is_fraud=INTEGER,
)

# Required for every claim in both the warehouse and the operational store.
CLAIM_NON_NULL_COLUMNS = ("claim_id", "patient_id", "provider_id", "claim_amount")

ERRORS = columns(
    claim_id=TEXT,
    error=TEXT,
    error_timestamp=TIMESTAMP,
    raw_claim=TEXT,
    raw_message=TEXT,
)

STORE_CLAIMS = columns(
    claim_id=TEXT,
    patient_id=TEXT,
    provider_id=TEXT,
    billing_npi=TEXT,
    claim_amount=NUMBER,
    service_date=DATE,
    submission_date=DATE,
    claim_status=TEXT,
    provider_region=TEXT,
    patient_age=INTEGER,
    patient_gender=TEXT,
    place_of_service=TEXT,
    ingest_ts=TIMESTAMP,
    processing_timestamp=TIMESTAMP,
    fraud_risk_score=NUMBER,
    high_risk_flag=BOOLEAN,
    last_updated=TIMESTAMP,
)

STORE_CODES = {
    "diagnosis": columns(claim_id=TEXT, diagnosis_code=TEXT, code_sequence=INTEGER),
    "procedure": columns(claim_id=TEXT, procedure_code=TEXT, code_sequence=INTEGER),
}

PROVIDERS = columns(
    provider_id=TEXT,
    npi=TEXT,
    provider_name=TEXT,
    provider_type=TEXT,
    region=TEXT,
    active=BOOLEAN,
    risk_score=NUMBER,
    total_claims=INTEGER,
    flagged_claims=INTEGER,
    last_updated=TIMESTAMP,
)

PATIENTS = columns(
    patient_id=TEXT,
    patient_age=INTEGER,
    patient_gender=TEXT,
    member_since=DATE,
    total_claims=INTEGER,
    total_claim_amount=NUMBER,
    high_risk_claims=INTEGER,
    last_updated=TIMESTAMP,
)

ALERTS = columns(
    alert_id=TEXT,
    claim_id=TEXT,
    alert_timestamp=TIMESTAMP,
    alert_type=TEXT,
    severity=TEXT,
    fraud_score=NUMBER,
    reason=TEXT,
    investigated=BOOLEAN,
    investigator_id=TEXT,
    resolution=TEXT,
    resolution_timestamp=TIMESTAMP,
    last_updated=TIMESTAMP,
)

ALERT_REQUESTS = columns(
    request_id=INTEGER,
    request_ts=TIMESTAMP,
    request_type=TEXT,
    alert_id=TEXT,
    claim_id=TEXT,
    alert_type=TEXT,
    severity=TEXT,
    fraud_score=NUMBER,
    reason=TEXT,
    investigator_id=TEXT,
    resolution=TEXT,
)

SCORE_REQUESTS = columns(
    request_id=INTEGER, request_ts=TIMESTAMP, endpoint=TEXT, request_body=TEXT
)
