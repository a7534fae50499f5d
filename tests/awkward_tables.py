"""Synthetic edge-case tables that still satisfy their key constraints.

Values are sampled from small pools of boundary cases, so ties, duplicates, nulls and timestamps
exactly on a window boundary are common. Keys are skewed: one patient, provider and claim ID each
account for about a third of the generated rows.
"""

import random
from datetime import date, timedelta

from claimsift import schemas
from claimsift.sources.catalog import TABLE_SCHEMAS, table_path
from tests.awkward_messages import (
    generate_edge_case_messages,
    generate_edge_case_requests,
)
from tests.support import NOW, write_parquet

_MICROSECOND = timedelta(microseconds=1)
_TIME_BOUNDARIES = [
    NOW - timedelta(days=days, minutes=minutes)
    for days in (0, 1, 7, 8, 30, 31, 45, 60, 75)
    for minutes in (0, 5, 60, 8 * 60)
]
_TIMESTAMPS = [
    ts + offset * _MICROSECOND for ts in _TIME_BOUNDARIES for offset in (-1, 0, 1)
]
_DATE_STRINGS = [
    "2025-03-01",
    "2025-04-30",
    "2025-05-01",
    "2024-02-29",
    "2025-02-29",
    "2025-3-1",
    "",
]
_CODE_LISTS = [
    [],
    ["A"],
    ["a"],
    ["A", "B"],
    ["B", "A", "B"],
    ["A", None],
    [None],
    ["X" * 21],
]
_SCORES = [0.0, 0.1, 0.29999999, 0.3, 0.5, 0.50000001, 0.7, 0.8, 1.0]

_IDS = {
    "claim_id": [
        *(f"C{n}" for n in range(400)),
        "c1",
        "C1 ",
        "",
        "UNKNOWN",
        "é" * 36,
        "C" * 37,
    ],
    "patient_id": [*(f"P{n}" for n in range(150)), "p1", "", "P" * 21],
    "provider_id": [*(f"V{n}" for n in range(60)), "v1"]
    + ["\N{HOSPITAL}", "\N{HALFWIDTH WHITE CIRCLE}"],
    "alert_id": [*(f"A{n}" for n in range(200)), "a1", "A" * 37],
}
_VALUES_BY_COLUMN = {
    "claim_amount": [0.0, -5.0, 0.1, 100.0, 5000.0, 5000.01, 10000.0, 10000.01],
    "patient_age": [-1, 0, 1, 2, 45, 150],
    "days_to_submission": [-3, 0, 9, 60, 61],
    "claim_status": ["PAID", "paid", "PAID ", "DENIED", "SUBMITTED", "None", ""],
    "place_of_service": ["ER", "er", "Inpatient", "Office", "None", "", "UNKNOWN"],
    "provider_region": ["NY", "ny", "None", "", "Pennsylvania"],
    "patient_gender": ["F", "M", "F", "M", "\N{GRINNING FACE}", "XX"],
    "fraud_risk_score": _SCORES,
    "fraud_score": _SCORES,
    "synthetic_label_is_fraud": [0, 0, 0, 1, 1, 2, -1],
    "alert_type": ["MODEL_SCORE", "model_score", "MEMBER_TIP"],
    "severity": ["HIGH", "high", "LOW"],
    "reason": ["", "r" * 500, "r" * 501],
    "resolution": ["CONFIRMED", "confirmed", "CLEARED"],
    "request_type": ["CREATE", "RESOLVE", "RESOLVE", "create"],
    "error": ["Bad", "bad", "Bad ", "Invalid claim_amount: -1.0"],
    "code_sequence": [0, 1, 2, 7, 10],
}
_VALUES_BY_TYPE = {
    schemas.TEXT: ["1", "2", "", "None"],
    schemas.BOOLEAN: [True, False],
    schemas.TIMESTAMP: _TIMESTAMPS,
    schemas.DATE: [
        date(2025, 6, 1) - timedelta(days=days) for days in (0, 1, 29, 30, 31, 59)
    ],
    schemas.CODE_ARRAY: _CODE_LISTS,
    schemas.INTEGER: [None],
    schemas.NUMBER: [None],
}

_CLAIM_NON_NULL_COLUMNS = schemas.CLAIM_NON_NULL_COLUMNS
_ALERT_NON_NULL_COLUMNS = (
    "claim_id",
    "alert_timestamp",
    "alert_type",
    "severity",
    "last_updated",
)
# Table name -> (rows to generate, primary key columns, other non-null columns).
_TABLE_SPECS = {
    "incoming_claims": (900, (), ()),
    "warehouse_claims": (2000, (), _CLAIM_NON_NULL_COLUMNS),
    "processing_errors": (300, (), ("error", "error_timestamp")),
    "store_claims": (600, ("claim_id",), (*_CLAIM_NON_NULL_COLUMNS, "last_updated")),
    "store_diagnosis_codes": (500, ("claim_id", "code_sequence"), ("diagnosis_code",)),
    "store_procedure_codes": (500, ("claim_id", "code_sequence"), ("procedure_code",)),
    "providers": (150, ("provider_id",), ("last_updated",)),
    "patients": (300, ("patient_id",), ("last_updated",)),
    "fraud_alerts": (300, ("alert_id",), _ALERT_NON_NULL_COLUMNS),
    "alert_requests": (900, (), ("request_id", "request_ts", "request_type")),
}


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {name: _rows(rng, name) for name in _TABLE_SPECS}
    tables["claim_messages"] = generate_edge_case_messages(rng, 2500)
    tables["score_requests"] = generate_edge_case_requests(rng, 600)
    for name, rows in tables.items():
        write_parquet(table_path(data_dir, name), rows, TABLE_SCHEMAS[name])


def write_empty_tables(data_dir: str) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(table_path(data_dir, name), [], schema)


def _rows(rng: random.Random, table_name: str) -> list[dict]:
    num_rows, key_columns, non_null_columns = _TABLE_SPECS[table_name]
    rows = [
        {
            field.name: _value(
                rng, field, index, field.name in (*key_columns, *non_null_columns)
            )
            for field in TABLE_SCHEMAS[table_name]
        }
        for index in range(num_rows)
    ]
    if key_columns:
        return list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
    rows += rng.choices(rows, k=num_rows // 5)
    rng.shuffle(rows)
    return rows


def _value(rng: random.Random, field, row_index: int, required: bool):
    if not required and rng.random() < 0.1:
        return None
    if field.name == "request_id":
        return row_index
    if field.name in _IDS:
        return (
            _IDS[field.name][0]
            if rng.random() < 1 / 3
            else rng.choice(_IDS[field.name])
        )
    if field.name.endswith("_date") and field.dataType == schemas.TEXT:
        return rng.choice(_DATE_STRINGS)
    return rng.choice(
        _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.dataType]
    )
