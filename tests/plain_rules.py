"""Row-by-row Python reference for the message and request rules, used to verify Spark results."""

import json
import re
from datetime import date, datetime, timezone

from claimsift import schemas
from claimsift.schemas import LABEL

ID_COLUMNS = ["claim_id", "patient_id", "provider_id"]
REQUIRED_KEYS = [
    *ID_COLUMNS,
    "claim_amount",
    "service_date",
    "submission_date",
    "claim_status",
]
TEXT_COLUMNS = [
    field.name for field in schemas.CLAIMS if field.dataType == schemas.TEXT
]
LIST_COLUMNS = ["diagnosis_codes", "procedure_codes"]


def _reject_json_constant(name):
    raise ValueError(name)


def parse(payload: bytes) -> tuple[str, dict | None]:
    try:
        value = json.loads(payload.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return "bad_encoding", None
    except ValueError:
        return "bad_json", None
    return ("ok", value) if isinstance(value, dict) else ("not_object", None)


def is_number(value) -> bool:
    return type(value) in (int, float)


def _read(value, pattern, convert):
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        f" *[+-]?({pattern}) *", value
    )
    return convert(value) if is_numeric_string or is_number(value) else None


def read_number(value) -> float | None:
    return _read(value, r"[0-9]+\.?[0-9]*|\.[0-9]+", float)


def read_integer(value) -> int | None:
    return _read(value, "[0-9]+", int)


def read_text(value) -> str | None:
    return None if value is None else str(value)


def read_list(value) -> list | None:
    return list(map(read_text, value)) if isinstance(value, list) else None


def read_date(value) -> date | None:
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == value else None


def read_timestamp(value) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)


def missing_keys(claim: dict) -> list[str]:
    return sorted(set(REQUIRED_KEYS) - set(claim), key=REQUIRED_KEYS.index)


def verdict(claim: dict | None) -> str:
    if claim is None:
        return "malformed"
    amount = read_number(claim.get("claim_amount"))
    age, label = (read_integer(claim.get(key, 0)) for key in ("patient_age", LABEL))
    failures = {
        "missing_fields": missing_keys(claim),
        "amount_unreadable": amount is None,
        "amount_out_of_range": not 0 <= (amount or 0) <= 1_000_000,
        "age_unreadable": age is None,
        "age_out_of_range": not 0 <= (age or 0) <= 150,
        "label_unreadable": label is None,
    }
    return next((name for name, failed in failures.items() if failed), "valid")


def reported_id(claim: dict | None) -> str | None:
    return None if claim is None else read_text(claim.get("claim_id", "UNKNOWN"))


def _clean_claim(claim: dict, publish_time: datetime) -> dict:
    row = {
        **{name: read_text(claim.get(name)) for name in TEXT_COLUMNS},
        **{name: read_list(claim.get(name)) or [] for name in LIST_COLUMNS},
        **{
            name: read_date(claim[name]) for name in ("service_date", "submission_date")
        },
        **{name: read_integer(claim.get(name)) for name in ("patient_age", LABEL)},
        "claim_amount": read_number(claim["claim_amount"]),
        "ingest_ts": read_timestamp(claim.get("ingest_ts")),
        "processing_timestamp": publish_time,
    }
    service_date = row["service_date"]
    submission_date = row["submission_date"]
    days = (
        (submission_date - service_date).days
        if service_date and submission_date
        else None
    )
    amount = row["claim_amount"]
    is_infant = row["patient_age"] in (0, 1)
    risk_points = (
        3 * (amount > 5000)
        + 4 * (is_infant and amount > 10000)
        + 2 * ((days or 0) > 60)
    )
    score = risk_points / 10 if row[LABEL] is None else float(min(row[LABEL], 1))
    return dict(
        row, days_to_submission=days, fraud_risk_score=score, high_risk_flag=score > 0.5
    )


def is_scorable(claim: dict) -> bool:
    has_dates = all(
        read_date(claim[key]) for key in ("service_date", "submission_date")
    )
    return has_dates and all(
        is_number(claim.get(key, 0)) for key in ("claim_amount", "patient_age")
    )


def ingested(delivery: dict) -> dict | None:
    """Return the row that ingestion writes for a message, or None if the message is rejected."""
    _, claim = parse(delivery["payload"])
    if verdict(claim) != "valid":
        return None
    row = _clean_claim(claim, delivery["publish_time"])
    row.update({name: str(claim.get(name, "")) for name in TEXT_COLUMNS})
    row.update({name: read_list(claim.get(name, [])) for name in LIST_COLUMNS})
    row.update({name: row[name] or 0 for name in ("patient_age", LABEL)})
    return (
        row
        if is_scorable(claim)
        else {**row, "fraud_risk_score": 0.0, "high_risk_flag": False}
    )


def curated(deliveries: list[dict]) -> list[dict]:
    claims_by_id = {}
    for delivery in sorted(
        deliveries, key=lambda row: (row["publish_time"], row["message_id"])
    ):
        claim = parse(delivery["payload"])[1] or {}
        null_keys = {
            key for key in (*ID_COLUMNS, "patient_age", LABEL) if claim.get(key) is None
        }
        provided_fields = {
            key: value for key, value in claim.items() if key not in null_keys
        }
        if verdict(provided_fields) == "valid":
            row = _clean_claim(provided_fields, delivery["publish_time"])
            claims_by_id.setdefault(row["claim_id"], row)
    return list(claims_by_id.values())


def request_rows(request: dict) -> list[dict]:
    """Return the feature rows for a scoring request."""
    _, body = parse((request["request_body"] or "").encode())
    claims = body and {"single": [body], "batch": body.get("claims")}.get(
        request["endpoint"]
    )
    if (
        claims
        and isinstance(claims, list)
        and all(isinstance(item, dict) for item in claims)
    ):
        rows = [_request_features(item) for item in claims]
        if all(value is not None for row in rows for value in list(row.values())[1:]):
            request_fields = {"request_id": request["request_id"], "ok": True}
            return [
                {**request_fields, "claim_index": index, **row}
                for index, row in enumerate(rows)
            ]
    null_features = dict.fromkeys(_request_features({}))
    return [
        {
            "request_id": request["request_id"],
            "ok": False,
            "claim_index": 0,
            **null_features,
        }
    ]


def _request_features(claim: dict) -> dict:
    status = claim.get("claim_status")
    place = claim.get("place_of_service")
    return {
        "claim_id": read_text(claim.get("claim_id", "unknown")),
        "claim_amount": read_number(claim.get("claim_amount", 0)),
        **{
            key: read_integer(claim.get(key, 0))
            for key in ("patient_age", "days_to_submission")
        },
        **{
            f"status_{category.lower()}": int(status == category)
            for category in ("DENIED", "PAID")
        },
        **{
            f"is_{category.lower()}": int(place == category)
            for category in ("ER", "Inpatient")
        },
    }
