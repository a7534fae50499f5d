"""Test parsing, validation, enrichment and formatting of raw messages."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from claimsift import schemas
from claimsift.plans import messages
from claimsift.queries import intake, learning, streams
from claimsift.schemas import LABEL
from tests import plain_rules as plain
from tests.awkward_messages import message
from tests.support import (
    NOW,
    assert_same_rows,
    collect_column,
    executed_plan,
    only,
    records,
    read_stored_records,
    table,
)

JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture
def deliveries(data_dir):
    return read_stored_records(data_dir, "claim_messages")


@pytest.fixture
def distinct(deliveries):
    return list({row["message_id"]: row for row in deliveries}.values())


def check_message(spark, delivery, **options):
    return messages.validate_messages(
        table(spark, [delivery], schemas.MESSAGES), **options
    )


def test_parse_report(spark, data_dir, distinct):
    def build_expected(row):
        status, body = plain.parse(row["payload"])
        return {
            "message_id": row["message_id"],
            "parse_status": status,
            "field_names": sorted(body) if status == "ok" else None,
            "raw_message": (
                None if status == "ok" else row["payload"].decode(errors="ignore")
            ),
        }

    assert_same_rows(
        intake.parse_claim_messages(spark, data_dir), map(build_expected, distinct)
    )


def test_validation_report(spark, data_dir, distinct):
    def build_expected(row):
        _, body = plain.parse(row["payload"])
        return {
            "message_id": row["message_id"],
            "claim_id": plain.reported_id(body),
            "verdict": plain.verdict(body),
            "missing_fields": (
                None if body is None else plain.missing_keys(body) or None
            ),
        }

    assert_same_rows(
        intake.validate_claim_messages(spark, data_dir), map(build_expected, distinct)
    )


def test_enrichment_report(spark, data_dir, distinct):
    derived_columns = ("days_to_submission", "fraud_risk_score", "high_risk_flag")
    expected = [
        {
            "message_id": row["message_id"],
            "scored": plain.is_scorable(plain.parse(row["payload"])[1]),
            **{name: ingested[name] for name in derived_columns},
        }
        for row in distinct
        if (ingested := plain.ingested(row))
    ]
    assert_same_rows(intake.enrich_claim_messages(spark, data_dir), expected)


def test_field_profile(spark, data_dir, distinct):
    bodies = [
        body for row in distinct if (body := plain.parse(row["payload"])[1]) is not None
    ]
    type_counts_by_field = defaultdict(Counter)
    for body in bodies:
        for key, value in body.items():
            type_counts_by_field[key][JSON_TYPE_NAMES[type(value)]] += 1
    expected = [
        {
            "field_name": key,
            "absent_count": len(bodies) - counts.total(),
            **{f"{name}_count": counts[name] for name in JSON_TYPE_NAMES.values()},
        }
        for key, counts in type_counts_by_field.items()
    ]
    assert_same_rows(intake.message_field_profile(spark, data_dir), expected)


def test_curated_claims(spark, data_dir, deliveries):
    assert_same_rows(intake.curate_claims(spark, data_dir), plain.curated(deliveries))


def test_ingested_claims(spark, data_dir, deliveries):
    expected = filter(None, map(plain.ingested, deliveries))
    assert_same_rows(streams.ingest_claims_stream(spark, data_dir), expected)


def test_dead_letters(spark, data_dir, deliveries):
    def build_expected(row):
        _, body = plain.parse(row["payload"])
        verdict, fields = plain.verdict(body), body or {}
        amount = plain.read_number(fields.get("claim_amount"))
        age = plain.read_integer(fields.get("patient_age"))
        error_messages = {
            "missing_fields": f"Missing required fields: {plain.missing_keys(fields)}",
            "amount_out_of_range": f"Invalid claim_amount: {amount}",
            "age_out_of_range": f"Invalid patient_age: {age}",
        }
        text = row["payload"].decode(errors="ignore")
        return {
            "claim_id": plain.reported_id(body),
            "error": error_messages.get(verdict, "free wording"),
            "error_timestamp": row["publish_time"],
            "raw_claim": text if verdict == "missing_fields" else None,
            "raw_message": text if verdict == "malformed" else None,
        }

    errors = records(streams.ingest_dead_letters_stream(spark, data_dir))
    for row in errors:
        if row["error"].startswith(("Unreadable ", "The message ")):
            row["error"] = "free wording"
    assert_same_rows(
        errors, [build_expected(row) for row in deliveries if not plain.ingested(row)]
    )


def test_minute_counts(spark, data_dir, deliveries):
    windows = defaultdict(list)
    for row in deliveries:
        windows[row["publish_time"].replace(second=0, microsecond=0)].append(
            plain.ingested(row)
        )
    expected = [
        {
            "window_start": start,
            "window_end": start + timedelta(minutes=1),
            "claim_count": len(rows) - rows.count(None),
            "error_count": rows.count(None),
            "high_risk_count": sum(row["high_risk_flag"] for row in rows if row),
        }
        for start, rows in windows.items()
    ]
    assert_same_rows(streams.minute_counts_stream(spark, data_dir), expected)


def test_store_feed(spark, data_dir, deliveries):
    existing_ids = {
        row["claim_id"] for row in read_stored_records(data_dir, "store_claims")
    }
    inserted = streams.store_claims_stream(spark, data_dir)
    expected = [
        {
            **{name: row[name] for name in inserted.columns},
            **{
                name: [c for c in row[name] if c is not None]
                for name in plain.LIST_COLUMNS
            },
        }
        for row in plain.curated(deliveries)
        if row["claim_id"] not in existing_ids
    ]
    assert_same_rows(inserted, expected)


def test_landing_summary(spark, data_dir, deliveries):
    bodies_by_hour = defaultdict(list)
    for row in deliveries:
        line = row["payload"].replace(b"\r", b" ").replace(b"\n", b" ")
        hour = row["publish_time"].replace(minute=0, second=0, microsecond=0)
        bodies_by_hour[hour].append(plain.parse(line)[1])
    expected = [
        {
            "landing_hour": hour,
            "line_count": len(bodies),
            "claim_count": len(bodies) - bodies.count(None),
            "malformed_count": bodies.count(None),
            "total_amount": float(
                sum(
                    filter(
                        plain.is_number,
                        (body.get("claim_amount") for body in bodies if body),
                    )
                )
            ),
        }
        for hour, bodies in bodies_by_hour.items()
    ]
    assert_same_rows(intake.load_landing_files(spark, data_dir), expected)


def test_published_messages_round_trip(spark, data_dir):
    published = records(intake.publish_claim_messages(spark, data_dir))
    bodies = [json.loads(row["message"]) for row in published]
    assert [row["claim_id"] for row in published] == [row["claim_id"] for row in bodies]
    typed = [
        {**row, "ingest_ts": plain.read_timestamp(row["ingest_ts"])} for row in bodies
    ]
    assert_same_rows(typed, read_stored_records(data_dir, "incoming_claims"))


def test_request_features(spark, data_dir):
    requests = read_stored_records(data_dir, "score_requests")
    expected = [row for request in requests for row in plain.request_rows(request)]
    assert_same_rows(learning.scoring_request_features(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("changes", "error"),
    [
        (
            {"without": ("claim_status", "service_date")},
            "Missing required fields: ['service_date', 'claim_status']",
        ),
        ({"claim_amount": -0.01, "patient_age": 151}, "Invalid claim_amount: -0.01"),
        ({"claim_amount": 25_000_000}, "Invalid claim_amount: 25000000.0"),
        ({"claim_amount": "nan"}, "Unreadable claim_amount: nan"),
        ({"patient_age": 151.9}, "Invalid patient_age: 151"),
        ({"patient_age": 10**30}, f"Invalid patient_age: {10**30}"),
        ({"patient_age": None}, "Unreadable patient_age: null"),
        ({LABEL: 10**30}, f"Unreadable {LABEL}: {10**30}"),
    ],
)
def test_error_messages(spark, changes, error):
    assert (
        only(messages.to_error_rows(check_message(spark, message(**changes))))["error"]
        == error
    )


@pytest.mark.parametrize(
    ("changes", "ingested", "curated"),
    [
        ({"claim_amount": 5000}, 0.0, 0.0),
        ({"claim_amount": 6000, "submission_date": "2025-05-01"}, 0.5, 0.5),
        (
            {
                "claim_amount": 10000.01,
                "patient_age": 1,
                "submission_date": "2025-05-01",
            },
            0.9,
            0.9,
        ),
        ({"claim_amount": 20000}, 0.3, 0.3),
        ({"claim_amount": "6000"}, 0.0, 0.3),
        ({"service_date": None, LABEL: 1}, 0.0, 1.0),
        ({LABEL: 2}, 1.0, 1.0),
        ({LABEL: -1}, -1.0, -1.0),
    ],
)
def test_ingested_and_curated_risk_scores(spark, changes, ingested, curated):
    rows = {
        "ingested": only(
            messages.to_ingested_claims(check_message(spark, message(**changes)))
        ),
        "curated": only(
            messages.to_curated_claims(
                check_message(spark, message(**changes), curating=True)
            )
        ),
    }
    for row, score in zip(rows.values(), (ingested, curated)):
        assert row["fraud_risk_score"] == pytest.approx(score)
        assert row["high_risk_flag"] == (score > 0.5)


def test_pathological_payloads_are_rejected(spark):
    # Payloads crafted to stress the parser.
    payloads = [
        b'{"a":' + b"[" * 100_000,
        b'{"claim_amount":' + b"[" * 900 + b"]" * 900 + b"}",
        b"\x00" * 10,
        b'{"claim_amount": 1e999999}',
        b"\xff" * 500_000,
    ]
    rows = [
        {**message(index), "payload": payload} for index, payload in enumerate(payloads)
    ]
    errors = messages.to_error_rows(
        messages.validate_messages(table(spark, rows, schemas.MESSAGES))
    )
    assert len(records(errors)) == len(payloads)


def test_json_injection_payloads_are_malformed(spark):
    # Payloads crafted to break out of the wrapper array used for parsing, or to mask a parse error.
    valid = message()["payload"]
    suffixes = [
        b"]}",
        b',{"seal":true}]}',
        b'],"more":[' + valid,
        b'],"broken":null,"more":[{}',
    ]
    payloads = [valid + suffix for suffix in suffixes] + [
        valid[:-1] + b', "notes": "\t}'
    ]
    rows = [
        {**message(index), "payload": payload} for index, payload in enumerate(payloads)
    ]
    parsed = messages.parse_messages(table(spark, rows, schemas.MESSAGES))
    assert collect_column(parsed.select("parse_status"), "parse_status") == [
        "bad_json"
    ] * len(payloads)


def test_parses_iso_8601_timestamp_formats(spark):
    equivalent = [
        "20250701T080000Z",
        "2025-07-01T08Z",
        "2025-07-01T08",
        "20250701T1030+0230",
    ]
    equivalent += [
        "2025-07-01 05:00-03",
        "2025-W27-2T08:00Z",
        "2025W272T08Z",
        "2025-182T08:00:00Z",
    ]
    invalid = [
        "2025-07-01",
        "20250231T08Z",
        "2025-07-01T25Z",
        "2025-07-01T08:Z",
        "08:00Z",
    ]
    invalid += ["2025-W53-1T08Z", "2025-W00-1T08Z", "2025-366T08Z", "2025-0701T08Z", ""]
    expected = {
        **dict.fromkeys(equivalent, NOW),
        **dict.fromkeys(invalid),
        "2025-07-01T08:00:00,5Z": NOW + timedelta(seconds=0.5),
        "20250701T080000.0000019": NOW + timedelta(microseconds=1),
    }
    rows = [message(index, ingest_ts=text) for index, text in enumerate(expected)]
    parsed = messages.parse_claims(table(spark, rows, schemas.MESSAGES)).orderBy(
        "message_id"
    )
    assert (
        dict(zip(expected, collect_column(parsed.select("ingest_ts"), "ingest_ts")))
        == expected
    )


def test_excessive_nesting_is_reported_as_bad_json(spark):
    payloads = [
        b'{"extra": ' + b"[" * depth + b"]" * depth + b"}" for depth in (900, 998, 1200)
    ]
    rows = [
        {**message(index), "payload": payload} for index, payload in enumerate(payloads)
    ]
    parsed = messages.parse_messages(table(spark, rows, schemas.MESSAGES)).orderBy(
        "message_id"
    )
    assert collect_column(parsed.select("parse_status"), "parse_status") == [
        "ok",
        "bad_json",
        "bad_json",
    ]


def test_long_notes_are_not_truncated(spark):
    notes = "é" * 1_000_000
    assert (
        only(messages.to_ingested_claims(check_message(spark, message(notes=notes))))[
            "notes"
        ]
        == notes
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    assert (
        executed_plan(intake.enrich_claim_messages(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )
