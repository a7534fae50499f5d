"""Synthetic claim messages and scoring requests, many of them deliberately malformed."""

import json
import random
from datetime import timedelta

from tests.support import NOW

VALID_CLAIM = {
    "claim_id": "C1",
    "patient_id": "P1",
    "provider_id": "V1",
    "claim_amount": 1500,
    "service_date": "2025-03-01",
    "submission_date": "2025-03-05",
    "claim_status": "SUBMITTED",
}

# JSON literals to sample from, as (typical values, edge cases) pairs.
_TEXTS = (
    ['"PAID"', '"DENIED"', '"ER"', '"Inpatient"', '"Office"'],
    ["null", '""', '"None"', '" a "', "1234567890", "-7"]
    + [r'"é\n\"\\"', '"\N{REPLACEMENT CHARACTER} \N{HOSPITAL}"'],
)
_AMOUNTS = (
    [
        "0",
        "100.25",
        "5000",
        "5000.01",
        "10000",
        "10000.01",
        "1e6",
        "1000000",
        "0.1",
        "1.2E+4",
    ],
    [
        "-0.01",
        "1000000.01",
        "25000000",
        "-12345678.9",
        '"6000"',
        '" +12.50 "',
        '"-3"',
        '"1e3"',
    ]
    + [
        '"nan"',
        '"1,000"',
        '""',
        '"12\\n"',
        "null",
        "true",
        "[1]",
        '{"value": 1}',
        '"٣"',
    ],
)
_INTEGERS = (
    ["0", "1", "1", "2", "45", "150"],
    [
        "-1",
        "151",
        "45.7",
        "-0.9",
        "150.9",
        "1.9",
        "1e2",
        '"45"',
        '" +7 "',
        '"-2"',
        '"007"',
    ]
    + ['"45.7"', '"old"', '""', "null", "false", "[]"],
)
_DATES = (
    ['"2025-03-01"', '"2025-04-30"', '"2025-05-01"', '"2024-02-29"'],
    [
        "null",
        '"2025-02-29"',
        '"2025-3-1"',
        '"20250301"',
        "20250301",
        '"2025-03-01T00:00:00"',
    ]
    + [
        '" 2025-03-01"',
        '"2025-03-01\\n"',
        '"0000-01-01"',
        '"1500-01-01"',
        '"9999-12-31"',
    ],
)
_LISTS = (
    ['["A"]', '["B", "A", "B"]', "[]"],
    ["null", '"A"', '"[]"', '{"0": "A"}', '["A", null, "C"]', "[7]"],
)
_TIMESTAMPS = (
    [
        '"2025-07-01T10:00:00Z"',
        '"2025-07-01T10:00:00.123456+00:00"',
        '"2025-07-01T23:30:00-05:00"',
    ],
    [
        "null",
        '""',
        '"yesterday"',
        '"2025-07-01T10:00:00"',
        '"2025-07-01T10:00+02:00"',
        "5",
    ]
    + ['"2025-07-01T25:00:00Z"', '"2025-07-01 10:00:00.5+0530"', '"now"'],
)
_CLAIM_VALUES = {
    "claim_id": ([f'"C{n}"' for n in range(300, 900)], ["null", "17", '""', '"c300"']),
    "patient_id": (['"P1"', '"P2"'], _TEXTS[1]),
    "provider_id": (['"V1"', '"V2"'], _TEXTS[1]),
    "billing_npi": _TEXTS,
    "claim_amount": _AMOUNTS,
    "diagnosis_codes": _LISTS,
    "procedure_codes": _LISTS,
    "service_date": _DATES,
    "submission_date": _DATES,
    "claim_status": _TEXTS,
    "provider_region": _TEXTS,
    "patient_age": _INTEGERS,
    "patient_gender": _TEXTS,
    "place_of_service": _TEXTS,
    "notes": _TEXTS,
    "ingest_ts": _TIMESTAMPS,
}
_EXTRA_VALUES = {
    "synthetic_label_is_fraud": (["0", "1"], _INTEGERS[1]),
    "claim_amount": _AMOUNTS,
    "Claim_Status": _TEXTS,
    r"patient\u005fage": _INTEGERS,
    "": _LISTS,
    "sénder.name": (['{"claim_id": "X", "a": 1, "a": 2}'], ["true"]),
}
_REQUEST_VALUES = {
    "claim_id": _CLAIM_VALUES["claim_id"],
    "claim_amount": _AMOUNTS,
    "patient_age": _INTEGERS,
    "days_to_submission": _INTEGERS,
    "claim_status": _TEXTS,
    "place_of_service": _TEXTS,
}

# Templates that wrap or corrupt a JSON object, with @ as the placeholder for the object.
_PAYLOAD_TEMPLATES = [
    *(" \r\n\t@\n", "", " ", "@ x", "@@", "@,@", "@]", "@] [1", "[@]"),
    *("\N{BYTE ORDER MARK}@", "@\x0c", "@ // c"),
    *(
        "5",
        '"@"',
        '"x"',
        "null",
        "true",
        "{}",
        "{ }",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ),
    *(
        '{"a": 01}',
        '{"a": "\t"}',
        "{a: 1}",
        '{"a": -Infinity}',
        '{"a": +1}',
        r'{"a": "\x"}',
    ),
]
_INVALID_UTF8 = [
    b"\xff",
    b"\xe9",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x8f",
    b"\xf4\x90\x80\x80",
]


def message(message_id=1, publish_time=NOW, *, without=(), **overrides) -> dict:
    """Build a message from a valid claim, optionally omitting or overriding fields."""
    values = {
        key: value
        for key, value in {**VALID_CLAIM, **overrides}.items()
        if key not in without
    }
    payload = json.dumps(values).encode()
    return {"message_id": message_id, "publish_time": publish_time, "payload": payload}


def generate_edge_case_messages(rng: random.Random, count: int) -> list[dict]:
    rows = [
        {
            "message_id": message_id,
            "publish_time": NOW
            + timedelta(
                minutes=rng.randrange(0, 1500, 20), seconds=rng.choice([0, 59.5])
            ),
            "payload": _random_payload(rng),
        }
        for message_id in range(count)
    ]
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def generate_edge_case_requests(rng: random.Random, count: int) -> list[dict]:
    def build_body(endpoint: str) -> str | None:
        claims = [
            _format_json_object(_random_json_members(rng, _REQUEST_VALUES, 0.7))
            for _ in range(rng.randint(1, 4))
        ]
        if endpoint != "batch":
            return _maybe_wrap(rng, claims[0])
        edge_cases = ["[]", "null", "[1]", "[null]", "[{}, []]", claims[0], '"[{}]"']
        items = (
            rng.choice(edge_cases) if rng.random() < 0.2 else f"[{', '.join(claims)}]"
        )
        return _maybe_wrap(rng, f'{{"claims": {items}}}')

    endpoints = rng.choices(["single", "batch", "Single"], [10, 10, 1], k=count)
    return [
        {
            "request_id": request_id,
            "request_ts": NOW,
            "endpoint": endpoint,
            "request_body": build_body(endpoint) if request_id % 50 else None,
        }
        for request_id, endpoint in enumerate(endpoints)
    ]


def _random_json_members(
    rng: random.Random, field_values: dict, inclusion_rate: float
) -> list[str]:
    return [
        f'"{key}": {rng.choice(edge_cases if rng.random() < 0.2 else typical)}'
        for key, (typical, edge_cases) in field_values.items()
        if rng.random() < inclusion_rate
    ]


def _format_json_object(members: list[str]) -> str:
    return f"{{{', '.join(members)}}}"


def _maybe_wrap(rng: random.Random, text: str) -> str:
    return (
        rng.choice(_PAYLOAD_TEMPLATES).replace("@", text)
        if rng.random() < 0.12
        else text
    )


def _random_payload(rng: random.Random) -> bytes:
    members = _random_json_members(rng, _CLAIM_VALUES, 0.98) + _random_json_members(
        rng, _EXTRA_VALUES, 0.3
    )
    rng.shuffle(members)
    data = _maybe_wrap(rng, _format_json_object(members)).encode()
    offset = rng.randint(0, len(data))
    corruption_sample = rng.random()
    if corruption_sample < 0.02:
        return data[:offset]
    return (
        data[:offset] + rng.choice(_INVALID_UTF8) + data[offset:]
        if corruption_sample < 0.05
        else data
    )
