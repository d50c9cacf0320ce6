"""Test request messages against a strict JSON parser. All payloads, including the corrupt ones, are synthetic."""

import json
import math
import random

import pytest

from lendmill.operators.messages import decode_requests
from lendmill.plans.scoring import publish_loan_requests
from lendmill.sources.topics import FolderTopic, from_kafka_records
from tests.odd_tables import EDGE_CASE_PAYLOADS, EDGE_CASE_TEXTS
from tests.support import at, loan, collect_sorted_rows, new_session, write_tables

TRICKY_PAYLOADS = [
    '{"id": 5, "loan_amnt": 1200, "purpose": "car"}',
    '{"id":0,"loan_amnt":0,"purpose":""}',
    '{"id": 05, "loan_amnt": 1200, "purpose": "car"}',
    '{"id": 9999999999999999999, "loan_amnt": 9223372036854775807, "purpose": "car"}',
    '{"purpose": "a\\"b\\\\", "extra": [1, {"id": 2}], "id": -7}',
    '{"id": 1, "id": 2}',
    '{"id": 1, "id": null}',
    '{"id": "x", "id": 3}',
    '{"\\u0069d": 4}',
    '{"id": -0}',
    '{"id": 1,}',
    "{'id': 1}",
    "{id: 1}",
    '{"id": NaN}',
    '{"id": 1, "x": Infinity}',
    '{"id": +1}',
    '{"id": 1 /**/}',
    '{"id": true}',
    '{"id": [1]}',
    '{"id": {"id": 1}}',
    '{"id": 1, "purpose": "a\tb"}',
    '{"id": 1, "purpose": ["a"]}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1},{"marker":true}]}',
    '{"id": 1}]',
    '{"s_id": 1}',
    '\ufeff{"id": 1}',
    '"id"',
    "7",
    '{"id": 1, "purpose": "s_s_"}',
    json.dumps({"id": 1, "purpose": '"\\' * 50_000}),
]


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode_strict_json(payload):
    try:
        parsed = json.loads(payload, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return ("malformed", None, None, None)
    loan_id, amount = (
        value if type(value) is int and -(2**63) <= value < 2**63 else None
        for value in (parsed.get("id"), parsed.get("loan_amnt"))
    )
    status = (
        "no_id" if parsed.get("id") is None else "bad_id" if loan_id is None else "ok"
    )
    return (
        status,
        loan_id,
        amount,
        parsed["purpose"] if isinstance(parsed.get("purpose"), str) else None,
    )


def corrupt_payload(payload, rng):
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(len(payload) + 1)
        payload = (
            payload[:index]
            + rng.choice(["", *'{}[]",:\\ \n019.e-u'])
            + payload[index + rng.randint(0, 1) :]
        )
    return payload


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_requests_matches_strict_json_parser(spark, ansi):
    session = new_session(spark, {"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    payloads = {*EDGE_CASE_PAYLOADS, *TRICKY_PAYLOADS}
    payloads |= {
        corrupt_payload(payload, rng)
        for payload in TRICKY_PAYLOADS[:-1]
        for _ in range(600)
    }
    decoded = decode_requests(
        session.createDataFrame([(payload,) for payload in payloads], "payload string")
    ).collect()
    assert len(decoded) == len(payloads)
    assert [row for row in decoded if row[1:] != decode_strict_json(row.payload)] == []


def test_published_requests_round_trip(spark, tmp_path):
    amounts = {
        999.9: 999,
        -2.5: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    cases = [
        (amount, purpose)
        for amount in amounts
        for purpose in [*EDGE_CASE_TEXTS, "\x00", None]
    ]
    loans = [
        loan(loan_id, loan_amnt=amount, purpose=purpose)
        for loan_id, (amount, purpose) in enumerate(cases)
    ]
    published = collect_sorted_rows(
        publish_loan_requests(spark, write_tables(tmp_path, loan_data=loans))
    )
    assert [row[:3] for row in published] == [
        (row["id"], amounts[row["loan_amnt"]], row["purpose"]) for row in loans
    ]
    for *fields, payload in published:
        assert json.loads(payload) == dict(
            zip(("id", "loan_amnt", "purpose"), fields, strict=True)
        )


def test_published_messages_have_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert topic.read(spark).isEmpty()
    for _ in range(2):
        topic.publish(spark.range(10, numPartitions=3).selectExpr("'{}' AS payload"))
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 20
    )


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.createDataFrame(
        [
            ('{"purpose": "é"}'.encode(), 2, 7, at()),
            (b"\xff", 2, 8, at()),
            (None, 2, 9, at()),
        ],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    expected = [
        (7, 2, at(), '{"purpose": "é"}'),
        (8, 2, at(), None),
        (9, 2, at(), None),
    ]
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == expected
