"""Column functions on hand-built rows, including the awkward ones."""

import json
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tidewater.functions.ids import canonical_id, id_status, stable_id
from tidewater.functions.text import is_iso_instant, normalize_email, utf8_text
from tidewater.operators.messages import parse_records
from tidewater.operators.responses import filter_responses, response_outcomes, unwrap_envelope
from tidewater.schemas import TOPIC_SCHEMA

CANON = "6b0e3c2a-91d4-4f7e-b3a8-5c9d2e71f0a4"

ID_CASES = [
    (CANON, CANON, "kept"),
    (CANON.upper(), CANON, "kept"),
    ("{" + CANON.upper() + "}", CANON, "kept"),
    ("urn:uuid:" + CANON, CANON, "kept"),
    (CANON.replace("-", ""), CANON, "kept"),
    ("6b0e-3c2a91d44f7e-b3a85c9d2e71f0a4", CANON, "kept"),
    ("0" * 32, "00000000-0000-0000-0000-000000000000", "kept"),
    (None, None, "missing"),
    ("", None, "missing"),
    ("0" * 31, None, "invalid"),
    ("0" * 33, None, "invalid"),
    ("g" + "0" * 31, None, "invalid"),
    ("URN:UUID:" + CANON, None, "invalid"),
    (CANON + "\n", None, "invalid"),
    (" " + CANON.replace("-", "")[:31], None, "invalid"),
    ("0x" + "0" * 30, None, "invalid"),
    ("+" + "0" * 31, None, "invalid"),
    ("_" + "0" * 31, None, "invalid"),
    ("not-a-uuid", None, "invalid"),
    ("12345", None, "invalid"),
]


def test_id_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "s STRING")
    got = df.select(canonical_id(F.col("s")).alias("id"), id_status(F.col("s")).alias("st")).collect()
    assert [(r["id"], r["st"]) for r in got] == [(c[1], c[2]) for c in ID_CASES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="0123456789abcdefABCDEF-{}urnid: x", max_size=45),
    st.uuids().map(str),
    st.uuids().map(lambda u: "{" + str(u).upper() + "}"),
    st.uuids().map(lambda u: "urn:uuid:" + u.hex),
), min_size=1, max_size=20))
def test_id_normalisation_agrees_with_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [(r[0], r[1]) for r in df.select(canonical_id(F.col("s")), id_status(F.col("s"))).collect()]
    assert got == [model.normalize_id(v) for v in values]


def test_canonical_ids_are_fixed_points(spark):
    ids = [str(uuid.uuid4()) for _ in range(20)]
    df = spark.createDataFrame([(i,) for i in ids], "s STRING")
    assert [r[0] for r in df.select(canonical_id(F.col("s"))).collect()] == ids


def test_stable_id_matches_model(spark):
    df = spark.createDataFrame([("user_data", p, o) for p in range(3) for o in (0, 1, 10**12)], "t STRING, p INT, o BIGINT")
    got = [r[0] for r in df.select(stable_id(F.col("t"), F.col("p"), F.col("o"))).collect()]
    assert got == [model.stable_id("user_data", p, o) for p in range(3) for o in (0, 1, 10**12)]
    assert got[0] == "387e5f38-afd3-35ae-880a-c89f2b26857c"


# Made-up message values for the parser, some deliberately corrupt.
MESSAGES = [
    b'{"post_code": 123, "gender": true, "address": {"street": "X", "number": 1}}',
    b'{"first_name": "a", "first_name": "b", "Email": "E", "nationality": "x"}',
    b'{"first_name": "Zo\xc3\xab \\"q\\" back\\\\slash", "email": "  A@B.example "}',
    b'{"first_name": "bad \xff byte"}',
    b"{}",
    b"not json",
    b'{"first_name": "trunc',
    b"42",
    b"null",
    b'[{"id": "x"}]',
    b"{'first_name': 'single quotes'}",
    b'{"post_code": 007}',
    b"",
    b"   ",
    None,
]


def messages_df(spark, values):
    data = [(None, v, "user_data", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def test_parse_matches_model(spark):
    got = parse_records(messages_df(spark, MESSAGES)).orderBy("offset").collect()
    for value, row in zip(MESSAGES, got):
        corrupt, rec = model.parse_value(value)
        assert row["corrupt"] == corrupt, value
        assert {k: row[k] for k in model.RECORD_KEYS} == rec, value


@settings(max_examples=25, deadline=None)
@given(st.lists(st.fixed_dictionaries({}, optional={
    k: st.one_of(st.none(), st.text(max_size=12), st.integers(-10**6, 10**6), st.booleans())
    for k in model.RECORD_KEYS + ["Email", "extra"]
}), min_size=1, max_size=10))
def test_encoded_records_parse_back(spark, records):
    values = [json.dumps(r, ensure_ascii=bool(i % 2)).encode() for i, r in enumerate(records)]
    got = parse_records(messages_df(spark, values)).orderBy("offset").collect()
    for value, row in zip(values, got):
        assert {k: row[k] for k in model.RECORD_KEYS} == model.parse_value(value)[1]


def test_utf8_text_replaces_bad_bytes(spark):
    values = [b"ok", b"\xff\xfe", b"caf\xc3\xa9", b"a\xe2\x82", b"", None]
    df = spark.createDataFrame([(v,) for v in values], "v BINARY")
    got = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in values]


def test_normalize_email(spark):
    values = ["  A@B.example ", "a@b.example\t", " X@Y.example", "", "   ", None, "É@b.example"]
    df = spark.createDataFrame([(v,) for v in values], "e STRING")
    got = [r[0] for r in df.select(normalize_email(F.col("e"))).collect()]
    want = [None if v is None or v.strip() == "" else v.strip().lower() for v in values]
    assert got == want


@pytest.mark.parametrize(
    "text,ok",
    [
        ("1990-03-04T05:06:07.000Z", True),
        ("1990-03-04T05:06:07Z", True),
        ("1990-03-04T05:06:07.123456789Z", True),
        ("2024-02-29T00:00:00Z", True),
        ("2023-02-29T00:00:00Z", False),
        ("1990-13-04T05:06:07Z", False),
        ("1990-03-04T24:00:00Z", False),
        ("1990-03-04T05:06:60Z", False),
        ("1990-03-04 05:06:07Z", False),
        ("1990-03-04T05:06:07", False),
        (" 1990-03-04T05:06:07Z", False),
        ("1990-03-04T05:06:07Z\n", False),
        ("", False),
    ],
)
def test_iso_instants(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t STRING").select(is_iso_instant(F.col("t"))).first()[0] is ok


# Made-up API responses, most of them broken in one way.
def profile(**over):
    p = {
        "gender": "female",
        "name": {"first": "Ada", "last": "Example"},
        "location": {"street": {"number": 12, "name": "Mill Road"}, "city": "Leeds", "state": "Yorkshire",
                     "country": "UK", "postcode": 10042},
        "email": "ada@example.com", "login": {"username": "ada12"},
        "dob": {"date": "1990-03-04T05:06:07.000Z"}, "registered": {"date": "2015-08-09T10:11:12.000Z"},
        "phone": "555-0100", "picture": {"medium": "https://example.com/img/12.jpg"},
    }
    p.update(over)
    return p


def test_response_outcomes_match_model(spark):
    ok = profile()
    no_email = profile()
    del no_email["email"]
    wrong_case = profile()
    wrong_case["Email"] = wrong_case.pop("email")
    null_parts = profile(location={"street": {"number": None, "name": "Mill Road"}, "city": None, "state": "Y",
                                    "country": "UK", "postcode": "007"}, phone=None)
    cases = [
        (200, json.dumps({"results": [ok]}), None),
        (None, None, "ConnectionError: refused"),
        (404, json.dumps({"results": [ok]}), None),
        (503, "", None),
        (200, "<html>", None),
        (200, json.dumps({"results": [ok]})[:40], None),
        (200, json.dumps({"info": {}}), None),
        (200, json.dumps({"results": []}), None),
        (200, json.dumps({"results": [None]}), None),
        (200, json.dumps({"results": [no_email]}), None),
        (200, json.dumps({"results": [wrong_case]}), None),
        (200, json.dumps({"results": [profile(location=None)]}), None),
        (200, json.dumps({"results": [profile(name="Ada Example")]}), None),
        (200, json.dumps({"results": [null_parts]}), None),
        (200, json.dumps({"results": [profile(name={"first": "Zoë \"q\" \\", "last": " E "}), ok]}), None),
        (200, json.dumps({"results": [profile(name={"first": "Zoë", "last": "E"})]}, ensure_ascii=False), None),
        (200, json.dumps([1, 2]), None),
    ]
    data = [(i, 1, None, 5, s, b, e) for i, (s, b, e) in enumerate(cases)]
    df = spark.createDataFrame(
        data, "request_id BIGINT, run_id BIGINT, fetched_at TIMESTAMP, elapsed_ms INT, status INT, body STRING, error STRING"
    )
    got = {r["request_id"]: r for r in response_outcomes(df).collect()}
    for i, (s, b, e) in enumerate(cases):
        reason, first = model.classify({"status": s, "body": b, "error": e})
        assert got[i]["reject_reason"] == reason, (i, b)
        if reason is None:
            want = model.flatten(first)
            assert tuple(got[i][f] for f in model.FIELDS) == tuple(want[f] for f in model.FIELDS)
            assert json.loads(got[i]["value"]) == want["value"]
            assert got[i]["post_code_is_number"] == want["post_code_is_number"]
    assert got[13]["address"] == "None Mill Road, None, Y, UK"
    assert got[13]["post_code"] == "007"


def test_bodies_are_read_as_strict_json(spark):
    # Made-up bodies: text after the value, a value that is no JSON, a repeated key, numbers by their text.
    body = json.dumps({"results": [profile()]})
    exact = body.replace("10042", "10042.0").replace('"number": 12', '"number": 12.50')
    twice = body.replace('"gender": "female"', '"gender": "male", "gender": "female"')
    cases = {0: body + " junk", 1: body.replace("10042", "NaN"), 2: twice, 3: exact, 4: '{"results": ["abc"]}', 5: "[1]", 6: "1,2"}
    df = spark.createDataFrame(
        [(i, 1, None, 5, 200, b, None) for i, b in cases.items()],
        "request_id BIGINT, run_id BIGINT, fetched_at TIMESTAMP, elapsed_ms INT, status INT, body STRING, error STRING",
    )
    assert {r["request_id"] for r in filter_responses(df).collect()} == {2, 3, 4, 5}
    got = {r["request_id"]: r for r in response_outcomes(df).collect()}
    assert got[0]["reject_reason"] == got[1]["reject_reason"] == "invalid_json"
    assert got[2]["gender"] == "female"
    assert (got[3]["post_code"], got[3]["address"].split()[0]) == ("10042.0", "12.50")
    assert {r["request_id"]: r["profile"] for r in unwrap_envelope(df).collect()}[4] == '"abc"'
