"""The producer jobs against the plain-Python model, on the small and the odd tables."""

import json

import pytest
from pyspark.sql import functions as F

import model
from conftest import rows
from tidewater.plans import producer
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def logged(spark, folder):
    seen = {}
    for r in rows(read_table(spark, folder, "api_responses")):
        seen.setdefault(r["request_id"], r)
    return seen


def expected_records(spark, folder):
    out = {}
    for rid, r in logged(spark, folder).items():
        reason, first = model.classify(r)
        if reason is None:
            out[rid] = model.flatten(first)
    return out


def test_produce_user_records_matches_model(spark, folder):
    want = expected_records(spark, folder)
    got = {r["request_id"]: r for r in rows(producer.produce_user_records(spark, folder))}
    assert set(got) == set(want)
    for rid, rec in want.items():
        g = got[rid]
        assert tuple(g[f] for f in model.FIELDS) == tuple(rec[f] for f in model.FIELDS), rid
        assert json.loads(g["value"]) == rec["value"], rid


def test_reject_reasons_match_model(spark, folder):
    want = {}
    for rid, r in logged(spark, folder).items():
        reason, _ = model.classify(r)
        if reason is not None:
            want[rid] = reason
    got = {
        r["position"]: r["reject_reason"]
        for r in rows(producer.reject_routing(spark, folder))
        if r["source"] == "response"
    }
    assert got == want


def test_message_rejects_are_the_corrupt_positions(spark, folder):
    topic = rows(read_table(spark, folder, "topic_messages"))
    want = {(m["partition"], m["offset"]) for m in model.positions(topic) if model.parse_value(m["value"])[0]}
    got = {(r["partition"], r["position"]) for r in rows(producer.reject_routing(spark, folder)) if r["source"] == "message"}
    assert got == want


def test_profile_flatten_and_postcode_type(spark, folder):
    want = expected_records(spark, folder)
    got = {r["request_id"]: r for r in rows(producer.profile_flatten(spark, folder))}
    assert {k: v["post_code_is_number"] for k, v in got.items()} == {
        k: v["post_code_is_number"] for k, v in want.items()
    }


def test_json_encode_round_trips(spark, folder):
    want = expected_records(spark, folder)
    got = {r["request_id"]: json.loads(bytes(r["value"]).decode("utf-8")) for r in rows(producer.json_encode(spark, folder))}
    assert got == {k: v["value"] for k, v in want.items()}


def test_required_fields_lists_missing_paths_in_order(spark, folder):
    want = {}
    for rid, r in logged(spark, folder).items():
        reason, first = model.classify(r)
        if reason in (None, "missing_field"):
            want[rid] = [p for p in model.REQUIRED if not model._present(first, p)]
    got = {r["request_id"]: r["missing"] for r in rows(producer.required_fields(spark, folder))}
    assert got == want


def test_response_filter_keeps_json_bodies(spark, folder):
    want = set()
    for rid, r in logged(spark, folder).items():
        if r["error"] is None and not (r["status"] is not None and 400 <= r["status"] <= 599):
            try:
                json.loads(r["body"])
                want.add(rid)
            except (TypeError, ValueError):
                pass
    assert {r["request_id"] for r in rows(producer.response_filter(spark, folder))} == want


def test_end_to_end_rows_equal_flattened_records(spark, small):
    want = sorted(tuple(r[f] for f in model.FIELDS) for r in expected_records(spark, small).values())
    got = rows(producer.ingest_responses_to_users(spark, small))
    assert len({r["id"] for r in got}) == len(got)
    assert sorted(tuple(r[f] for f in model.FIELDS) for r in got) == want


def test_topic_publish_positions_are_unique(spark, small):
    got = rows(producer.topic_publish(spark, small))
    assert len({(r["partition"], r["offset"]) for r in got}) == len(got)
    assert {r["request_id"] for r in got} == set(expected_records(spark, small))


def test_landing_is_idempotent(spark, small):
    from tidewater.plans import inputs
    from tidewater.sinks.landing import land_responses
    from tidewater.workspace import fresh_dir

    where = fresh_dir(spark, "test-landing")
    first = land_responses(inputs.responses(spark, small), where).count()
    again = land_responses(inputs.responses(spark, small), where).count()
    assert first == again == len(logged(spark, small))


def test_finding_a_request_skips_most_landed_rows(spark):
    from tidewater.schemas import RESPONSE_SCHEMA
    from tidewater.sinks.landing import land_responses, landed_requests
    from tidewater.workspace import fresh_dir

    where = fresh_dir(spark, "test-find")
    for part in range(8):  # eight files whose ids cover the same range
        ids = spark.range(part, 40_000, 8).select(F.col("id").alias("request_id"))
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA if f.name != "request_id"]
        land_responses(ids.select("request_id", *empty).coalesce(1), where)
    found = landed_requests(spark, where, [20_003])
    assert [r["request_id"] for r in rows(found)] == [20_003]
    plan = found._jdf.queryExecution().executedPlan()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() < 20_000
    many = [*range(0, 40_000, 1_111), 5, 5, 99_999]
    assert sorted(r["request_id"] for r in rows(landed_requests(spark, where, many))) == sorted(set(many) - {99_999})
    assert landed_requests(spark, where, []).count() == 0


def test_produce_user_records_at_larger_scale(spark, medium):
    want = expected_records(spark, medium)
    got = {r["request_id"]: tuple(r[f] for f in model.FIELDS) for r in rows(producer.produce_user_records(spark, medium))}
    assert got == {k: tuple(v[f] for f in model.FIELDS) for k, v in want.items()}


def test_publish_offsets_are_unique_and_continue(spark, small):
    from collections import defaultdict

    from tidewater.sinks.topic import publish
    from tidewater.workspace import fresh_dir

    root = fresh_dir(spark, "test-publish")
    records = spark.createDataFrame([(i, f'{{"n": {i}}}') for i in range(50)], "request_id BIGINT, value STRING")
    records.repartition(5).write.parquet(f"{root}/records")
    staged = spark.read.parquet(f"{root}/records")
    first = rows(publish(staged, topic_path=f"{root}/topic", delivery_log=f"{root}/log1", partitions=3))
    second = rows(publish(staged, topic_path=f"{root}/topic", delivery_log=f"{root}/log2", partitions=3))
    places = [defaultdict(list), defaultdict(list)]
    for run, found in zip(places, (first, second)):
        for r in found:
            run[r["partition"]].append(r["offset"])
    assert set(places[0]) == set(places[1]) == {0, 1, 2}
    for part, offsets in places[0].items():
        assert 0 <= min(offsets) and max(offsets) < min(places[1][part])
    topic = rows(spark.read.parquet(f"{root}/topic"))
    assert len(topic) == 100 and len({(t["partition"], t["offset"]) for t in topic}) == 100


def test_pauses_between_requests(spark, folder):
    from datetime import timedelta

    starts = {r["run_id"]: r["started_at"] for r in rows(read_table(spark, folder, "producer_runs"))}
    want, arrived = {}, {}
    for r in sorted(logged(spark, folder).values(), key=lambda r: (r["fetched_at"], r["request_id"])):
        since = lambda t: None if t is None else round((r["fetched_at"] - t).total_seconds(), 6)
        want[r["request_id"]] = (since(starts.get(r["run_id"])), since(arrived.get(r["run_id"])))
        arrived[r["run_id"]] = r["fetched_at"] + timedelta(milliseconds=r["elapsed_ms"] or 0)
    rounded = lambda x: None if x is None else round(x, 6)
    assert {r["request_id"]: (rounded(r["after_start_s"]), rounded(r["pause_s"])) for r in rows(producer.paced_ingest(spark, folder))} == want


def test_repeated_keys_and_number_spelling(spark):
    """Made-up bodies: every column of a row takes a repeated key's last value, and numbers keep their spelling."""
    from tidewater.operators.responses import flatten_profiles, response_outcomes, unwrap_envelope
    from tidewater.schemas import RESPONSE_SCHEMA

    profile = {"gender": "x", "name": {"first": "a", "last": "b"}, "location": {"street": {"number": 1, "name": "s"}, "city": "c", "state": "d", "country": "e",
               "postcode": "P"}, "email": "m", "login": {"username": "u"}, "dob": {"date": "t"}, "registered": {"date": "t"}, "phone": "1", "picture": {"medium": "p"}}
    body = json.dumps({"results": [profile]})
    bodies = [body.replace('"P"', code) for code in ("1.50", "1e3", '"x", "postcode": 3.50', '3.5, "postcode": "x"')]
    bodies.append(body[:-1] + ', "results": [{"second": 1.5}, 2, 3]}')
    table = spark.createDataFrame([(i, 1, None, 5, 200, b, None) for i, b in enumerate(bodies)], RESPONSE_SCHEMA)
    flat = {r["request_id"]: r for r in rows(flatten_profiles(response_outcomes(table)))}
    assert {i: (r["post_code"], r["post_code_is_number"], json.loads(r["value"])["post_code"]) for i, r in flat.items()} == {
        0: ("1.50", True, 1.5), 1: ("1e3", True, 1000), 2: ("3.50", True, 3.5), 3: ("x", False, "x")}
    unwrapped = {r["request_id"]: r for r in rows(unwrap_envelope(table))}
    assert (unwrapped[4]["profile"], unwrapped[4]["n_results"]) == ('{"second":1.5}', 3)
    assert unwrapped[0]["n_results"] == 1


def test_api_fetch_replays_logged_answers(spark, small):
    got = {r["request_id"]: r for r in rows(producer.api_fetch(spark, small))}
    want = logged(spark, small)
    assert set(got) == set(want)
    for rid, r in want.items():
        assert (got[rid]["status"], got[rid]["body"], got[rid]["error"]) == (
            (None, None, r["error"]) if r["error"] is not None else (r["status"], r["body"], None)
        )


def test_api_fetch_turns_transport_errors_into_rows(spark):
    from tidewater.sources.fetch import HttpTransport, fetch_responses

    # An unsupported URL scheme fails inside the transport without touching the network.
    requests = spark.createDataFrame([(i, f"unsupported://host/{i}") for i in range(5)], "request_id BIGINT, url STRING")
    got = rows(fetch_responses(requests, HttpTransport))
    assert len(got) == 5
    assert all(r["error"] and r["status"] is None and r["elapsed_ms"] is None for r in got)


def test_every_fetched_request_has_one_outcome(spark, small):
    want = {rid: model.classify(r)[0] or "published" for rid, r in logged(spark, small).items()}
    got = rows(producer.fetch_and_publish(spark, small))
    assert len(got) == len(want) and {r["request_id"]: r["outcome"] for r in got} == want
    assert all((r["topic"] == "user_data" and r["offset"] is not None) == (r["outcome"] == "published") for r in got)


def test_broker_gets_its_format_and_options(spark, small, monkeypatch):
    from pyspark.sql import DataFrameWriter

    seen = {}
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **o: seen.update(o) or self)
    # No connector is installed here, so the send fails; the run still accounts for every request.
    got = rows(producer.fetch_and_publish(spark, small, topic="people", broker="kafka", options={"kafka.bootstrap.servers": "broker.example:9092"}))
    assert seen["topic"] == "people" and seen["kafka.bootstrap.servers"] == "broker.example:9092" and seen["kafka.acks"] == "all"
    assert int(seen["kafka.delivery.timeout.ms"]) <= 10_000 and seen["kafka.retries"] == "3"
    assert {r["request_id"] for r in got if r["outcome"] == "send_failed"} == set(expected_records(spark, small))


def test_each_record_has_its_own_delivery(spark, small, monkeypatch):
    """A folder stands in for the broker. It loses every seventh record, has every fifth twice, and then reports a failure."""
    from pyspark.sql import DataFrameWriter
    from pyspark.sql import functions as F

    from tidewater.sinks import topic
    from tidewater.workspace import fresh_dir

    root = fresh_dir(spark, "test-broker")
    other_run = [("run", bytearray(b"an earlier run")), ("request_id", bytearray(b"1"))]
    headers = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
    save = DataFrameWriter.save

    def send(writer, *args, **kwargs):
        if writer._df.columns != ["key", "value", "headers"]:
            return save(writer, *args, **kwargs)
        request = F.decode(F.map_from_entries("headers")["request_id"], "UTF-8").cast("long")
        kept = writer._df.withColumn("request", request).filter("request % 7 != 0")
        kept.union(kept.filter("request % 5 = 0")).withColumns({"partition": F.lit(3), "offset": F.monotonically_increasing_id()}).write.parquet(f"{root}/topic")
        raise RuntimeError("some records were not acknowledged")

    def read(session, name, fmt, options, since):
        assert (name, fmt, options) == ("people", "stand-in", {"server": "x"})
        earlier = session.createDataFrame([(3, -1, other_run)], f"partition INT, offset BIGINT, {headers}")
        return session.read.parquet(f"{root}/topic").select("partition", "offset", "headers").unionByName(earlier)

    monkeypatch.setattr(DataFrameWriter, "format", lambda w, f, make=DataFrameWriter.format: w if f == "stand-in" else make(w, f))
    monkeypatch.setattr(DataFrameWriter, "save", send)
    monkeypatch.setattr(topic, "read_since", read)
    got = {r["request_id"]: r for r in rows(producer.fetch_and_publish(spark, small, topic="people", broker="stand-in", options={"server": "x"}))}
    assert got.keys() == logged(spark, small).keys()
    first = {r["request"]: r["least"] for r in rows(spark.read.parquet(f"{root}/topic").groupBy("request").agg(F.min("offset").alias("least")))}
    for request, record in expected_records(spark, small).items():
        r = got[request]
        want = ("send_failed", None, None, None) if request % 7 == 0 else ("published", "people", 3, first[request])
        assert (r["outcome"], r["topic"], r["partition"], r["offset"]) == want
        assert json.loads(r["value"]) == record["value"]
