"""History, merging, removal and moving of user rows against plain-Python versions."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

import model
from conftest import rows
from tidewater.operators import people as operators
from tidewater.plans import consumer, people
from tidewater.schemas import TABLE_COLUMNS
from tidewater.sinks.keyed_store import KeyedStore
from tidewater.sources.tables import read_table
from tidewater.workspace import fresh_dir


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def fields(r):
    return tuple(r[f] for f in model.FIELDS)


def writes(spark, folder):
    """id -> its writes in table order, as (offset, partition, time, fields)."""
    found = defaultdict(list)
    for u in rows(read_table(spark, folder, "created_users")):
        found[u["id"]].append((-1, -1, u["written_at"], fields(u)))
    for m in map(model.resolve, model.positions(rows(read_table(spark, folder, "topic_messages")))):
        found[m["id"]].append((m["offset"], m["partition"], m["timestamp"], fields(m)))
    return {i: sorted(w, key=lambda x: x[:2]) for i, w in found.items()}


def test_profile_versions(spark, folder):
    want = {}
    for i, own in writes(spark, folder).items():
        versions = []
        for _, _, at, f in own:
            if versions and versions[-1][0] == f:
                versions[-1][1] += 1
            else:
                versions.append([f, 1, at])
        for n, (f, count, at) in enumerate(versions):
            want[i, n + 1] = (f, count, at, versions[n + 1][2] if n + 1 < len(versions) else None)
    got = {(r["id"], r["version"]): (fields(r), r["writes"], r["from_ts"], r["to_ts"]) for r in rows(people.user_profile_versions(spark, folder))}
    assert got == want


def test_versions_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(operators, "OFFSET_BLOCK", 3)
    monkeypatch.setattr(operators, "VERSION_BLOCK", 2)
    names = [None, None, "a", "a", "a", "b", "a", None, "c", "c", "d"]
    schema = "id STRING, at INT, partition INT, offset BIGINT, " + ", ".join(f"{f} STRING" for f in model.FIELDS)
    table = spark.createDataFrame([("x", n, 0, n, v, *[None] * 10) for n, v in enumerate(names)], schema)
    got = sorted((r["version"], r["first_name"], r["writes"], r["from_ts"], r["to_ts"]) for r in rows(operators.profile_versions(table)))
    assert got == [(1, None, 2, 0, 2), (2, "a", 3, 2, 5), (3, "b", 1, 5, 6), (4, "a", 1, 6, 7), (5, None, 1, 7, 8), (6, "c", 2, 8, 10), (7, "d", 1, 10, None)]


def test_versions_count_a_copied_message_once(spark):
    schema = "id STRING, at INT, partition INT, offset BIGINT, " + ", ".join(f"{f} STRING" for f in model.FIELDS)
    table = spark.createDataFrame([("x", at, p, o, v, *[None] * 10) for at, p, o, v in [
        (1, 0, 4, "a"), (1, 0, 4, "a"), (2, 1, 4, "a"), (3, 0, 5, "b"), (3, 0, 5, "b")]], schema)
    got = sorted((r["version"], r["first_name"], r["writes"], r["from_ts"], r["to_ts"]) for r in rows(operators.profile_versions(table)))
    assert got == [(1, "a", 2, 1, 3), (2, "b", 1, 3, None)]


def test_versions_shuffle_profiles_once(spark, small):
    """One shuffle for the writes and at most two for summaries of them, whatever else reuses their output."""
    versions = people.user_profile_versions(spark, small)
    versions.collect()
    plan = versions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert 1 <= len(shuffles) <= 3


def test_merged_people(spark, folder):
    persons = defaultdict(list)
    table = writes(spark, folder)
    for r in rows(consumer.identity_clusters(spark, folder)):
        persons[r["cluster_id"]].append((*table[r["id"]][-1][:3], r["id"], table[r["id"]][-1][3]))
    want = {}
    for person, own in persons.items():
        own.sort(key=lambda w: w[:4], reverse=True)
        want[person] = (*(next((w[4][k] for w in own if w[4][k] is not None), None) for k in range(11)), len(own))
    assert {r["id"]: (*fields(r), r["members"]) for r in rows(people.merge_duplicate_people(spark, folder))} == want


def test_keyed_store_keeps_the_latest_time(spark, folder):
    want = {}
    for i, own in writes(spark, folder).items():
        winner = max(own, key=lambda w: (w[2], w[0], w[1]))
        want[i] = (winner[3], winner[2])
    assert {r["id"]: (fields(r), r["written_at"]) for r in rows(people.migrate_users_to_keyed_store(spark, folder))} == want


def test_store_is_made_through_its_catalog(spark):
    """Spark's own catalog stands in for a store's; it keeps every write, and takes the key as a partition."""
    place = fresh_dir(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS keyed_by_catalog LOCATION '{place}'")
    store = KeyedStore(spark, "keyed_by_catalog", place.rsplit("-", 1)[-1], catalog="spark_catalog",
                       keyspace_properties={"replication_factor": "3"}, table_properties={"comment on": "a user's row"})
    store.ensure().ensure()
    assert [c.name for c in spark.catalog.listColumns(store.name) if c.isPartition] == ["id"]
    assert spark.sql(f"SHOW TBLPROPERTIES {store.name} ('comment on')").first()["value"] == "a user's row"
    row = lambda i, name, day: (i, name, *[None] * 10, datetime(2026, 1, day), 0, day)
    schema = ", ".join(f"{c} string" for c in TABLE_COLUMNS) + ", at timestamp, partition int, offset long"
    for own in ([row("a", "new", 3), row("b", "only", 1)], [row("a", "old", 2)]):
        store.write(spark.createDataFrame(own, schema))
        store.ensure()
    assert {(r["id"], r["first_name"], r["written_at"].day) for r in rows(store.read())} == {("a", "new", 3), ("b", "only", 1)}


def test_rekeyed_topic_gives_the_same_table(spark, folder):
    got = rows(people.topic_rekey(spark, folder))
    assert len({(r["partition"], r["offset"]) for r in got}) == len(got)
    home, last = {}, {}
    for r in sorted(got, key=lambda r: (r["source_offset"], r["source_partition"])):
        assert home.setdefault(r["key"], r["partition"]) == r["partition"]
        assert r["offset"] > last.get(r["key"], (-1,))[0]
        last[r["key"]] = (r["offset"], json.loads(r["value"]))
    assert {i: fields(v) for i, (_, v) in last.items()} == {r["id"]: fields(r) for r in rows(consumer.consume_user_records(spark, folder))}


def test_erased_person_leaves_no_trace(spark, folder, monkeypatch):
    email = "qa.profile@mail.example"
    made = []
    monkeypatch.setattr(people, "fresh_dir", lambda *a, make=people.fresh_dir: made.append(make(*a)) or made[-1])
    got = {(r["store"], r["id"], r["partition"], r["position"]) for r in rows(people.erase_person(spark, folder, email))}
    users = rows(read_table(spark, folder, "created_users"))
    messages = [model.resolve(m) for m in model.positions(rows(read_table(spark, folder, "topic_messages")))]
    ids = {r["id"] for r in users + messages if (r["email"] or "").strip().lower() == email}
    want = {("users", i, None, None) for i in ids}
    want |= {("messages", m["id"], m["partition"], m["offset"]) for m in messages if m["id"] in ids}
    want |= {("responses", None, None, r["request_id"]) for r in rows(read_table(spark, folder, "api_responses")) if email in (r["body"] or "").lower()}
    assert got == want
    assert read_table(spark, made[0], "created_users").count() == sum(u["id"] not in ids for u in users)
    assert people.erase_person(spark, made[0], email).count() == 0
