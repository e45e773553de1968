"""The consumer jobs against the plain-Python model, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

import model
from conftest import rows
from tidewater.operators.messages import parse_records, user_rows
from tidewater.plans import consumer, inputs, messages
from tidewater.sources.tables import read_table


def topic_rows(spark, folder):
    return rows(read_table(spark, folder, "topic_messages"))


def model_resolved(spark, folder):
    return [model.resolve(m) for m in model.positions(topic_rows(spark, folder))]


def as_table(df):
    return {r["id"]: tuple(r[f] for f in model.FIELDS) for r in rows(df)}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_json_parse_matches_model(spark, folder):
    got = {(r["partition"], r["offset"]): r for r in rows(messages.json_parse(spark, folder))}
    want = model.positions(topic_rows(spark, folder))
    assert len(got) == len(want)
    for m in want:
        corrupt, rec = model.parse_value(m["value"])
        g = got[(m["partition"], m["offset"])]
        assert g["corrupt"] == corrupt, m["value"]
        assert {k: g[k] for k in model.RECORD_KEYS} == rec, m["value"]


def test_id_assign_matches_model(spark, folder):
    got = {(r["partition"], r["offset"]): (r["id"], r["id_status"]) for r in rows(messages.id_assign(spark, folder))}
    want = {(r["partition"], r["offset"]): (r["id"], r["id_status"]) for r in model_resolved(spark, folder)}
    assert got == want


def test_consume_user_records_matches_model(spark, folder):
    got = consumer.consume_user_records(spark, folder)
    assert got.columns == ["id"] + model.FIELDS
    table = as_table(got)
    assert len(table) == got.count()
    assert table == model.current_rows(model_resolved(spark, folder))


def test_rejecting_corrupt_drops_one_row_per_corrupt_position(spark, folder):
    resolved = model_resolved(spark, folder)
    want = model.current_rows([r for r in resolved if not r["corrupt"]])
    assert as_table(consumer.consume_rejecting_corrupt(spark, folder)) == want


def test_random_ids_keep_kept_ids_and_give_one_row_per_other_position(spark, folder):
    resolved = model_resolved(spark, folder)
    got = rows(consumer.consume_random_ids(spark, folder))
    kept = {r["id"] for r in resolved if r["id_status"] == "kept"}
    others = sum(1 for r in resolved if r["id_status"] != "kept")
    assert len(got) == len(kept) + others
    assert len({r["id"] for r in got}) == len(got)
    assert all(len(r["id"]) == 36 and r["id"] == r["id"].lower() for r in got)


def test_merge_into_existing_table(spark, folder):
    seed = rows(read_table(spark, folder, "created_users"))
    want = model.current_rows(model_resolved(spark, folder), seed)
    assert as_table(consumer.merge_users_into_table(spark, folder)) == want


def test_table_upsert_is_idempotent_under_rewrites(spark, small):
    from tidewater.operators.messages import user_rows
    from tidewater.plans import inputs

    sink = consumer.new_sink(spark, "test-upsert")
    sink.table.ensure()
    conformed = user_rows(inputs.messages(spark, small))
    sink.table.write(conformed)
    first = as_table(sink.table.current())
    halves = conformed.randomSplit([0.5, 0.5], seed=7)
    sink.table.write(halves[1])
    sink.table.write(halves[0])
    assert as_table(sink.table.current()) == first


def test_table_ensure_keeps_existing_rows(spark, small):
    got = as_table(consumer.table_ensure(spark, small))
    want = {r["id"]: tuple(r[f] for f in model.FIELDS) for r in rows(read_table(spark, small, "created_users"))}
    assert got == want


def test_full_replay_changes_nothing(spark, small):
    assert as_table(consumer.full_topic_replay(spark, small)) == model.current_rows(model_resolved(spark, small))


def test_json_export_round_trips(spark, small):
    import json

    exported = rows(consumer.users_json_export(spark, small))
    table = model.current_rows(model_resolved(spark, small))
    assert len(exported) == len(table)
    for r in exported:
        obj = json.loads(r["json"])
        assert set(obj) == set(model.RECORD_KEYS)
        assert tuple(obj[f] for f in model.FIELDS) == table[r["id"]]


def test_stable_id_example():
    assert model.stable_id("user_data", 0, 0) == "387e5f38-afd3-35ae-880a-c89f2b26857c"


def test_hot_id_is_one_row(spark, medium):
    hot = "6b0e3c2a-91d4-4f7e-b3a8-5c9d2e71f0a4"
    got = consumer.consume_user_records(spark, medium).filter(F.col("id") == hot).count()
    assert got == 1


def test_consume_user_records_matches_model_at_larger_scale(spark, medium):
    assert as_table(consumer.consume_user_records(spark, medium)) == model.current_rows(model_resolved(spark, medium))


def test_compaction_keeps_current_rows(spark, small):
    seed = rows(read_table(spark, small, "created_users"))
    want = model.current_rows(model_resolved(spark, small), seed)
    assert as_table(consumer.user_table_compaction(spark, small)) == want


def test_catalog_view_is_the_keyed_table(spark, small):
    sink = consumer.new_sink(spark, "test-view")
    sink.table.ensure()
    from tidewater.operators.messages import user_rows
    from tidewater.plans import inputs

    sink.table.write(user_rows(inputs.messages(spark, small)))
    view = spark.table(sink.table.qualified_name)
    assert view.columns == ["id"] + model.FIELDS
    assert as_table(view) == as_table(sink.table.current())
    sink.table.ensure()
    assert spark.table(sink.table.qualified_name).count() == view.count()


def test_upsert_ignores_batch_split_and_order(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tidewater.operators.upsert import latest_per_key

    rows_strategy = st.lists(
        st.tuples(st.sampled_from("abcd"), st.integers(0, 3), st.integers(0, 30), st.one_of(st.none(), st.text(max_size=3))),
        min_size=1, max_size=25, unique_by=lambda r: (r[1], r[2]),
    )

    @settings(max_examples=15, deadline=None)
    @given(rows_strategy, st.integers(1, 4), st.randoms(use_true_random=False))
    def check(data, batches, rnd):
        expected = {}
        for key, p, o, v in data:
            if key not in expected or (o, p) > expected[key][0]:
                expected[key] = ((o, p), v)
        shuffled = list(data)
        rnd.shuffle(shuffled)
        # Reduce each batch, as the table writer does, then reduce the union again.
        parts = [shuffled[i::batches] for i in range(batches)]
        reduced = []
        for part in parts:
            if part:
                df = spark.createDataFrame(part, "id STRING, partition INT, offset BIGINT, v STRING")
                reduced += latest_per_key(df, columns=["v"], keep_order=True).collect()
        df = spark.createDataFrame([(r["id"], r["partition"], r["offset"], r["v"]) for r in reduced],
                                   "id STRING, partition INT, offset BIGINT, v STRING")
        got = {r["id"]: r["v"] for r in latest_per_key(df, columns=["v"]).collect()}
        assert got == {k: v[1] for k, v in expected.items()}

    check()


def test_table_ddl_failure_fails_the_job(spark):
    import pytest

    from tidewater.sinks.user_table import UserTable

    with pytest.raises(Exception):
        UserTable(spark, "/nonexistent/users", name="users", namespace="bad`namespace").ensure()


def test_value_decode_matches_python(spark, folder):
    got = {(r["partition"], r["offset"]): r["text"] for r in rows(messages.value_decode(spark, folder))}
    want = {
        (m["partition"], m["offset"]): None if m["value"] is None else bytes(m["value"]).decode("utf-8", "replace")
        for m in model.positions(topic_rows(spark, folder))
    }
    assert got == want


@pytest.mark.parametrize("value,corrupt", [
    ('{"first_name":"a"}', False), ('{"first_name":"a"} junk', True), ('{"post_code": NaN}', True), ("{}", False), ("{},{}", True),
    ("[{}]", True), ("null", True), ("3", True), ("", True), (" ", True), ("{'first_name':'a'}", True), ('{"a":1,"a":2}', False),
    (' {"first_name":"a"}\n', False), ('{"first_name":"a"', True), ('{"first_name":"a"}]', True), (None, True),
])
def test_only_a_single_json_object_is_a_record(spark, value, corrupt):
    """Made-up values, valid and corrupt."""
    row = spark.createDataFrame([(None if value is None else value.encode(),)], "value binary")
    got = parse_records(row).first()
    assert got.corrupt == corrupt
    if value and "first_name" in value and not corrupt:
        assert got.first_name == "a"


def test_sql_users_see_writes_after_a_compaction(spark, small):
    from tidewater.plans import inputs

    table = consumer.new_sink(spark, "test-compaction").table.ensure()
    table.seed(inputs.existing_users(spark, small))
    compacted = table.compact(table.location + "-compacted")
    compacted.write(spark.createDataFrame([("new", 0, 1, *["x"] * 11)], "id STRING, partition INT, offset BIGINT, " + ", ".join(f"{f} STRING" for f in model.FIELDS)))
    assert as_table(spark.table(compacted.qualified_name)) == as_table(compacted.current())


def test_a_table_of_this_name_elsewhere_is_refused(spark):
    from tidewater.plans.consumer import new_sink
    from tidewater.sinks.user_table import UserTable, same_place

    table = new_sink(spark, "test-elsewhere").table.ensure()
    table.ensure()
    with pytest.raises(ValueError, match="lies in"):
        UserTable(spark, table.location + "-other", table.name, table.namespace, table.namespace_location).ensure()
    assert same_place("file:/tables/users", "file:///tables/users/") and same_place("file:/tables/users", "users")
    assert not same_place("hdfs://store/tables/users", "/other/tables/users")


def test_bucketed_table_is_read_without_a_shuffle(spark, odd):
    sink = consumer.new_sink(spark, "test-buckets", buckets=4)
    table = sink.table.ensure()
    table.seed(inputs.existing_users(spark, odd))
    topic = inputs.messages(spark, odd)
    for part in (topic.filter("offset % 2 = 0"), topic, topic.filter("offset % 3 = 0")):
        sink.process_batch(part, 0)
    want = {tuple(r) for r in consumer.merge_users_into_table(spark, odd).collect()}
    for held in (table, table.compact(f"{table.location}-compacted")):
        current = held.current()
        assert {tuple(r) for r in current.collect()} == want
        assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in spark.table(held.qualified_name).collect()} == want
    table.compact(f"{table.location}-again").write(user_rows(topic.limit(5)))
