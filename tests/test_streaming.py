"""Streaming jobs equal their batch forms; restarts resume from the checkpoint."""

import time

import pytest
from pyspark.sql import functions as F

import model
from conftest import rows
from tidewater.plans import consumer, messages
from tidewater.sources.tables import read_table
from tidewater.sources.topic import read_topic_stream
from tidewater.streaming.consumer import run_stream
from tidewater.workspace import fresh_dir


def table(df):
    return {r["id"]: tuple(r[f] for f in model.FIELDS) for r in rows(df)}


def test_restart_resumes_and_replayed_batch_changes_nothing(spark, small):
    sink = consumer.new_sink(spark, "test-restart")
    sink.table.ensure()
    root = fresh_dir(spark, "test-restart-src")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    topic = read_table(spark, small, "topic_messages")
    topic.filter(F.col("offset") <= 40).coalesce(1).write.parquet(source)
    run_stream(read_topic_stream(spark, source, max_per_trigger=1), sink.process_batch, checkpoint, None)
    first_batches = len(sink.batches)
    topic.filter(F.col("offset") > 40).coalesce(1).write.mode("append").parquet(source)

    def crash_after_write(batch, batch_id):
        sink.process_batch(batch, batch_id)
        raise RuntimeError("stopped after the write, before the commit")

    try:
        run_stream(read_topic_stream(spark, source, max_per_trigger=1), crash_after_write, checkpoint, None)
    except Exception:
        pass
    run_stream(read_topic_stream(spark, source, max_per_trigger=1), sink.process_batch, checkpoint, None)
    assert first_batches == 1
    assert [b["batch_id"] for b in sink.batches] == [0, 1, 1]
    assert table(sink.table.current()) == table(consumer.consume_user_records(spark, small))


def test_empty_batch_writes_nothing(spark, small):
    sink = consumer.new_sink(spark, "test-empty")
    sink.table.ensure()
    empty = read_table(spark, small, "topic_messages").filter(F.lit(False))
    sink.process_batch(empty, 0)
    assert sink.batches == [{"batch_id": 0, "empty": True}]
    assert sink.table.current().count() == 0


def test_paced_requests_feed_the_fetcher_and_land(spark):
    from tidewater.sinks.landing import read_landed
    from tidewater.sources.requests import fetch_stream, paced_requests

    root = fresh_dir(spark, "test-paced")
    # An unsupported URL scheme fails inside the transport without touching the network.
    for _ in range(2):
        fetch_stream(paced_requests(spark, "unsupported://api/", run_id=7, rows_per_batch=3),
                     f"{root}/landing", f"{root}/checkpoint", trigger_seconds=None)
    landed = rows(read_landed(spark, f"{root}/landing"))
    assert sorted(r["request_id"] for r in landed) == list(range(6))
    assert all(r["error"] and r["run_id"] == 7 for r in landed)


def test_failed_table_write_fails_the_batch(spark, small):
    import pytest

    from tidewater.sinks.logs import RejectTable
    from tidewater.sinks.user_table import UserTable
    from tidewater.streaming.consumer import ConsumerSink

    root = fresh_dir(spark, "test-fail")
    spark.createDataFrame([("x",)], "v STRING").coalesce(1).write.text(f"{root}/blocker")
    blocker = [f for f in spark.sparkContext.wholeTextFiles(f"{root}/blocker").keys().collect()][0]
    # The table location is an existing file, so every write to it fails.
    sink = ConsumerSink(UserTable(spark, blocker + "/users", name="failing", namespace="test_fail"),
                        RejectTable(spark, f"{root}/rejects"))
    with pytest.raises(Exception):
        sink.process_batch(read_table(spark, small, "topic_messages"), 0)
    assert sink.batches == []


def test_kafka_paths_fail_loudly_without_the_connector(spark):
    import pytest

    from tidewater.sinks.topic import publish
    from tidewater.sources.topic import read_topic, read_topic_stream

    options = {"kafka.bootstrap.servers": "broker:29092"}
    for attempt in (
        lambda: read_topic(spark, None, fmt="kafka", options=options).count(),
        lambda: read_topic_stream(spark, None, fmt="kafka", options=options),
        lambda: publish(spark.createDataFrame([(1, "{}")], "request_id BIGINT, value STRING"), fmt="kafka", options=options),
    ):
        with pytest.raises(Exception, match="(?i)kafka"):
            attempt()


def test_committed_offsets_from_progress(spark, small):
    from tidewater.streaming.consumer import committed_offsets

    # A made-up progress report in the shape a Kafka source gives.
    progress = {"sources": [{"description": "KafkaV2[Subscribe[user_data]]",
                             "endOffset": '{"user_data": {"0": 11, "1": 1000000000}}'}]}
    committed = committed_offsets(spark, progress, "user_data")
    assert sorted(tuple(r) for r in committed.collect()) == [(0, 10), (1, 999999999)]
    lag = {r["partition"]: r["committed"] for r in rows(messages.consumer_lag_report(spark, small, committed))}
    assert lag[0] == 10 and lag[1] == 999999999
    assert committed_offsets(spark, {"sources": [{"endOffset": {"logOffset": 0}}]}, "user_data").count() == 0


def test_messages_are_not_sorted_where_they_are_read(spark):
    """Only after the shuffle, or a task would hold all keys and values of its part of the topic to find copies."""
    from tidewater.operators.messages import dedupe_positions

    topic = spark.range(10).selectExpr("string(id % 2) AS topic", "int(id % 4) AS partition", "id AS offset", "binary(string(id)) AS value")
    plan = dedupe_positions(topic)._jdf.queryExecution().executedPlan().toString()
    above, exchange, below = plan.partition("Exchange hashpartitioning")
    assert "Sort" in above and exchange and "Sort" not in below
