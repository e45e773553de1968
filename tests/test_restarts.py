"""The consumer across arrivals and restarts, against the batch consumer."""

import os

from tidewater.plans import consumer
from tidewater.streaming.restarts import checkpoint_resume, skip_empty_batch

FIELDS = ["first_name", "last_name", "gender", "address", "post_code", "email", "username", "dob",
          "registered_date", "phone", "picture"]


def table(df):
    return {r["id"]: tuple(r[f] for f in FIELDS) for r in df.collect()}


def test_checkpoint_resume_equals_one_run(spark, small):
    assert table(checkpoint_resume(spark, small)) == table(consumer.consume_user_records(spark, small))


def test_empty_first_batch_is_skipped(spark, small):
    got = sorted(tuple(r) for r in skip_empty_batch(spark, small).collect())
    topic = spark.read.parquet(os.path.join(small, "topic_messages.parquet")).filter("topic = 'user_data'")
    users = topic.select("partition", "offset").distinct().count()
    assert got == [(0, True, 0), (1, False, users)]
