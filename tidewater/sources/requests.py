"""Paced fetch requests as a stream, and the streaming fetch that lands their responses.

The ``rate-micro-batch`` source emits ``rows_per_batch`` numbered requests per
micro-batch; with a processing-time trigger of one second per batch that is the
producer's pace, and the numbering continues across restarts from the
checkpoint. Each batch is fetched on executors and landed before anything
parses it, so a retried batch never needs to fetch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.landing import land_responses
from tidewater.sources.fetch import HttpTransport, fetch_responses
from tidewater.streaming.consumer import run_stream


def paced_requests(spark: SparkSession, url: str, run_id: int, rows_per_batch: int = 1) -> DataFrame:
    """A stream of requests (request_id, run_id, url), ``rows_per_batch`` per micro-batch."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return rate.select(
        F.col("value").alias("request_id"), F.lit(run_id).cast("long").alias("run_id"), F.lit(url).alias("url")
    )


def fetch_stream(
    requests: DataFrame,
    landing: str,
    checkpoint: str,
    transport=HttpTransport,
    trigger_seconds: float | None = 1.0,
    timeout_s: float = 300.0,
) -> None:
    """Fetch each micro-batch of requests on executors and land the responses.

    Runs for at most ``timeout_s`` (the producer's fetch window) and stops.
    ``trigger_seconds=None`` processes one batch (``availableNow``) and stops.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetched = fetch_responses(batch, transport, keep=["request_id", "run_id"])
        land_responses(fetched, landing)

    run_stream(requests, handle, checkpoint, trigger_seconds, timeout_s, stop_when_caught_up=False)
