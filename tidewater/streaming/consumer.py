"""The consumer: topic -> parse -> ids -> keyed user table, per micro-batch.

:class:`ConsumerSink` is the batch handler. The batch job calls it once on the
whole topic; the streaming job passes it to ``foreachBatch``. Within a batch
the parsed rows are persisted once and then split into user rows, rejects and
metrics, so the JSON is parsed once per batch.

Failure model: a failed write raises, the batch is not committed and a restart
replays it. User rows are keyed by id (stable ids make the replay change
nothing), and reject and metrics tables drop replayed copies on read.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.messages import (
    conform_to_table,
    dedupe_positions,
    message_rejects,
    parse_records,
    resolve_ids,
    select_topic,
)
from tidewater.operators.metrics import partition_metrics
from tidewater.schemas import DEFAULT_TOPIC, TABLE_COLUMNS
from tidewater.sinks.logs import METRICS_SCHEMA, MetricsLog, RejectTable
from tidewater.sinks.user_table import UserTable

log = logging.getLogger(__name__)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


@dataclass
class ConsumerSink:
    """Batch handler of the consumer.

    Each batch is parsed and its ids resolved once; the result is persisted for a
    bounded micro-batch, or written under ``staging`` (a shared folder) when the
    batch is a whole table, so that memory never has to hold it and a lost
    executor costs a re-read, not a re-parse of everything.
    """

    table: UserTable
    rejects: RejectTable
    metrics: MetricsLog | None = None
    topic: str = DEFAULT_TOPIC
    id_mode: str = "stable"
    namespace: str | None = None
    on_corrupt: str = "keep"
    preview_rows: int = 0
    staging: str | None = None
    batches: list[dict] = field(default_factory=list)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch: skip it when empty, else upsert, route rejects and log metrics."""
        batch = select_topic(batch_df, self.topic)
        if batch.isEmpty():
            log.info("batch %s is empty", batch_id)
            self.batches.append({"batch_id": batch_id, "empty": True})
            return
        resolved = resolve_ids(parse_records(batch), self.id_mode, self.namespace)
        # Raw bytes are kept only where a reject needs them as payload.
        resolved = resolved.select(
            "topic", "partition", "offset", "timestamp", "corrupt", "id_status", *TABLE_COLUMNS,
            F.when(F.col("corrupt"), F.col("value")).alias("value"),
        )
        if self.staging is not None:
            # Parse once into the shared folder; the writes below read it back.
            where = f"{self.staging}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
            resolved.write.parquet(where)
            resolved = batch.sparkSession.read.parquet(where)
        else:
            resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.preview_rows > 0:
                preview(resolved, self.preview_rows)
            rows = resolved if self.on_corrupt == "keep" else resolved.filter(~F.col("corrupt"))
            self.table.write(conform_to_table(rows))
            self.rejects.append(message_rejects(resolved), batch_id)
            if self.metrics is not None:
                counts = partition_metrics(dedupe_positions(resolved), ["topic", "partition"])
                written = F.col("messages") - (F.col("corrupt") if self.on_corrupt == "reject" else F.lit(0))
                counts = counts.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("rows_written", written)
                # One row per topic partition: small enough to log from the driver, then write.
                collected = counts.select(*METRICS_SCHEMA.fieldNames()).collect()
                for m in collected:
                    log.info(
                        "batch %s %s[%s]: %s messages, %s corrupt, %s rows written, offsets %s-%s",
                        batch_id, m["topic"], m["partition"], m["messages"], m["corrupt"], m["rows_written"],
                        m["min_offset"], m["max_offset"],
                    )
                self.metrics.append(batch_df.sparkSession.createDataFrame(collected, METRICS_SCHEMA))
        finally:
            resolved.unpersist()
        log.info("finished batch %s", batch_id)
        self.batches.append({"batch_id": batch_id, "empty": False})


def preview(parsed: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """Up to ``n`` rows of a batch with full, untruncated cell text, printed when ``show``.

    Off by default in the consumer because rows hold personal data.
    """
    rows = parsed.select(*TABLE_COLUMNS).limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows


def consume_batch(messages: DataFrame, sink: ConsumerSink, batch_id: int = 0) -> DataFrame:
    """Run the consumer once over a set of messages and return the table's current rows.

    For a whole topic give the sink a ``staging`` folder; for very large backlogs
    prefer the stream runner with ``availableNow`` and a per-batch cap.
    """
    sink.table.ensure()
    sink.process_batch(messages, batch_id)
    return sink.table.current()


def committed_offsets(spark, progress: dict | None, topic: str) -> DataFrame:
    """(partition, committed) from a streaming query's progress, for the lag report.

    A Kafka source reports, per topic partition, the next offset to read after
    the batch; the last processed offset is one less. Other sources report no
    partitions, which gives no rows (nothing known as committed).
    """
    rows = []
    for source in (progress or {}).get("sources", []):
        end = source.get("endOffset")
        if isinstance(end, str):
            end = json.loads(end)
        if isinstance(end, dict) and isinstance(end.get(topic), dict):
            rows += [(int(p), int(o) - 1) for p, o in end[topic].items()]
    return spark.createDataFrame(rows, "partition INT, committed BIGINT")


def start_query(spark, writer):
    """Start a stream with its state in RocksDB, on disk, as exact deduplication can outgrow executor memory.

    Only Spark's default store is replaced; another one that the session names is kept.
    """
    named = spark.conf.get(STATE_STORE)
    if named != f"{STATE_PACKAGE}.HDFSBackedStateStoreProvider":
        return writer.start()
    spark.conf.set(STATE_STORE, f"{STATE_PACKAGE}.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, named)


def run_stream(
    stream: DataFrame,
    handler,
    checkpoint: str,
    trigger_seconds: float | None = 5.0,
    timeout_s: float | None = None,
    stop_when_caught_up: bool = True,
    query_name: str | None = None,
    partial: bool = False,
) -> dict | None:
    """Run ``handler`` on each micro-batch of ``stream`` with a checkpoint, then stop.

    ``trigger_seconds=None`` uses ``availableNow``: everything present at start is
    processed in bounded batches and the query stops by itself. Otherwise a
    processing-time trigger runs until the backlog is done (``stop_when_caught_up``)
    or ``timeout_s`` passes, which raises TimeoutError unless a ``partial`` result is wanted.
    The query is always stopped, and a batch failure raises.
    Returns the query's last progress (see :func:`committed_offsets`).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    query = start_query(stream.sparkSession, writer)
    try:
        if trigger_seconds is None:
            query.awaitTermination()
        elif not stop_when_caught_up:
            query.awaitTermination(timeout_s)
        else:
            # Wait for the backlog present now, but never longer than the run's time limit.
            caught_up = threading.Event()

            def wait_for_backlog() -> None:
                try:
                    query.processAllAvailable()
                except Exception:
                    log.info("stream %s ended while catching up", query.id)
                finally:
                    caught_up.set()

            threading.Thread(target=wait_for_backlog, daemon=True).start()
            if not caught_up.wait(timeout_s) and not partial:
                raise TimeoutError(f"the stream had not caught up after {timeout_s} s")
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query.lastProgress
