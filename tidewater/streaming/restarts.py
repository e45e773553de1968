"""The streaming consumer across arrivals: a stop and a crash between two parts of a topic, and an empty first batch.

Each arrival is written to the source folder in parallel, then the consumer runs
on what is new there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.consumer import new_sink
from tidewater.schemas import DEFAULT_TOPIC
from tidewater.sources.tables import read_topic_table
from tidewater.sources.topic import read_topic_stream
from tidewater.streaming.consumer import run_stream
from tidewater.streaming.jobs import BATCH_BYTES


class SimulatedCrash(RuntimeError):
    """Raised after a batch has written, before Spark commits it."""


def _stage(df: DataFrame, folder: str) -> None:
    df.write.mode("append").parquet(folder)


def checkpoint_resume(spark: SparkSession, tables_dir: str, cut: DataFrame | None = None) -> DataFrame:
    """Consume up to a cut offset per partition, stop, add the rest and resume from the checkpoint.

    The resumed run crashes once after writing its first batch and before the
    commit, then restarts; that batch is replayed. ``cut`` holds (partition, cut);
    by default half the largest offset of each partition.
    """
    sink = new_sink(spark, "resume", staged=False)
    sink.table.ensure()
    root = sink.table.location.rsplit("/", 1)[0]
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    topic = read_topic_table(spark, tables_dir)
    if cut is None:
        cut = topic.filter(F.col("topic") == DEFAULT_TOPIC).groupBy("partition").agg(
            F.floor(F.max("offset") / 2).alias("cut")
        )
    marked = topic.join(F.broadcast(cut), "partition", "left").withColumn(
        "_early", F.col("cut").isNull() | (F.col("offset") <= F.col("cut"))
    )
    columns = topic.columns
    _stage(marked.filter("_early").select(*columns), source)

    def stream() -> DataFrame:
        return read_topic_stream(spark, source, options={"maxBytesPerTrigger": str(BATCH_BYTES)})

    run_stream(stream(), sink.process_batch, checkpoint, trigger_seconds=None)
    _stage(marked.filter(~F.col("_early")).select(*columns), source)

    crashed = []

    def crash_once(batch: DataFrame, batch_id: int) -> None:
        sink.process_batch(batch, batch_id)
        if not crashed:
            crashed.append(batch_id)
            raise SimulatedCrash(f"stopped after writing batch {batch_id}")

    try:
        run_stream(stream(), crash_once, checkpoint, trigger_seconds=None)
    except Exception as exc:
        if "stopped after writing batch" not in str(exc):
            raise
    run_stream(stream(), sink.process_batch, checkpoint, trigger_seconds=None)
    return sink.table.current()


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consumer where the first arrival holds only health-check pings.

    That batch is empty once the user topic is selected: the handler logs its
    number and writes nothing. Returns one row per batch: batch_id, whether it was
    empty, and the messages it wrote (from the metrics log; 0 for an empty batch).
    """
    sink = new_sink(spark, "skip-empty", staged=False)
    sink.table.ensure()
    root = sink.table.location.rsplit("/", 1)[0]
    source = f"{root}/source"
    topic = read_topic_table(spark, tables_dir)
    for arrival in (F.col("topic") != DEFAULT_TOPIC, F.col("topic") == DEFAULT_TOPIC):
        _stage(topic.filter(arrival), source)
        run_stream(read_topic_stream(spark, source, options={"maxBytesPerTrigger": str(BATCH_BYTES)}), sink.process_batch, f"{root}/checkpoint", None)
    log = spark.createDataFrame(sink.batches, "batch_id BIGINT, empty BOOLEAN")
    try:
        written = sink.metrics.read().groupBy("batch_id").agg(F.sum("rows_written").alias("rows_written"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        written = spark.createDataFrame([], "batch_id BIGINT, rows_written BIGINT")
    return log.join(written, "batch_id", "left").select(
        "batch_id", "empty", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")
    )
