"""Publishing records to the user topic.

``fmt='kafka'`` writes through Spark's Kafka sink with all-replica
acknowledgement, bounded retries and one request in flight. The sink does not say
where messages landed. So each carries its request_id and the run in its headers, and
after the write the messages since its start are read back: what is on the topic was
acknowledged, at the position found, even if the write failed on other records. Offline, the topic is a folder of
Parquet files with the seven Kafka source columns. Each input split goes to one
topic partition, with offsets that grow in the order of its rows after all
offsets before them; gaps are allowed, as in Kafka. So publishing needs neither
a shuffle nor a count. A delivery log of (request_id, topic, partition, offset,
value) is written first so that the report and the topic agree; the topic rows
also carry the request_id, so a replayed batch can skip requests already
published (:func:`published_request_ids`).
"""

import logging
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import DEFAULT_TOPIC, TOPIC_SCHEMA

log = logging.getLogger(__name__)

CLOCK_SKEW_S = 60  # how far the clocks of producers and brokers may differ

KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
    # Kafka wants the delivery time to cover the request time and the linger time.
    "kafka.delivery.timeout.ms": "10000",
    "kafka.request.timeout.ms": "9000",
    "kafka.linger.ms": "0",
}

PUBLISHED_SCHEMA = T.StructType(TOPIC_SCHEMA.fields + [T.StructField("request_id", T.LongType(), True)])


class SendError(RuntimeError):
    """A broker refused records or did not acknowledge them."""


def next_offset(spark: SparkSession, topic_path: str) -> int:
    """The first offset after all of an offline topic (0 when the topic is new)."""
    try:
        existing = spark.read.schema(TOPIC_SCHEMA).parquet(topic_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return 0
        raise
    last = existing.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def published_request_ids(spark: SparkSession, topic_path: str, from_offset: int = 0) -> DataFrame:
    """Request ids appended to an offline topic at ``from_offset`` or later (none when the topic is new).

    Offline topic files carry the producer's request_id beside the seven Kafka
    columns, as a Kafka message would carry it in a header; readers that use the
    seven-column schema never see it.
    """
    try:
        rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(topic_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "request_id BIGINT")
    return rows.filter(F.col("request_id").isNotNull() & (F.col("offset") >= from_offset)).select("request_id")


def read_since(spark: SparkSession, topic: str, fmt: str, options: dict, since: float) -> DataFrame:
    """Messages of a live topic created after ``since`` (seconds since 1970) and before now, with their headers."""
    wanted = {"subscribe": topic, "startingTimestamp": str(int(since * 1000)), "startingOffsetsByTimestampStrategy": "latest", "includeHeaders": "true"}
    return spark.read.format(fmt).options(**{**options, **wanted}).load()


def _header(name: str, text: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))


def publish_to_broker(records: DataFrame, topic: str, fmt: str, options: dict, delivery_log: str | None = None) -> DataFrame:
    """Send ``records`` (request_id, value) and return those that the broker has, with their positions.

    A record whose retries reached the topic twice has its first position. If the topic cannot be read,
    a write that succeeded is reported without positions, and one that failed raises :class:`SendError`.
    """
    spark, run, since = records.sparkSession, uuid.uuid4().hex, time.time() - CLOCK_SKEW_S
    headers = F.array(_header("request_id", F.col("request_id").cast("string")), _header("run", F.lit(run)))
    out = records.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), headers.alias("headers"))
    failure = None
    try:
        out.write.format(fmt).options(**{"topic": topic, **KAFKA_PRODUCER_OPTIONS, **options}).save()
    except Exception as exc:
        failure = exc
        log.error("%s topic %s refused records: %s", fmt, topic, exc)
    try:
        found = F.map_from_entries("headers")
        marked = read_since(spark, topic, fmt, options, since).select("partition", "offset", found.alias("h")).filter(F.decode("h.run", "UTF-8") == run)
        places = marked.groupBy(F.decode("h.request_id", "UTF-8").cast("long").alias("request_id")).agg(F.min(F.struct("partition", "offset")).alias("at"))
        landed = records.join(places, "request_id").select("request_id", F.lit(topic).alias("topic"), "at.partition", "at.offset", "value")
        if delivery_log:
            landed.write.mode("errorifexists").parquet(delivery_log)
            landed = spark.read.schema(landed.schema).parquet(delivery_log)
        return landed
    except Exception as exc:
        if failure is not None:
            raise SendError(f"{fmt} topic {topic}: {failure}") from exc
        log.warning("%s topic %s cannot be read, so positions are unknown: %s", fmt, topic, exc)
    return records.select("request_id", F.lit(topic).alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "value")


def publish(
    records: DataFrame,
    topic: str = DEFAULT_TOPIC,
    topic_path: str | None = None,
    delivery_log: str | None = None,
    partitions: int = 8,
    fmt: str = "parquet",
    options: dict | None = None,
    first_offset: int | None = None,
) -> DataFrame:
    """Append each record's ``value`` as a keyless message and return where each landed.

    ``records`` needs ``request_id`` and ``value`` (JSON text). Returns
    (request_id, topic, partition, offset, value). Without a ``topic_path`` the records go to a broker through
    ``fmt`` and its ``options``, and those that it has acknowledged are returned (:func:`publish_to_broker`).
    A caller that knows the offset after an offline topic's last one passes it as ``first_offset``.
    """
    spark = records.sparkSession
    if topic_path is None:
        return publish_to_broker(records, topic, fmt, options or {}, delivery_log)
    if delivery_log is None:
        raise ValueError("an offline topic needs a delivery_log")
    start = next_offset(spark, topic_path) if first_offset is None else first_offset
    assigned = records.select(
        "request_id",
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() % partitions).alias("partition"),
        (F.lit(start) + F.monotonically_increasing_id()).alias("offset"),
        "value",
        F.current_timestamp().alias("sent_at"),
    )
    assigned.write.mode("errorifexists").parquet(delivery_log)
    delivered = spark.read.parquet(delivery_log)
    delivered.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("sent_at").alias("timestamp"),
        F.lit(1).alias("timestampType"),
        "request_id",
    ).write.mode("append").parquet(topic_path)
    return delivered.select("request_id", "topic", "partition", "offset", "value")
