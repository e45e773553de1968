"""Subscribing to the user topic, in batch or as a stream.

``fmt='kafka'`` reads a live topic through Spark's Kafka source (its connector
must be on the classpath). Any other format reads a folder of files holding
the seven Kafka source columns, which is how the topic is archived and how it
is replayed offline.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.messages import select_topic
from tidewater.schemas import DEFAULT_TOPIC, TOPIC_SCHEMA
from tidewater.sources.tables import spread


def _kafka_reader(reader, topic: str, options: dict):
    opts = {"subscribe": topic, "startingOffsets": "earliest", **options}
    return reader.format("kafka").options(**opts)


def read_topic(
    spark: SparkSession,
    path: str | None,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """All messages of ``topic`` from the earliest offset, with the seven source columns."""
    options = dict(options or {})
    if fmt == "kafka":
        return _kafka_reader(spark.read, topic, options).load()
    df = spark.read.schema(TOPIC_SCHEMA).options(**options).format(fmt).load(path)
    return spread(select_topic(df, topic))


def read_topic_stream(
    spark: SparkSession,
    path: str | None,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream, starting from the earliest offset when no checkpoint exists.

    ``max_per_trigger`` bounds a micro-batch (``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` for files), so a backlog is processed in slices.
    """
    options = dict(options or {})
    if fmt == "kafka":
        if max_per_trigger:
            options.setdefault("maxOffsetsPerTrigger", str(max_per_trigger))
        return _kafka_reader(spark.readStream, topic, options).load()
    if max_per_trigger:
        options.setdefault("maxFilesPerTrigger", str(max_per_trigger))
    df = spark.readStream.schema(TOPIC_SCHEMA).options(**options).format(fmt).load(path)
    return select_topic(df, topic)
