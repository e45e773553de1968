"""Append-only reject and metrics tables written once per batch.

A replayed batch appends its rows again; reads remove those copies by key, so
the tables stay exact under at-least-once writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import REJECT_SCHEMA

REJECT_LOG_SCHEMA = T.StructType(REJECT_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)])

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("messages", T.LongType(), True),
        T.StructField("corrupt", T.LongType(), True),
        T.StructField("kept", T.LongType(), True),
        T.StructField("invalid", T.LongType(), True),
        T.StructField("missing", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("min_offset", T.LongType(), True),
        T.StructField("max_offset", T.LongType(), True),
        T.StructField("first_ts", T.TimestampType(), True),
        T.StructField("last_ts", T.TimestampType(), True),
    ]
)


@dataclass
class RejectTable:
    spark: SparkSession
    location: str
    fmt: str = "parquet"

    def append(self, rejects: DataFrame, batch_id: int) -> None:
        rows = rejects.select(*REJECT_SCHEMA.fieldNames()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("append").format(self.fmt).save(self.location)

    def read(self) -> DataFrame:
        """Rejected rows, one per (source, partition, position)."""
        try:
            df = self.spark.read.schema(REJECT_LOG_SCHEMA).format(self.fmt).load(self.location)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return df.dropDuplicates(["source", "partition", "position"]).select(*REJECT_SCHEMA.fieldNames())


@dataclass
class MetricsLog:
    spark: SparkSession
    location: str
    fmt: str = "parquet"

    def append(self, metrics: DataFrame) -> None:
        metrics.select(*METRICS_SCHEMA.fieldNames()).write.mode("append").format(self.fmt).save(self.location)

    def read(self) -> DataFrame:
        """Per-batch metrics, one row per (batch_id, topic, partition)."""
        df = self.spark.read.schema(METRICS_SCHEMA).format(self.fmt).load(self.location)
        return df.dropDuplicates(["batch_id", "topic", "partition"])
