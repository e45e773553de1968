"""Ingest counts per topic partition: messages, corrupt values and how ids were resolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_metrics(resolved: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Counts over resolved messages (one row per position), grouped by topic partition.

    kept + invalid + missing = messages. Aggregates combine on the map side.
    """
    group = group or ["partition"]
    return resolved.groupBy(*group).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(F.col("id_status") == "kept").alias("kept"),
        F.count_if(F.col("id_status") == "invalid").alias("invalid"),
        F.count_if(F.col("id_status") == "missing").alias("missing"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
