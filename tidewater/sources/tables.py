"""Reading the raw Parquet tables of the ingestion flow."""

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import RESPONSE_SCHEMA, TOPIC_SCHEMA


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields fewer splits.

    A table written as one large row group reads as one task; everything up to the
    first shuffle (JSON parsing included) would then run on one core. A scan that
    already has enough splits is left as it is, so large inputs pay nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged API responses, with the producer's column types."""
    return spread(spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(tables_dir, "api_responses")))


def read_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a Kafka source reads it, from its Parquet copy."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, "topic_messages")))
