"""Inputs shared by the jobs: the raw tables and their common derived forms."""

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.messages import dedupe_positions, parse_records, resolve_ids
from tidewater.operators.responses import dedupe_requests, response_outcomes
from tidewater.schemas import DEFAULT_TOPIC, TABLE_COLUMNS
from tidewater.sources.tables import read_responses, read_table, read_topic_table, table_path
from tidewater.sources.topic import read_topic


def topic_path(tables_dir: str) -> str:
    return table_path(tables_dir, "topic_messages")


def messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of the user topic, copies included, as the source delivers them."""
    return read_topic(spark, topic_path(tables_dir), topic)


def positions(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per (topic, partition, offset) of the user topic."""
    return dedupe_positions(messages(spark, tables_dir, topic))


def parsed(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Parsed records, one per position.

    The parse runs before the per-position aggregation, so filters on its results
    (``corrupt``) stay above that aggregation and never evaluate the parse twice.
    """
    return dedupe_positions(parse_records(messages(spark, tables_dir, topic)))


def resolved(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Parsed records with their final ids (stable mode), one per position."""
    return resolve_ids(parsed(spark, tables_dir, topic))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged responses, copies included."""
    return read_responses(spark, tables_dir)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id, without the body."""
    cols = ["request_id", "run_id", "fetched_at", "elapsed_ms", "status", "error"]
    return dedupe_requests(read_responses(spark, tables_dir).select(*cols))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: reject reason, or the flat record and its JSON value."""
    return response_outcomes(read_responses(spark, tables_dir))


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "producer_runs")


def existing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier export of the user table: 12 columns, written_at dropped."""
    return read_table(spark, tables_dir, "created_users").select(*TABLE_COLUMNS)


def raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged message of every topic, copies included."""
    return read_topic_table(spark, tables_dir)


__all__ = [
    "topic_path",
    "messages",
    "positions",
    "parsed",
    "resolved",
    "responses",
    "requests",
    "outcomes",
    "runs",
    "existing_users",
    "raw_topic",
]
