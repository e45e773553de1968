"""Jobs over the user topic: each consumer step on its own, and topic audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ids import canonical_id, id_status
from tidewater.operators import reports
from tidewater.operators.messages import (
    conform_to_table,
    decode_values,
    expand_records,
    first_positions,
    parse_records,
    select_topic,
)
from tidewater.operators.metrics import partition_metrics
from tidewater.plans import inputs
from tidewater.schemas import TABLE_COLUMNS, TOPIC_COLUMNS, TOPIC_SCHEMA
from tidewater.streaming.consumer import preview
from tidewater.workspace import fresh_dir


def topic_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user topic from its earliest offset: one row per position, seven source columns."""
    return inputs.positions(spark, tables_dir).select(*TOPIC_COLUMNS)


def value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text, bad bytes as U+FFFD."""
    return decode_values(inputs.positions(spark, tables_dir)).select("partition", "offset", "text")


def json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed against the 12-field text schema, with its corrupt flag."""
    return inputs.parsed(spark, tables_dir).select("partition", "offset", "corrupt", *TABLE_COLUMNS)


def record_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records as top-level columns, with only topic, partition and offset kept."""
    return expand_records(inputs.parsed(spark, tables_dir))


def id_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplied id, its canonical form and whether it is kept, invalid or missing."""
    p = inputs.parsed(spark, tables_dir)
    return p.select(
        "partition",
        "offset",
        F.col("id").alias("supplied"),
        canonical_id(F.col("id")).alias("id"),
        id_status(F.col("id")).alias("id_status"),
    )


def id_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's final id: the canonical supplied id, else the id of its position."""
    return inputs.resolved(spark, tables_dir).select("partition", "offset", "id", "id_status")


def sink_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved records aligned with the table's 12 columns, with their position."""
    return conform_to_table(inputs.resolved(spark, tables_dir))


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 parsed rows of the topic taken as one batch, cell text untruncated."""
    topic = select_topic(spark.read.schema(TOPIC_SCHEMA).parquet(inputs.topic_path(tables_dir)))
    return preview(parse_records(first_positions(topic, 20)), 20, show=False)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, corrupt values, id resolution counts, offset and time range."""
    return partition_metrics(inputs.resolved(spark, tables_dir))


def replay_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical id-less payloads written at several positions."""
    return reports.replay_duplicate_report(inputs.resolved(spark, tables_dir))


def id_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resolved id: writes, time span, winning position and distinct profiles."""
    return reports.id_history(inputs.resolved(spark, tables_dir))


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of ids written for the first time (not in the existing export)."""
    return reports.new_users_per_day(inputs.resolved(spark, tables_dir), inputs.existing_users(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each partition of the user topic."""
    return reports.offset_gaps(inputs.positions(spark, tables_dir))


def unknown_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level message keys that the fixed schema ignores, with message counts."""
    return reports.unknown_key_report(inputs.parsed(spark, tables_dir))


def type_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schema field, messages whose value is a number, boolean, object or array."""
    return reports.type_mismatch_report(inputs.parsed(spark, tables_dir))


def id_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of supplied ids kept, replaced as invalid, or generated because missing."""
    return reports.id_status_daily(inputs.resolved(spark, tables_dir))


def id_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept ids that arrive with more than one distinct e-mail."""
    return reports.id_conflict_report(inputs.resolved(spark, tables_dir))


def repeated_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and messages logged more than once, and whether the copies are identical."""
    return reports.repeated_row_audit(inputs.responses(spark, tables_dir), inputs.raw_topic(spark, tables_dir))


def consumer_lag_report(spark: SparkSession, tables_dir: str, committed: DataFrame | None = None) -> DataFrame:
    """Per partition: how far the topic runs ahead of the committed offsets (none by default)."""
    return reports.consumer_lag(inputs.positions(spark, tables_dir), committed)


def top_ids_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ids written most often: the hot keys of the upsert."""
    return reports.top_ids_by_messages(inputs.resolved(spark, tables_dir), 10)


def heavy_hitter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that take at least one percent of all messages."""
    return reports.heavy_hitter_ids(inputs.resolved(spark, tables_dir), 0.01)


def approx_distinct_ids_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: positions and an estimate of the distinct ids they write."""
    return reports.approx_distinct_ids_per_partition(inputs.resolved(spark, tables_dir))


def approx_people_over_periods(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Approximate number of distinct people in the last 7 and 30 days, for each day, from stored daily sketches."""
    path = f"{fresh_dir(spark, 'daily-people')}/days"
    reports.daily_people(inputs.resolved(spark, tables_dir)).write.parquet(path)
    return reports.people_over_periods(spark.read.parquet(path), list(lengths))


def approx_distinct_emails_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: an estimate of distinct people (normalised e-mails) seen in the topic."""
    return reports.approx_distinct_emails_daily(inputs.parsed(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages created earlier than a message logged before them in their partition."""
    return reports.late_messages(inputs.positions(spark, tables_dir))


def id_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How producers spell the ids they supply: messages, distinct ids and share per spelling."""
    return reports.id_spelling_report(inputs.resolved(spark, tables_dir))
