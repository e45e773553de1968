"""Consumer jobs: the user topic into the keyed user table, and what reads that table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.messages import user_rows
from tidewater.operators.reports import (
    current_users,
    date_field_validation as _date_field_validation,
    duplicate_people_by_email as _duplicate_people_by_email,
    field_null_profile as _field_null_profile,
    table_change_summary as _table_change_summary,
)
from tidewater.operators.identity import identity_clusters as _identity_clusters
from tidewater.plans import inputs
from tidewater.sinks.export import export_json_lines
from tidewater.sinks.logs import MetricsLog, RejectTable
from tidewater.sinks.user_table import UserTable
from tidewater.streaming.consumer import ConsumerSink, consume_batch, run_stream
from tidewater.sources.topic import read_topic_stream
from tidewater.workspace import fresh_dir, shared_root


def new_sink(spark: SparkSession, job: str, staged: bool = True, buckets: int | None = None, **options) -> ConsumerSink:
    """A consumer sink writing to a fresh user table, reject table and metrics log.

    ``staged`` writes each parsed batch to the job folder (for whole-table batches);
    streams of bounded micro-batches persist them instead. ``buckets`` are those of the user table.
    """
    root = fresh_dir(spark, job)
    suffix = root.rsplit("-", 1)[-1]
    table = UserTable(
        spark,
        f"{root}/users",
        name=f"created_users_{suffix}",
        namespace="spark_streams",
        namespace_location=f"{shared_root(spark)}/tidewater/spark_streams.db",
        buckets=buckets,
    )
    return ConsumerSink(
        table,
        RejectTable(spark, f"{root}/rejects"),
        MetricsLog(spark, f"{root}/metrics"),
        staging=f"{root}/staged" if staged else None,
        **options,
    )


def consume_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer job: read the user topic, parse, resolve ids, upsert; the table's current rows.

    Corrupt messages become rows of NULL fields under a position-based id (and
    are also listed in the reject table); one row per id, latest position wins.
    """
    sink = new_sink(spark, "consume")
    return consume_batch(inputs.messages(spark, tables_dir), sink)


def consume_rejecting_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer job that routes corrupt messages to the reject table instead of the user table."""
    sink = new_sink(spark, "consume-reject", on_corrupt="reject")
    return consume_batch(inputs.messages(spark, tables_dir), sink)


def consume_random_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer job drawing a fresh random UUID for each message without a usable id.

    Each such message becomes its own row, and a replay would add them again.
    """
    sink = new_sink(spark, "consume-random", id_mode="random")
    return consume_batch(inputs.messages(spark, tables_dir), sink)


def table_ensure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create namespace and table if absent, load the existing export once, ensure again; the rows."""
    sink = new_sink(spark, "ensure")
    table = sink.table
    created = not table.exists()
    table.ensure()
    if created:
        table.seed(inputs.existing_users(spark, tables_dir))
    table.ensure()
    return table.current()


def merge_users_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic's records into a table holding the existing export; its new state."""
    sink = new_sink(spark, "merge")
    sink.table.ensure()
    sink.table.seed(inputs.existing_users(spark, tables_dir))
    return consume_batch(inputs.messages(spark, tables_dir), sink)


def merged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table computed without writing: existing export upserted with the topic."""
    seed = inputs.existing_users(spark, tables_dir).select(
        F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"), "*"
    )
    return current_users(seed.unionByName(user_rows(inputs.messages(spark, tables_dir))))


def consumed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's current rows computed without writing a table."""
    return current_users(user_rows(inputs.messages(spark, tables_dir)))


def table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed rows to the keyed table by id and read back the current rows.

    The table is kept in buckets of ids, as many as the session has shuffle partitions, so reading it needs no shuffle.
    """
    sink = new_sink(spark, "upsert", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    sink.table.ensure()
    sink.table.write(user_rows(inputs.messages(spark, tables_dir)), reduce=False)
    return sink.table.current()


def full_topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole topic twice into one table, the second time with a fresh checkpoint.

    Position-based ids make the second pass rewrite identical rows, so the table does not change.
    """
    sink = new_sink(spark, "replay")
    sink.table.ensure()
    root = sink.table.location.rsplit("/", 1)[0]
    for attempt in ("first", "second"):
        stream = read_topic_stream(
            spark, f"{tables_dir}/topic_messages.parque[t]", options={"maxBytesPerTrigger": str(1 << 30)}
        )
        run_stream(stream, sink.process_batch, f"{root}/checkpoint-{attempt}", trigger_seconds=None)
    return sink.table.current()


def users_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the consumer's current rows as JSON lines; (id, json) per written line."""
    users = consume_user_records(spark, tables_dir)
    return export_json_lines(users, fresh_dir(spark, "export"))


def duplicate_people_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People stored under several ids of the merged table, matched by normalised e-mail."""
    return _duplicate_people_by_email(merged_users(spark, tables_dir))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons behind the merged table's rows, linked by shared e-mail, username or phone."""
    return _identity_clusters(merged_users(spark, tables_dir))


def table_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id of the merged table as inserted, updated or unchanged against the existing export."""
    return _table_change_summary(merged_users(spark, tables_dir), inputs.existing_users(spark, tables_dir))


def date_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows with a missing or malformed date, or registered before birth."""
    return _date_field_validation(consumed_users(spark, tables_dir))


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and distinct counts for each column of the current user table."""
    return _field_null_profile(consumed_users(spark, tables_dir))


def user_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance: rewrite the user table's change log as its current rows in a new location.

    The consumer appends a row per id and batch; over time the log holds many
    superseded rows. Compaction keeps one row per id with the position that wrote
    it, so later upserts still order correctly against it. Returns the compacted
    table's current rows, which equal the table before compaction.
    """
    sink = new_sink(spark, "compact")
    sink.table.ensure()
    sink.table.seed(inputs.existing_users(spark, tables_dir))
    consume_batch(inputs.messages(spark, tables_dir), sink)
    compacted = sink.table.compact(sink.table.location + "-compacted")
    return compacted.current()
