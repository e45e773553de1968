"""Jobs that keep the user table in order: history, people stored twice, removal on request, repair, a move to another store."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ids import stable_id
from tidewater.operators import people, pseudonyms
from tidewater.operators.delivery import written_records
from tidewater.operators.identity import identity_clusters
from tidewater.operators.messages import parse_records, resolve_ids
from tidewater.operators.responses import profile_leaves
from tidewater.plans import inputs
from tidewater.schemas import DEFAULT_TOPIC, TABLE_COLUMNS, USER_FIELDS
from tidewater.sinks.keyed_store import KeyedStore
from tidewater.sources.tables import read_table
from tidewater.workspace import fresh_dir, shared_root


def _table_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.table_writes(read_table(spark, tables_dir, "created_users"), inputs.resolved(spark, tables_dir))


def user_profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each profile, with its number of writes and when it was current."""
    # Copies of a message have the same id, so they are dropped where the writes of an id meet, without a shuffle of their own.
    resolved = resolve_ids(parse_records(inputs.messages(spark, tables_dir)))
    return people.profile_versions(people.table_writes(read_table(spark, tables_dir, "created_users"), resolved))


def merge_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table with one row per person; each field has its most recent value that is not NULL.

    Also writes a map from every old id to the one that stays. The tables read are left as they are.
    """
    root = fresh_dir(spark, "people")
    people.winning_writes(_table_writes(spark, tables_dir), ["offset", "partition"]).write.parquet(f"{root}/users")
    users = spark.read.parquet(f"{root}/users")
    identity_clusters(users).select("id", "cluster_id").write.parquet(f"{root}/surviving_ids")
    merged = people.merged_people(users, spark.read.parquet(f"{root}/surviving_ids"))
    merged.select(*TABLE_COLUMNS, "members").write.parquet(f"{root}/people")
    return spark.read.parquet(f"{root}/people")


def people_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people the user table holds by country, gender and decade of birth, each counted once."""
    return people.demographics(merge_duplicate_people(spark, tables_dir))


def undo_faulty_messages(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2026, 4, 30, tzinfo=timezone.utc),
    end: datetime = datetime(2026, 5, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Take back what the messages created in a period did to the user table; one row per id that changes.

    Such an id is removed, or restored to its last other write. Writes the corrected table beside the old one.
    """
    root = fresh_dir(spark, "undo")
    people.without_writes(_table_writes(spark, tables_dir), people.written_between(start, end)).write.parquet(f"{root}/work")
    both = spark.read.parquet(f"{root}/work")
    both.filter("after is not null").select("id", "after.*").write.parquet(f"{root}/users")
    changed = both.filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select("id", F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("action"), "after.*")


EXTRA_FIELDS = {"title": "name.title", "cell": "cell", "nationality": "nat"}


def backfill_user_columns(spark: SparkSession, tables_dir: str, paths: dict[str, str] = EXTRA_FIELDS) -> DataFrame:
    """Values that the producer drops, for the users already stored: found in the logged responses by where each record landed.

    Returns (id, ``paths``...). Also writes the user table with these columns added; they are NULL where nothing was found,
    and columns and rows that it had stay as they are.
    """
    root = fresh_dir(spark, "backfill")
    logs = (read_table(spark, tables_dir, name) for name in ("send_log", "write_log"))
    claims = written_records(*logs).join(profile_leaves(inputs.responses(spark, tables_dir), paths), "request_id")
    latest = claims.groupBy("topic", "partition", "offset").agg(F.max_by(F.struct(*paths), F.struct("logged_at", "request_id")).alias("v"))
    latest.select(stable_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"), "v.*").write.parquet(f"{root}/values")
    values = spark.read.parquet(f"{root}/values")
    users = read_table(spark, tables_dir, "created_users")
    users.join(values.select("id", *(c for c in paths if c not in users.columns)), "id", "left").write.parquet(f"{root}/created_users.parquet")
    return values


def pseudonymous_topic_copy(spark: SparkSession, tables_dir: str, secret: bytes | None = None, topic: str = "user_data_test") -> DataFrame:
    """Copy the user topic without personal data, such that equal values stay equal; writes it as a topic of its own.

    The same ``secret`` gives the same replacements in every run. Without one, a random secret is used and forgotten.
    """
    root = fresh_dir(spark, "pseudonyms")
    replaced = pseudonyms.pseudonymous(inputs.resolved(spark, tables_dir), secret)
    value = F.encode(F.to_json(F.struct(*TABLE_COLUMNS), {"ignoreNullFields": "false"}), "UTF-8")
    replaced.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic"), "partition", "offset", "timestamp",
                    F.lit(0).alias("timestampType"), *TABLE_COLUMNS).write.parquet(f"{root}/topic")
    return spark.read.parquet(f"{root}/topic").select("partition", "offset", *TABLE_COLUMNS)


def erase_person(spark: SparkSession, tables_dir: str, email: str = "qa.profile@mail.example") -> DataFrame:
    """Write user table, topic and landed responses without the person who has ``email``; list all that was removed.

    The new tables hold no earlier version of a removed row. The tables read are left as they are.
    """
    root = fresh_dir(spark, "erase")
    users, topic = read_table(spark, tables_dir, "created_users"), inputs.raw_topic(spark, tables_dir)
    responses = inputs.responses(spark, tables_dir)
    inputs.resolved(spark, tables_dir).select("id", "email", "partition", "offset").write.parquet(f"{root}/work/messages")
    resolved = spark.read.parquet(f"{root}/work/messages")
    people.person_ids(users, resolved, email).write.parquet(f"{root}/work/ids")
    ids = spark.read.parquet(f"{root}/work/ids")
    none = lambda kind: F.lit(None).cast(kind)
    removed = (
        ids.select(F.lit("users").alias("store"), "id", none("int").alias("partition"), none("long").alias("position"))
        .unionByName(people.messages_of(resolved, ids).select(F.lit("messages").alias("store"), "id", "partition", F.col("offset").alias("position")))
        .unionByName(people.responses_naming(responses, email).select(
            F.lit("responses").alias("store"), none("string").alias("id"), none("int").alias("partition"), F.col("request_id").alias("position")))
    )
    removed.write.parquet(f"{root}/removed")
    removed = spark.read.schema(removed.schema).parquet(f"{root}/removed")

    messages = removed.filter("store = 'messages'").select(F.lit(DEFAULT_TOPIC).alias("topic"), "partition", F.col("position").alias("offset"))
    requests = removed.filter("store = 'responses'").select(F.col("position").alias("request_id"))
    users.join(ids, "id", "left_anti").select(*users.columns).write.parquet(f"{root}/created_users.parquet")
    topic.join(messages, messages.columns, "left_anti").select(*topic.columns).write.parquet(f"{root}/topic_messages.parquet")
    responses.join(requests, "request_id", "left_anti").select(*responses.columns).write.parquet(f"{root}/api_responses.parquet")
    return removed


def migrate_users_to_keyed_store(spark: SparkSession, tables_dir: str, store: KeyedStore | None = None) -> DataFrame:
    """Move the user table to a keyed store while messages keep arriving; the latest write of each id wins whole.

    Without a ``store`` a local table stands in. Running it again changes nothing.
    """
    if store is None:
        root = fresh_dir(spark, "keyed-store")
        store = KeyedStore(spark, "keyed_users", f"users_{root.rsplit('-', 1)[-1]}", location=f"{root}/users",
                           keyspace_location=f"{shared_root(spark)}/tidewater/keyed_users.db")
    store.ensure()
    writes = _table_writes(spark, tables_dir)
    for part in ("offset < 0", "offset >= 0"):
        store.write(writes.filter(part))
    return store.read()


def topic_rekey(spark: SparkSession, tables_dir: str, partitions: int = 16, topic: str = "user_updates") -> DataFrame:
    """Copy the user topic into one keyed by user id; per message its old and new place, key and value.

    All messages of an id share a partition. Their offsets there interleave the source's
    partitions, so they keep the order of the source without a sort; gaps are allowed.
    """
    root = fresh_dir(spark, "rekey")
    resolved = inputs.resolved(spark, tables_dir)
    sources = (inputs.messages(spark, tables_dir).agg(F.max("partition")).first()[0] or 0) + 1
    moved = resolved.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), F.col("id").alias("key"),
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.col("offset") * sources + F.col("partition")).alias("offset"),
        F.to_json(F.struct("id", *USER_FIELDS), {"ignoreNullFields": "false"}).alias("value"), "timestamp",
    )
    moved.select("source_partition", "source_offset", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                 F.lit(topic).alias("topic"), "partition", "offset", "timestamp", F.lit(0).alias("timestampType")).write.parquet(f"{root}/topic")
    written = spark.read.parquet(f"{root}/topic")
    return written.select("source_partition", "source_offset", F.decode("key", "UTF-8").alias("key"), "partition", "offset",
                          F.decode("value", "UTF-8").alias("value"))
