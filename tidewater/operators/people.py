"""Care of the user table as a whole: its history, one row per person, removal of a person or of faulty writes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import is_iso_instant, normalize_email
from tidewater.operators.identity import hot_values, split_join
from tidewater.schemas import TABLE_COLUMNS, USER_FIELDS

OFFSET_BLOCK = 1 << 16
VERSION_BLOCK = OFFSET_BLOCK  # no longer read; kept for code that sets it
BEFORE_MESSAGES = -1  # position of rows from an export: any message comes after them


def table_writes(existing: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every write to the user table: the rows of an export, then one per message position.

    Columns: the 12 table columns, ``at`` (when it was written), partition and offset (-1 for the export).
    """
    old = existing.select(*TABLE_COLUMNS, F.col("written_at").alias("at"), F.lit(BEFORE_MESSAGES).alias("partition"),
                          F.lit(BEFORE_MESSAGES).cast("long").alias("offset"))
    return old.unionByName(resolved.select(*TABLE_COLUMNS, F.col("timestamp").alias("at"), "partition", "offset"))


def profile_versions(writes: DataFrame) -> DataFrame:
    """Per id and version, numbered from 1: the fields, the number of writes, and from when to when it was current.

    A write with the same fields as the one before it belongs to the same version. ``writes`` is
    :func:`table_writes`; copies of a message may be among them and count once.

    Whole profiles are shuffled once. An id with very many writes is scanned in blocks of offsets, not in one
    task. What a block needs to know of the others comes from a summary of each, with a digest for a profile.
    """
    # A struct is never NULL itself, so that rows without an id join like any others.
    place = F.struct("id", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"))
    block = Window.partitionBy("place").orderBy("offset", "partition")
    rows = writes.select(place.alias("place"), "offset", "partition", "at", F.struct(*USER_FIELDS).alias("profile"))
    copy = ~F.col("offset").eqNullSafe(BEFORE_MESSAGES) & F.col("offset").eqNullSafe(F.lag("offset").over(block)) & F.col("partition").eqNullSafe(
        F.lag("partition").over(block))
    rows = rows.withColumn("copy", copy).filter(~F.col("copy")).drop("copy").withColumns({"nth": F.row_number().over(block), "before": F.lag("profile").over(block)})
    # Unknown for the first write of a block.
    rows = rows.withColumn("changed", F.when(F.col("nth") > 1, ~F.col("profile").eqNullSafe(F.col("before")))).drop("before")

    linked = rows.join(_block_links(rows), "place", "left").filter(F.coalesce("changed", "opens"))
    starts = linked.select("place", "offset", "partition", "at", "profile", "next", (F.col("earlier_writes") + F.col("nth")).alias("write"), "id_writes",
                           (F.col("earlier_versions") + F.row_number().over(block)).alias("version"))
    following = F.coalesce(F.lead(F.struct("write", "at")).over(block), F.col("next"))
    ended = starts.withColumn("next", following)
    return ended.select("place.id", "version", "profile.*", (F.coalesce("next.write", F.col("id_writes") + 1) - F.col("write")).alias("writes"),
                        F.col("at").alias("from_ts"), F.col("next.at").alias("to_ts"))


def _block_links(rows: DataFrame) -> DataFrame:
    """Per block of an id's writes: what came before it, whether it opens a version, and where the next version after it starts."""
    digest = F.unhex(F.sha2(F.to_json("profile"), 256))
    blocks = rows.groupBy("place").agg(
        F.count(F.lit(1)).alias("writes"), F.count_if("changed").alias("changes"), F.min_by(F.struct("at", digest.alias("digest")), "nth").alias("first"),
        F.max_by(digest, "nth").alias("last"), F.min(F.when(F.col("changed"), F.struct("nth", "at"))).alias("change"))
    forward, back = (Window.partitionBy("id").orderBy(o) for o in (F.asc("block"), F.desc("block")))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("place.*", "writes", "changes", "first", "last", "change").withColumn(
        "opens", ~F.col("first.digest").eqNullSafe(F.lag("last").over(forward)))
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier(forward)), F.lit(0))
    blocks = blocks.select("id", "block", F.col("first.at").alias("at"), "change", "opens", so_far(F.col("writes")).alias("earlier_writes"),
                           so_far(F.col("changes") + F.col("opens").cast("long")).alias("earlier_versions"), F.sum("writes").over(Window.partitionBy("id")).alias("id_writes"))
    start = F.when(F.col("opens"), F.struct((F.col("earlier_writes") + 1).alias("write"), "at")).when(
        F.col("change").isNotNull(), F.struct((F.col("earlier_writes") + F.col("change.nth")).alias("write"), F.col("change.at").alias("at")))
    return blocks.withColumn("start", start).select(
        F.struct("id", "block").alias("place"), "opens", "earlier_writes", "earlier_versions", "id_writes", F.last("start", True).over(earlier(back)).alias("next"))


def winning_writes(writes: DataFrame, order: list[str]) -> DataFrame:
    """The write of each id with the highest ``order``, whole; combined before the shuffle, so a hot id stays cheap."""
    carried = [c for c in writes.columns if c != "id"]
    return writes.groupBy("id").agg(F.max_by(F.struct(*carried), F.struct(*order)).alias("w")).select("id", "w.*")


def merged_people(users: DataFrame, members: DataFrame) -> DataFrame:
    """One row per person: the smallest id, each field's most recently written value that is not NULL, and the member count.

    ``users`` are the winning writes of :func:`table_writes`; ``members`` maps each id to its ``cluster_id``.
    A row from a message is more recent than one from the export.
    """
    recency = F.struct("offset", "partition", "at", "id")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), recency)).alias(c) for c in USER_FIELDS]
    return users.join(members, "id").groupBy("cluster_id").agg(*latest, F.count(F.lit(1)).alias("members")).withColumnRenamed("cluster_id", "id")


def person_ids(existing: DataFrame, resolved: DataFrame, email: str) -> DataFrame:
    """All ids that an export row or any message has together with ``email``, compared without outer space and case."""
    wanted = normalize_email(F.lit(email))
    return existing.select("id", "email").unionByName(resolved.select("id", "email")).filter(
        normalize_email(F.col("email")) == wanted).select("id").distinct()


def messages_of(resolved: DataFrame, ids: DataFrame, max_hot: int = 10_000) -> DataFrame:
    """(id, partition, offset) of every message written under one of ``ids``, whatever e-mail it carries."""
    narrow = resolved.select("id", "partition", "offset")
    hot = hot_values(narrow.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")), "id", max_hot)
    return split_join(narrow, ids, "id", hot)


def responses_naming(responses: DataFrame, email: str) -> DataFrame:
    """request_id of every response whose body contains ``email`` anywhere, whatever its case."""
    return responses.filter(F.lower("body").contains(F.lower(F.trim(F.lit(email))))).select("request_id").distinct()


def demographics(people: DataFrame) -> DataFrame:
    """(country, gender, birth_decade, people, stored_rows): persons of each combination, and the user rows they had.

    ``people`` has one row per person with its number of ``members``. The country is the last part of the
    address; a missing one is NULL, as is the decade of a birth date that is no valid instant.
    """
    last = F.when(F.col("address").contains(", "), F.substring_index("address", ", ", -1))
    decade = F.when(is_iso_instant(F.col("dob")), F.floor(F.substring("dob", 1, 4).try_cast("int") / 10).cast("int") * 10)
    return people.groupBy(F.when(~last.isin("", "None"), last).alias("country"), "gender", decade.alias("birth_decade")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("members").alias("stored_rows"))


def without_writes(writes: DataFrame, faulty: Column) -> DataFrame:
    """(id, before, after): each id's fields with all ``writes`` (:func:`table_writes`), and without the ``faulty`` ones.

    ``after`` is NULL if no other write is left.
    """
    fields, order = F.struct(*USER_FIELDS), F.struct("offset", "partition")
    return writes.groupBy("id").agg(F.max_by(fields, order).alias("before"), F.max_by(fields, F.when(~faulty, order)).alias("after"))


def written_between(start: datetime, end: datetime) -> Column:
    """Messages created from ``start`` on and before ``end``; rows of an export are no messages."""
    return (F.col("offset") > BEFORE_MESSAGES) & F.coalesce((F.col("at") >= F.lit(start)) & (F.col("at") < F.lit(end)), F.lit(False))
