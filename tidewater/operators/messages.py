"""Consumer-side transforms: from topic messages to conformed user rows.

Every step is a narrow projection, so a scan of the topic, the parse and the
id resolution fuse into one stage. Only :func:`dedupe_positions` shuffles.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.ids import canonical_id, id_status, stable_id
from tidewater.functions.text import utf8_text
from tidewater.schemas import CORRUPT_MESSAGE, DEFAULT_TOPIC, RECORD_SCHEMA, TABLE_COLUMNS, USER_FIELDS

_PARSE_SCHEMA = T.ArrayType(RECORD_SCHEMA)
_RECORD = "_record"

POSITION = ["topic", "partition", "offset"]

# Strict JSON: single quotes and NaN are no JSON, so such values are corrupt like any other invalid one.
PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of one topic; the filter is pushed into the scan."""
    return messages.filter(F.col("topic") == F.lit(topic))


def dedupe_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies are identical. Shuffles by position.

    Messages are shuffled before copies are looked for. Else each task that reads the topic would first sort
    all it reads, keys and values included, to drop the few copies that lie in one file.
    """
    return messages.repartition(*POSITION).dropDuplicates(POSITION)


def first_positions(messages: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` messages at distinct positions, any of them.

    A few rows usually hold that many, so the rest is not read. Only when copies
    fill those rows are the positions of the whole input told apart.
    """
    few = messages.limit(4 * n).collect()
    distinct = list({tuple(m[c] for c in POSITION): m for m in few}.values())
    if len(distinct) < n and len(few) == 4 * n:
        return dedupe_positions(messages).limit(n)
    return messages.sparkSession.createDataFrame(distinct[:n], messages.schema)


def decode_values(messages: DataFrame) -> DataFrame:
    """Add ``text``: the value bytes as UTF-8, invalid sequences replaced by U+FFFD, never failing."""
    return messages.withColumn("text", utf8_text(F.col("value")))


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse each value against the fixed 12-field text schema, permissively.

    Keys match case-sensitively, unknown keys are ignored and a repeated key
    keeps its last value. Strings pass unchanged; numbers, booleans, objects and
    arrays become compact JSON text. ``corrupt`` is true for a NULL, empty or
    blank value, invalid JSON, or JSON that is not an object; its fields are NULL.

    The parser ignores what follows a complete value. So the text is parsed as the first
    element of an array with an end marker: anything else around it breaks the array.
    """
    text = utf8_text(F.col("value"))
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _PARSE_SCHEMA, PARSE_OPTIONS)
    parsed = messages.withColumn(_RECORD, F.when(F.size(framed) == 2, framed[0]))
    corrupt = F.col(_RECORD).isNull()
    parsed = parsed.withColumn("corrupt", corrupt)
    fields = [F.when(~F.col("corrupt"), F.col(f"{_RECORD}.{c}")).alias(c) for c in TABLE_COLUMNS]
    keep = [c for c in messages.columns]
    return parsed.select(*keep, "corrupt", *fields)


def expand_records(parsed: DataFrame) -> DataFrame:
    """Parsed records as top-level columns, keeping only the message position."""
    return parsed.select(*POSITION, *TABLE_COLUMNS)


def resolve_ids(parsed: DataFrame, id_mode: str = "stable", namespace: str | None = None) -> DataFrame:
    """Replace the supplied ``id`` with the final id and add ``supplied`` and ``id_status``.

    A supplied id in any usual UUID spelling is kept in canonical form. Otherwise
    ``id_mode='stable'`` derives the id from the message position (namespace
    defaults to the topic), so replays write the same ids. ``id_mode='random'``
    draws a random namespace each time it is called (once per batch) and derives
    the id from it and the position: copies of a position within the batch share
    an id, while a replay in a later batch gets new ones.
    """
    if id_mode not in ("stable", "random"):
        raise ValueError(f"id_mode must be 'stable' or 'random', not {id_mode!r}")
    supplied = F.col("id")
    if id_mode == "stable":
        ns: Column = F.lit(namespace) if namespace is not None else F.col("topic")
        generated = stable_id(ns, F.col("partition"), F.col("offset"))
    else:
        generated = stable_id(F.lit(uuid.uuid4().hex), F.col("partition"), F.col("offset"))
    out = parsed.withColumn("supplied", supplied).withColumn("id_status", id_status(supplied))
    return out.withColumn("id", F.coalesce(canonical_id(supplied), generated))


def conform_to_table(resolved: DataFrame, columns: list[str] = TABLE_COLUMNS) -> DataFrame:
    """Rows aligned with the table: position, then the table columns in order, absent ones NULL."""
    present = set(resolved.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    return resolved.select("partition", "offset", *cols)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """The corrupt messages, one per position: topic, partition, offset, corrupt and value.

    Copies are dropped before the filter. Catalyst would push it below the step that spreads the scan over
    the cores, and parse there on one core for a topic that lies in one row group.
    """
    flagged = parse_records(messages).select(*POSITION, "corrupt", F.when(F.col("corrupt"), F.col("value")).alias("value"))
    return dedupe_positions(flagged).filter(F.col("corrupt"))


def message_rejects(parsed: DataFrame) -> DataFrame:
    """Corrupt messages in the reject-table layout (source 'message', position = offset)."""
    corrupt = parsed.filter(F.col("corrupt"))
    return corrupt.select(
        F.lit("message").alias("source"),
        F.col("offset").alias("position"),
        F.col("partition"),
        F.lit(CORRUPT_MESSAGE).alias("reject_reason"),
        utf8_text(F.col("value")).alias("payload"),
    )


def user_rows(
    messages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    id_mode: str = "stable",
    namespace: str | None = None,
    on_corrupt: str = "keep",
) -> DataFrame:
    """Topic messages to conformed user rows: select topic, parse, resolve ids, conform.

    ``on_corrupt='keep'`` turns a corrupt message into a row of NULL fields under a
    generated id, as the original consumer did; ``'reject'`` leaves it out.
    """
    if on_corrupt not in ("keep", "reject"):
        raise ValueError(f"on_corrupt must be 'keep' or 'reject', not {on_corrupt!r}")
    parsed = parse_records(select_topic(messages, topic))
    if on_corrupt == "reject":
        parsed = parsed.filter(~F.col("corrupt"))
    return conform_to_table(resolve_ids(parsed, id_mode, namespace))


__all__ = [
    "POSITION",
    "USER_FIELDS",
    "select_topic",
    "dedupe_positions",
    "first_positions",
    "decode_values",
    "parse_records",
    "expand_records",
    "resolve_ids",
    "conform_to_table",
    "corrupt_messages",
    "message_rejects",
    "user_rows",
]
