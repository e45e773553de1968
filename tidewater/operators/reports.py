"""Audits and analytics over responses, topic messages and user tables.

Each report is a DataFrame transform. Aggregations combine on the map side;
ordered scans use :mod:`tidewater.operators.sequence`; totals are scalar
subqueries, never cross joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import json_kind
from tidewater.functions.text import (
    is_blank,
    is_iso_instant,
    iso_instant,
    normalize_email,
    seconds_between,
    utc_day,
    utf8_text,
)
from tidewater.operators.sequence import previous_row, prior_max
from tidewater.operators.upsert import latest_per_key
from tidewater.schemas import RESPONSE_COLUMNS, TABLE_COLUMNS, TOPIC_COLUMNS, USER_FIELDS

FETCH_WINDOW_S = 300
OFFSET_BLOCK = 1 << 20
MINUTE_US = 60_000_000


# ---------------------------------------------------------------- people and ids


def duplicate_people_by_email(users: DataFrame) -> DataFrame:
    """Normalised e-mails held by two or more ids of a user table (one row per id)."""
    keyed = users.select("id", normalize_email(F.col("email")).alias("norm_email")).filter(
        F.col("norm_email").isNotNull()
    )
    grouped = keyed.groupBy("norm_email").agg(
        F.count("id").alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return grouped.filter(F.col("ids") >= 2)


def replay_duplicate_report(resolved: DataFrame) -> DataFrame:
    """Identical payloads without a usable id written at several positions.

    Expects one row per position with parsed fields and ``id_status``.
    """
    idless = resolved.filter(~F.col("corrupt") & F.col("id_status").isin("missing", "invalid"))
    grouped = idless.groupBy(*USER_FIELDS).agg(
        F.count(F.lit(1)).alias("positions"), F.min(F.struct("offset", "partition")).alias("_first")
    )
    return grouped.filter(F.col("positions") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "positions",
        F.col("email").alias("fingerprint_email"),
    )


def id_history(resolved: DataFrame) -> DataFrame:
    """Per resolved id: writes, first and last time, the winning position and distinct profiles."""
    return resolved.groupBy("id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max(F.struct("offset", "partition")).alias("_win"),
        F.count_distinct(F.struct(*USER_FIELDS)).alias("versions"),
    ).select(
        "id",
        "writes",
        "first_ts",
        "last_ts",
        F.col("_win.partition").alias("winning_partition"),
        F.col("_win.offset").alias("winning_offset"),
        "versions",
    )


def new_users_per_day(resolved: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Per UTC day: ids first written that day (absent from the existing table) and messages."""
    first_seen = resolved.groupBy("id").agg(F.min("timestamp").alias("first_ts"))
    new_ids = first_seen.join(existing_ids.select("id"), "id", "left_anti")
    per_day_new = new_ids.groupBy(utc_day(F.col("first_ts")).alias("day")).agg(F.count(F.lit(1)).alias("new_ids"))
    per_day_msgs = resolved.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    joined = per_day_msgs.join(per_day_new, "day", "left")
    return joined.select("day", F.coalesce("new_ids", F.lit(0)).alias("new_ids"), "messages")


def table_change_summary(merged: DataFrame, existing: DataFrame) -> DataFrame:
    """Each id of the merged table as inserted, updated or unchanged against the earlier export."""
    old = existing.select("id", *[F.col(c).alias("_old_" + c) for c in USER_FIELDS], F.lit(True).alias("_had"))
    joined = merged.join(old, "id", "left")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old_" + c)), F.lit(c)) for c in USER_FIELDS])
    )
    return joined.select(
        "id",
        F.when(F.col("_had").isNull(), F.lit("inserted"))
        .when(F.size(diffs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
        .alias("change"),
        F.when(F.col("_had").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    )


def id_status_daily(resolved: DataFrame) -> DataFrame:
    """Per UTC day: messages and how their ids were resolved."""
    return resolved.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("id_status") == "kept").alias("kept"),
        F.count_if(F.col("id_status") == "invalid").alias("invalid"),
        F.count_if(F.col("id_status") == "missing").alias("missing"),
    )


def id_conflict_report(resolved: DataFrame) -> DataFrame:
    """Kept supplied ids that arrive with two or more distinct normalised e-mails."""
    kept = resolved.filter(F.col("id_status") == "kept")
    grouped = kept.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(normalize_email(F.col("email"), empty_as_null=False)).alias("emails"),
        F.count_distinct("phone").alias("phones"),
    )
    return grouped.filter(F.col("emails") >= 2)


def top_ids_by_messages(resolved: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids written most often (ties by id), with their share of all positions."""
    counts = resolved.groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.desc("messages"), F.asc("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("id")))
    return top.select(
        rank.cast("int").alias("rank"), "id", "messages", (F.col("messages") / total).cast("double").alias("share")
    )


def heavy_hitter_ids(resolved: DataFrame, support: float = 0.01) -> DataFrame:
    """Ids holding at least ``support`` of all positions, with their counts.

    Counts are exact (partial aggregation keeps the shuffle at one row per id and
    map task), which meets any error bound an estimate would be held to.
    """
    counts = resolved.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(support)).select(
        "id", F.col("n").cast("double").alias("est_messages")
    )


def approx_distinct_ids_per_partition(resolved: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per topic partition: exact positions and a HyperLogLog++ estimate of distinct ids.

    The default relative standard error (0.5%) keeps estimates within 3% with a wide
    margin; the sketch is 2^18 registers per partition, merged on the map side.
    """
    return resolved.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("id", rsd).cast("double").alias("est_ids"),
    )


def approx_distinct_emails_daily(resolved: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog++ estimate of distinct normalised e-mails, and messages with one."""
    with_email = resolved.filter(~F.col("corrupt") & F.col("email").isNotNull())
    return with_email.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct(normalize_email(F.col("email"), empty_as_null=False), rsd)
        .cast("double")
        .alias("est_emails"),
        F.count(F.lit(1)).alias("messages"),
    )


def daily_people(resolved: DataFrame, precision: int = 14) -> DataFrame:
    """(day, sketch, messages): what one day's messages with an e-mail add to a count of distinct people over any period.

    A sketch has at most 2**``precision`` bytes, and sketches of several days can be merged. At 14 the standard error is under 1%.
    """
    with_email = resolved.filter(~F.col("corrupt") & F.col("email").isNotNull())
    return with_email.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg(normalize_email(F.col("email"), empty_as_null=False), precision).alias("sketch"), F.count(F.lit(1)).alias("messages"))


def people_over_periods(days: DataFrame, lengths: list[int]) -> DataFrame:
    """(last_day, length_days, est_people, messages) for periods of each length that end on a day of ``days`` (:func:`daily_people`)."""
    ends = days.select(F.col("day").alias("last_day"))
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length_days")
    # Each day goes to the few periods that hold it; those ending on a day without messages are dropped.
    held = days.select("*", length).select("*", F.explode(F.sequence(F.lit(0), F.col("length_days") - 1)).alias("later"))
    periods = held.withColumn("last_day", F.date_add("day", F.col("later"))).join(ends, "last_day", "left_semi")
    return periods.groupBy("last_day", "length_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_people"), F.sum("messages").alias("messages"))


# ---------------------------------------------------------------- topic audits


def offset_gaps(positions: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges inside each topic partition (one row per distinct position)."""
    offsets = positions.select("partition", "offset")
    scanned = previous_row(
        offsets, ["partition"], ["offset"], ["offset"], F.floor(F.col("offset") / block_size), prefix="prev_"
    )
    gaps = scanned.filter(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


_RECORD_KEYS = TABLE_COLUMNS


def unknown_key_report(parsed: DataFrame) -> DataFrame:
    """Top-level keys of object messages that the 12-field schema ignores (case-sensitive)."""
    objects = parsed.filter(~F.col("corrupt"))
    keys = F.array_distinct(F.json_object_keys(utf8_text(F.col("value"))))
    unknown = F.filter(keys, lambda k: ~k.isin(*_RECORD_KEYS))
    exploded = objects.select(F.explode(unknown).alias("json_key"), "timestamp")
    return exploded.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_offset_ts")
    )


_VARIANT_RECORD = T.StructType([T.StructField(c, T.VariantType(), True) for c in TABLE_COLUMNS])


def type_mismatch_report(parsed: DataFrame) -> DataFrame:
    """Per field and JSON type, messages whose value for a schema key is not a string or null."""
    objects = parsed.filter(~F.col("corrupt"))
    typed = objects.select(F.from_json(utf8_text(F.col("value")), _VARIANT_RECORD, {"allowSingleQuotes": "false"}).alias("_t"))
    pairs = F.array(
        *[F.struct(F.lit(c).alias("field"), json_kind(F.col(f"_t.{c}")).alias("json_type")) for c in TABLE_COLUMNS]
    )
    exploded = typed.select(F.explode(pairs).alias("_p")).select("_p.*")
    mismatched = exploded.filter(F.col("json_type").isin("number", "boolean", "object", "array"))
    return mismatched.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


def late_messages(positions: DataFrame, block_size: int = OFFSET_BLOCK, initial: DataFrame | None = None) -> DataFrame:
    """Messages created earlier than a message logged before them in the same partition."""
    rows = positions.select("partition", "offset", "timestamp")
    scanned = prior_max(
        rows,
        ["partition"],
        ["offset"],
        "timestamp",
        F.floor(F.col("offset") / block_size),
        "prior_max_ts",
        initial=initial,
    )
    late = scanned.filter(F.col("timestamp") < F.col("prior_max_ts"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        "prior_max_ts",
        seconds_between(F.col("timestamp"), F.col("prior_max_ts")).alias("lateness_s"),
    )


def consumer_lag(positions: DataFrame, committed: DataFrame | None = None) -> DataFrame:
    """Per partition: latest offset, committed offset, pending positions and the oldest pending time.

    ``committed`` holds (partition, committed); a partition absent from it has nothing processed.
    """
    spark = positions.sparkSession
    if committed is None:
        committed = spark.createDataFrame([], "partition INT, committed BIGINT")
    # One committed offset per topic partition: bounded by the partition count, so broadcast.
    rows = positions.select("partition", "offset", "timestamp").join(
        F.broadcast(committed.select("partition", "committed")), "partition", "left"
    )
    pending = F.col("committed").isNull() | (F.col("offset") > F.col("committed"))
    return rows.groupBy("partition").agg(
        F.max("offset").alias("latest_offset"),
        F.first("committed", ignorenulls=True).alias("committed"),
        F.count_if(pending).alias("pending"),
        F.min(F.when(pending, F.col("timestamp"))).alias("oldest_pending_ts"),
    )


def _row_digest(columns: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def repeated_row_audit(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Raw rows logged more than once, with whether all copies are identical.

    Copies are compared by a SHA-256 digest of the whole row, so the shuffle carries
    a key and a digest per row instead of the rows themselves.
    """
    r = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(_row_digest(RESPONSE_COLUMNS)) == F.max(_row_digest(RESPONSE_COLUMNS))).alias(
            "identical"
        ),
    )
    r = r.filter(F.col("copies") > 1).select(
        F.lit("response").alias("source"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("request_id").alias("position"),
        "copies",
        "identical",
    )
    digest = _row_digest(TOPIC_COLUMNS)
    m = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), (F.min(digest) == F.max(digest)).alias("identical")
    )
    m = m.filter(F.col("copies") > 1).select(
        F.lit("message").alias("source"), "topic", "partition", F.col("offset").alias("position"), "copies", "identical"
    )
    return r.unionByName(m)


# ---------------------------------------------------------------- user table checks


def date_field_validation(users: DataFrame) -> DataFrame:
    """Current rows whose dob or registered_date is missing, malformed, or registered before birth."""
    dob, reg = F.col("dob"), F.col("registered_date")
    problem = (
        F.when(dob.isNull(), F.lit("dob_missing"))
        .when(~is_iso_instant(dob), F.lit("dob_invalid"))
        .when(reg.isNull(), F.lit("registered_missing"))
        .when(~is_iso_instant(reg), F.lit("registered_invalid"))
        .when(iso_instant(reg) < iso_instant(dob), F.lit("registered_before_birth"))
    )
    return users.select("id", "dob", "registered_date", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def field_null_profile(users: DataFrame) -> DataFrame:
    """Per table column: rows, NULLs, blank texts and distinct non-NULL values."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in TABLE_COLUMNS])
    long = users.select(F.explode(cells).alias("_c")).select("_c.*")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(is_blank(F.col("v"))).alias("blanks"),
        F.count_distinct("v").alias("distinct_values"),
    )


def current_users(rows: DataFrame) -> DataFrame:
    """The table a set of conformed rows produces: per id, the highest (offset, partition) wins."""
    return latest_per_key(rows).select(*TABLE_COLUMNS)


# ---------------------------------------------------------------- producer audits


def producer_run_metrics(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: requests, accepted records, each reject reason, fetch span and accepted rate.

    ``outcomes`` holds one row per request with its reject reason.
    """
    one = outcomes.select("request_id", "run_id", "fetched_at", "reject_reason")
    reasons = ["transport_error", "http_error", "invalid_json", "no_result", "missing_field"]
    per_run = one.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in reasons],
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    joined = runs.select("run_id", "state", "host", "started_at", "ended_at").join(per_run, "run_id", "left")
    counts = ["requests", "accepted", *reasons]
    return joined.select(
        "run_id",
        "state",
        "host",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "first_fetch",
        "last_fetch",
        F.try_divide(
            F.coalesce(F.col("accepted"), F.lit(0)).cast("double"), seconds_between(F.col("started_at"), F.col("ended_at"))
        ).alias("accepted_per_s"),
    )


def run_window_audit(runs: DataFrame, requests: DataFrame, window_s: int = FETCH_WINDOW_S) -> DataFrame:
    """Requests a run started after its fetch window (``window_s`` after start) had closed."""
    joined = requests.select("request_id", "run_id", "fetched_at").join(
        runs.select("run_id", "host", "started_at"), "run_id", "inner"
    )
    late = seconds_between(F.col("started_at"), F.col("fetched_at")) - F.lit(float(window_s))
    return joined.filter(late > 0).select("request_id", "run_id", "host", "fetched_at", late.alias("seconds_late"))


def producer_pacing_report(requests: DataFrame, block_us: int = MINUTE_US) -> DataFrame:
    """Per run: spacing between consecutive requests and how many short gaps follow a success."""
    rows = requests.select("request_id", "run_id", "fetched_at", "status")
    scanned = previous_row(
        rows,
        ["run_id"],
        ["fetched_at", "request_id"],
        ["fetched_at", "status"],
        F.floor(F.unix_micros(F.col("fetched_at")) / block_us),
    )
    gaps = scanned.filter(F.col("prev_fetched_at").isNotNull()).withColumn(
        "gap", seconds_between(F.col("prev_fetched_at"), F.col("fetched_at"))
    )
    return gaps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.avg("gap").alias("mean_gap_s"),
        F.count_if((F.col("gap") < 1.0) & (F.col("prev_status") == 200)).alias("short_after_success"),
    )


def request_pauses(runs: DataFrame, requests: DataFrame, block_us: int = MINUTE_US) -> DataFrame:
    """(run_id, request_id, fetched_at, after_start_s, pause_s): when each request was sent, from the start of its run
    and from the arrival of the run's previous response (NULL for the first one)."""
    arrived = F.timestamp_micros(F.unix_micros("fetched_at") + 1000 * F.coalesce("elapsed_ms", F.lit(0)))
    scanned = previous_row(requests.select("request_id", "run_id", "fetched_at", arrived.alias("arrived_at")), ["run_id"], ["fetched_at", "request_id"],
                           ["arrived_at"], F.floor(F.unix_micros("fetched_at") / block_us))
    return scanned.join(runs.select("run_id", "started_at"), "run_id", "left").select(
        "run_id", "request_id", "fetched_at", seconds_between(F.col("started_at"), F.col("fetched_at")).alias("after_start_s"),
        seconds_between(F.col("prev_arrived_at"), F.col("fetched_at")).alias("pause_s"))


def host_error_rates(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per producer host: requests and the share lost to transport or HTTP errors."""
    joined = requests.select("request_id", "run_id", "status", "error").join(
        runs.select("run_id", "host"), "run_id", "left"
    )
    http = F.col("error").isNull() & F.coalesce(F.col("status").between(400, 599), F.lit(False))
    grouped = joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("transport_errors"),
        F.count_if(http).alias("http_errors"),
    )
    return grouped.withColumn(
        "error_rate", ((F.col("transport_errors") + F.col("http_errors")) / F.col("requests")).cast("double")
    )


def response_status_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and HTTP status (NULL for transport failures): requests and mean response time."""
    return requests.groupBy(utc_day(F.col("fetched_at")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("elapsed_ms").alias("mean_elapsed_ms")
    )


def approx_fetch_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: response-time median, 90th and 99th percentile (rank error about 1/accuracy)."""
    timed = requests.filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    grouped = timed.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return grouped.select(
        "day", "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def daily_ingest_summary(outcomes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per UTC day: responses fetched, accepted and rejected, and messages and corrupt values seen.

    ``outcomes`` holds one row per request, ``parsed`` one per message position.
    """
    one = outcomes.select("request_id", "fetched_at", "reject_reason")
    resp = one.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("reject_reason").isNull()).alias("accepted")
    )
    msgs = parsed.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("corrupt")).alias("corrupt")
    )
    joined = resp.join(msgs, "day", "full")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return joined.select(
        "day", z("responses").alias("responses"), z("accepted").alias("accepted"),
        (z("responses") - z("accepted")).alias("rejected"), z("messages").alias("messages"), z("corrupt").alias("corrupt"),
    )


# Spelling classes of a supplied id, tested in this order.
ID_SPELLINGS = ["canonical", "upper_case", "braces", "urn_prefix", "unhyphenated", "other_kept", "invalid", "missing"]


def id_spelling_report(resolved: DataFrame) -> DataFrame:
    """Per spelling of the supplied id: messages, distinct resolved ids, and share of all positions.

    Shows which producers send ids in non-canonical forms that the consumer has
    to rewrite (upper case, braces, ``urn:uuid:``, no hyphens), and how many
    are unusable.
    """
    s = F.col("supplied")
    hyphenated = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    spelling = (
        F.when(F.col("id_status") == "missing", F.lit("missing"))
        .when(F.col("id_status") == "invalid", F.lit("invalid"))
        .when(s == F.col("id"), F.lit("canonical"))
        .when(s.rlike(hyphenated), F.lit("upper_case"))
        .when(s.startswith("{") & s.endswith("}"), F.lit("braces"))
        .when(s.startswith("urn:uuid:"), F.lit("urn_prefix"))
        .when(s.rlike(r"^[0-9a-fA-F]{32}$"), F.lit("unhyphenated"))
        .otherwise(F.lit("other_kept"))
    )
    counts = resolved.groupBy(spelling.alias("spelling")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("distinct_ids")
    )
    total = counts.select(F.sum("messages")).scalar()
    return counts.withColumn("share", (F.col("messages") / total).cast("double"))
