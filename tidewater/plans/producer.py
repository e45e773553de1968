"""Producer jobs: raw API responses into flat user records on the topic, and producer audits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import delivery, reports
from tidewater.operators.messages import corrupt_messages, message_rejects
from tidewater.operators.responses import (
    check_required_fields,
    dedupe_requests,
    filter_responses,
    flatten_profiles,
    format_addresses,
    response_outcomes,
    response_rejects,
    unwrap_envelope,
)
from tidewater.plans import inputs
from tidewater.plans.consumer import new_sink
from tidewater.schemas import DEFAULT_TOPIC, USER_FIELDS
from tidewater.sinks.landing import land_responses
from tidewater.sinks.logs import RejectTable
from tidewater.sinks.topic import SendError, publish
from tidewater.sources.fetch import ReplayTransport, fetch_responses
from tidewater.sources.tables import read_table, spread
from tidewater.streaming.consumer import ConsumerSink, consume_batch
from tidewater.sources.topic import read_topic
from tidewater.workspace import fresh_dir

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["request_id", *USER_FIELDS, "value"]


@dataclass
class ProducerRun:
    records: DataFrame
    deliveries: DataFrame
    rejects: RejectTable
    topic_path: str


def run_producer(
    responses: DataFrame,
    root: str,
    partitions: int = 8,
    topic: str = DEFAULT_TOPIC,
    broker: str | None = None,
    options: dict[str, str] | None = None,
) -> ProducerRun:
    """Land responses, validate and flatten them, quarantine rejects and publish accepted records.

    Every step reads the landed table, so nothing fetches twice. Each body is
    parsed once into an outcomes table (reject reason or flat record per request),
    from which the reject table and the published records are read. ``broker`` is the
    format of a live topic, such as ``kafka``, written with ``options``; without it the
    topic is a folder under ``root``.
    """
    spark = responses.sparkSession
    landed = land_responses(responses, f"{root}/landing")
    response_outcomes(spread(landed.drop("fetch_date"))).write.mode("errorifexists").parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    rejects = RejectTable(spark, f"{root}/rejects")
    rejects.append(response_rejects(outcomes), batch_id=0)
    records = flatten_profiles(outcomes).select(*RECORD_COLUMNS)
    if broker:
        deliveries = publish(records, topic, delivery_log=f"{root}/deliveries", fmt=broker, options=options)
        log.info("published to topic %s through %s", topic, broker)
    else:
        deliveries = publish(records, topic, f"{root}/topic", f"{root}/deliveries", partitions)
        log.info("published to %s/topic, delivery log at %s/deliveries", root, root)
    return ProducerRun(records, deliveries, rejects, f"{root}/topic")


def produce_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: one flat record (11 fields + JSON value) per accepted request, published."""
    run = run_producer(inputs.responses(spark, tables_dir), fresh_dir(spark, "produce"))
    return run.records


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each accepted record landed on the topic: request_id, topic, partition, offset, value."""
    run = run_producer(inputs.responses(spark, tables_dir), fresh_dir(spark, "publish"))
    return run.deliveries


def ingest_responses_to_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: responses through the producer, the topic and the consumer into the user table."""
    run = run_producer(inputs.responses(spark, tables_dir), fresh_dir(spark, "end-to-end"))
    sink: ConsumerSink = new_sink(spark, "end-to-end-consumer")
    return consume_batch(read_topic(spark, run.topic_path), sink)


def response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses landed once per request in a table partitioned by fetch date."""
    return land_responses(inputs.responses(spark, tables_dir), fresh_dir(spark, "landing"))


def response_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses without transport error, outside 4xx/5xx, with a JSON body."""
    return filter_responses(inputs.responses(spark, tables_dir))


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element of results of each kept response, with the array length."""
    return unwrap_envelope(inputs.responses(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required paths missing from each first result."""
    return check_required_fields(inputs.responses(spark, tables_dir))


def profile_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat fields of each complete first result, with whether the postcode was a number."""
    flat = flatten_profiles(inputs.outcomes(spark, tables_dir))
    return flat.select("request_id", *USER_FIELDS, "post_code_is_number")


def address_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-line address of each first result."""
    return format_addresses(inputs.responses(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record serialised as UTF-8 JSON bytes."""
    flat = flatten_profiles(inputs.outcomes(spark, tables_dir))
    return flat.select("request_id", F.encode("value", "UTF-8").alias("value"))


def reject_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused response and corrupt message with its reason, via the reject table."""
    rejects = RejectTable(spark, fresh_dir(spark, "rejects"))
    rejects.append(response_rejects(inputs.outcomes(spark, tables_dir)), batch_id=0)
    rejects.append(message_rejects(corrupt_messages(inputs.messages(spark, tables_dir))), batch_id=1)
    return rejects.read()


def producer_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer run: requests, accepted, each reject reason, fetch span and accepted rate."""
    return reports.producer_run_metrics(inputs.runs(spark, tables_dir), inputs.outcomes(spark, tables_dir))


def run_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests started after their run's 300-second fetch window had closed."""
    return reports.run_window_audit(inputs.runs(spark, tables_dir), inputs.requests(spark, tables_dir))


def producer_pacing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: spacing between consecutive requests and short gaps after a success."""
    return reports.producer_pacing_report(inputs.requests(spark, tables_dir))


def host_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer host: requests and the share lost to transport or HTTP errors."""
    return reports.host_error_rates(inputs.runs(spark, tables_dir), inputs.requests(spark, tables_dir))


def response_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily response counts by HTTP status, transport failures as their own group."""
    return reports.response_status_daily(inputs.requests(spark, tables_dir))


def approx_fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile of response time."""
    return reports.approx_fetch_latency_quantiles(inputs.requests(spark, tables_dir))


def daily_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: responses fetched, accepted and rejected; messages and corrupt values seen."""
    return reports.daily_ingest_summary(inputs.outcomes(spark, tables_dir), inputs.parsed(spark, tables_dir))


def api_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch one response per logged request on executors, replaying the logged answers.

    Requests carry their logged answer and :class:`ReplayTransport` serves it, so
    the fetch path (per-task transport, errors as rows) runs without the network.
    """
    logged = dedupe_requests(inputs.responses(spark, tables_dir)).select(
        "request_id",
        "run_id",
        F.col("status").alias("logged_status"),
        F.col("body").alias("logged_body"),
        F.col("error").alias("logged_error"),
    )
    return fetch_responses(logged, ReplayTransport, keep=["request_id", "run_id"])


def paced_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each request was paced: seconds since its run began, and since the previous response of the run had arrived."""
    return reports.request_pauses(inputs.runs(spark, tables_dir), inputs.requests(spark, tables_dir))


def publish_fetched(responses: DataFrame, root: str, **target) -> DataFrame:
    """Publish the usable ones of ``responses`` and account for every request: outcome, place on the topic and value.

    ``target`` is passed to :func:`run_producer`. A record that the broker refused or did not acknowledge is send_failed.
    """
    spark = responses.sparkSession
    nowhere = {"topic": F.lit(None).cast("string"), "partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("long")}
    try:
        sent = run_producer(responses, root, **target).deliveries.withColumn("outcome", F.lit("published"))
    except SendError as failure:
        log.error("no record was acknowledged: %s", failure)
        sent = None
    if sent is None or target.get("broker"):
        usable = flatten_profiles(spark.read.parquet(f"{root}/outcomes")).select("request_id", "value")
        failed = (usable if sent is None else usable.join(sent.select("request_id"), "request_id", "left_anti")).withColumns(
            {"outcome": F.lit("send_failed"), **nowhere})
        sent = failed if sent is None else sent.unionByName(failed)
    refused = RejectTable(spark, f"{root}/rejects").read().select(F.col("position").alias("request_id"), F.col("reject_reason").alias("outcome"))
    columns = ["request_id", "outcome", "topic", "partition", "offset", "value"]
    return sent.unionByName(refused, allowMissingColumns=True).select(columns)


def fetch_and_publish(spark: SparkSession, tables_dir: str, **target) -> DataFrame:
    """Fetch each request, check and flatten its answer, publish it, and account for every request."""
    return publish_fetched(api_fetch(spark, tables_dir), fresh_dir(spark, "fetch-and-publish"), **target)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, whether its record was sent, written to the user table, lost on the way or stored twice."""
    logs = (read_table(spark, tables_dir, name) for name in ("send_log", "write_log"))
    return delivery.delivery_audit(inputs.outcomes(spark, tables_dir), *logs)


def resend_lost_records(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "user_profiles",
    earlier_sends: DataFrame | None = None,
    broker: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish again every accepted record that never reached the user table; which ones, and why they were lost.

    The new sends are logged in the form of ``send_log``. Passed as ``earlier_sends`` to a later run, they keep it from
    sending a record again that is still on its way.
    """
    root = fresh_dir(spark, "resend")
    sends, writes = (read_table(spark, tables_dir, name) for name in ("send_log", "write_log"))
    if earlier_sends is not None:
        sends = sends.unionByName(earlier_sends)
    response_outcomes(inputs.responses(spark, tables_dir)).write.parquet(f"{root}/outcomes")
    accepted = flatten_profiles(spark.read.parquet(f"{root}/outcomes"))
    accepted.join(delivery.lost_requests(accepted, sends, writes), "request_id").write.parquet(f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    error = "not acknowledged"
    try:
        if broker:
            sent = publish(lost, topic, delivery_log=f"{root}/deliveries", fmt=broker, options=options)
        else:
            # The folder stands for the same topic, so its offsets follow all that the logs know.
            ends = sends.agg(F.max("offset")).first()[0], writes.agg(F.max("until_offset")).first()[0]
            sent = publish(lost, topic, f"{root}/topic", f"{root}/deliveries", partitions=4, first_offset=max(e or 0 for e in ends) + 1)
    except SendError as failure:
        log.error("no record was acknowledged: %s", failure)
        sent, error = lost.limit(0).selectExpr("request_id", "cast(null as int) as partition", "cast(null as bigint) as offset"), str(failure)
    places = sent.select("request_id", "partition", "offset", F.lit(True).alias("sent"))
    lost.select("request_id").join(places, "request_id", "left").select(
        "request_id", F.current_timestamp().alias("logged_at"), F.lit(topic).alias("topic"), "partition", "offset",
        F.when(F.col("sent").isNull(), F.lit(error)).alias("error")).write.parquet(f"{root}/send_log")
    return lost.select("request_id", "reason", *USER_FIELDS)


def end_to_end_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted request, the time from its fetch to the first write of its record."""
    logs = (read_table(spark, tables_dir, name) for name in ("send_log", "write_log"))
    return delivery.end_to_end_latency(inputs.outcomes(spark, tables_dir), *logs)
