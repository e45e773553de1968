"""Command line: run a job over a tables folder, or the streaming consumer.

    spark-submit --py-files tidewater.zip tidewater/cli.py job consume_user_records /data/tables --out /data/out/users
    python -m tidewater consume --kafka broker:29092 --table /tables/users \\
        --rejects /tables/rejects --metrics /tables/metrics --checkpoint /checkpoints/users
    python -m tidewater produce --url https://api.example/person --requests 300 --root /data/runs/1 --kafka broker:29092

The session comes from ``SparkSession.builder.getOrCreate()``, so spark-submit
settings (master, ``spark.checkpoint.dir``, Kafka packages) apply.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import consumer, messages, people, producer
from tidewater.sinks.logs import MetricsLog, RejectTable
from tidewater.sinks.user_table import UserTable
from tidewater.sources.fetch import fetch_responses
from tidewater.sources.topic import read_topic_stream
from tidewater.streaming import jobs
from tidewater.streaming.consumer import ConsumerSink, run_stream

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job that takes (spark, tables_dir), by function name."""
    found: dict[str, Job] = {}
    for module in (producer, consumer, messages, people, jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job over a tables folder")
    job.add_argument("name", choices=sorted(available_jobs()))
    job.add_argument("tables_dir")
    job.add_argument("--out", help="write the result here (Parquet); without it, print --show rows")
    job.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("consume", help="run the streaming consumer")
    stream.add_argument("--kafka", help="bootstrap servers; without it --source names a folder of Kafka-shaped Parquet")
    stream.add_argument("--source")
    stream.add_argument("--topic", default="user_data")
    stream.add_argument("--table", required=True)
    stream.add_argument("--rejects", required=True)
    stream.add_argument("--metrics", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--on-corrupt", choices=["keep", "reject"], default="keep")
    stream.add_argument("--id-mode", choices=["stable", "random"], default="stable")
    stream.add_argument("--trigger-seconds", type=float, default=5.0)
    stream.add_argument("--timeout-seconds", type=float, default=300.0)
    stream.add_argument("--max-per-trigger", type=int)
    stream.add_argument("--preview", type=int, default=0, help="print so many rows of each batch; they hold personal data")
    produce = sub.add_parser("produce", help="fetch responses, flatten them and publish the records")
    produce.add_argument("--url", required=True)
    produce.add_argument("--requests", type=int, required=True)
    produce.add_argument("--root", required=True, help="a new folder for landed responses, rejects and outcomes")
    produce.add_argument("--run-id", type=int, default=0)
    produce.add_argument("--kafka", help="bootstrap servers; without it the topic is a folder under --root")
    produce.add_argument("--topic", default="user_data")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or SparkSession.builder.appName("tidewater").getOrCreate()
    if args.command == "job":
        result = available_jobs()[args.name](spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return result
    if args.command == "produce":
        requests = spark.range(args.requests).select(F.col("id").alias("request_id"), F.lit(args.run_id).cast("long").alias("run_id"),
                                                     F.lit(args.url).alias("url"))
        broker = {"broker": "kafka", "options": {"kafka.bootstrap.servers": args.kafka}} if args.kafka else {}
        result = producer.publish_fetched(fetch_responses(requests, keep=["request_id", "run_id"]), args.root, topic=args.topic, **broker)
        result.groupBy("outcome").count().show()
        return result
    sink = ConsumerSink(
        UserTable(spark, args.table),
        RejectTable(spark, args.rejects),
        MetricsLog(spark, args.metrics),
        topic=args.topic,
        id_mode=args.id_mode,
        on_corrupt=args.on_corrupt,
        preview_rows=args.preview,
    )
    sink.table.ensure()
    if args.kafka:
        stream = read_topic_stream(spark, None, args.topic, "kafka", {"kafka.bootstrap.servers": args.kafka},
                                   args.max_per_trigger)
    else:
        stream = read_topic_stream(spark, args.source, args.topic, max_per_trigger=args.max_per_trigger)
    run_stream(stream, sink.process_batch, args.checkpoint, args.trigger_seconds, args.timeout_seconds,
               stop_when_caught_up=False)
    return sink.table.current()


if __name__ == "__main__":
    main()
