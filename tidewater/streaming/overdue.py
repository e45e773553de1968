"""Watching deliveries live: sent records that the consumer has not written in time.

The producer's log of sends and the consumer's log of writes are read as one stream. Each
batch adds its sends to those still open, closes what has been written, and reports a record
when its time is up by the latest log entry. Only open records are carried from batch to
batch. Log rows may arrive in any order: a report is withdrawn on reading if an entry that
came later shows that the record was in time.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType, TimestampType

from tidewater.operators.delivery import PLACE, first_writes
from tidewater.streaming.seen import BatchFiles

RECORD = ["request_id", *PLACE, "offset"]
SENDS = (StructType().add("request_id", LongType()).add("topic", StringType()).add("partition", IntegerType()).add("offset", LongType())
         .add("sent_at", TimestampType()))
WRITES = (StructType().add("topic", StringType()).add("partition", IntegerType()).add("from_offset", LongType()).add("until_offset", LongType())
          .add("written_at", TimestampType()))


def log_entries(send_log: DataFrame, write_log: DataFrame) -> DataFrame:
    """Both logs as one stream: a send has an offset, a write a range of them."""
    none = lambda name: F.lit(None).cast("long").alias(name)
    sends = send_log.filter("partition is not null and offset is not null").select(
        "request_id", *PLACE, "offset", none("from_offset"), none("until_offset"), F.col("logged_at").alias("at"))
    writes = write_log.select(none("request_id"), *PLACE, none("offset"), "from_offset", "until_offset", F.col("written_at").alias("at"))
    return sends.unionByName(writes)


@dataclass
class OverdueRecords:
    """Records not written within ``limit_s`` seconds after they were sent, kept under ``location``."""

    spark: SparkSession
    location: str
    limit_s: int = 300

    def __post_init__(self):
        self.writes, self.open, self.reports = (BatchFiles(self.spark, f"{self.location}/{name}") for name in ("writes", "open", "reports"))

    def _in_time(self) -> Column:
        limit = F.unix_micros("sent_at") + F.lit(self.limit_s * 1_000_000)
        return F.coalesce(F.unix_micros("written_at") <= limit, F.lit(False))

    def _late(self, sends: DataFrame) -> DataFrame:
        """The records of ``sends`` without a write in time so far, each with its earliest time."""
        records = sends.groupBy(*RECORD).agg(F.min("sent_at").alias("sent_at"))
        writes = first_writes(records.select(*PLACE, "offset").distinct(), self.writes.read(WRITES))
        return records.join(writes, [*PLACE, "offset"], "left").filter(~self._in_time()).select(*SENDS.fieldNames())

    def process_batch(self, entries: DataFrame, batch_id: int) -> None:
        """Handle one batch of :func:`log_entries`. A batch that comes again has the same result."""
        entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.writes.write(entries.filter("offset is null").withColumnRenamed("at", "written_at").select(*WRITES.fieldNames()), batch_id)
            sends = entries.filter("offset is not null").withColumnRenamed("at", "sent_at").select(*SENDS.fieldNames())
            late = self._late(sends.unionByName(self.open.read(SENDS, batch_id - 1))).persist(StorageLevel.MEMORY_AND_DISK)
            now = entries.agg(F.max("at")).first()[0]
            up = F.col("sent_at") + F.make_dt_interval(secs=F.lit(self.limit_s)) < F.lit(now)
            self.reports.write(late.filter(up), batch_id)
            self.open.write(late.filter(~up), batch_id)
            late.unpersist()
        finally:
            entries.unpersist()

    def current(self, ended_with: int | None = None) -> DataFrame:
        """One row per overdue record. After the logs have ended with batch ``ended_with``, records still open are overdue too."""
        found = self.reports.read(SENDS)
        if ended_with is not None:
            found = found.unionByName(self.open.read(SENDS, ended_with))
        return self._late(found)
