"""Landing raw responses once per request, before any transformation.

The landed table is partitioned by fetch date. A rerun appends only request
ids that are not landed yet; the anti-join is on (fetch_date, request_id), so
only the landed dates present in the new input need to be read.

Each row group carries a Bloom filter of its request ids, as ids lie in no order within
a date. Finding a few requests reads only the row groups that may hold them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import utc_day
from tidewater.schemas import RESPONSE_COLUMNS, RESPONSE_SCHEMA

LANDING_SCHEMA = T.StructType(RESPONSE_SCHEMA.fields + [T.StructField("fetch_date", T.DateType(), True)])

# The adaptive filter takes the smallest size that fits a row group's ids.
BLOOM_FILTER = {"parquet.bloom.filter.enabled#request_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
PUSHED_IDS = 10  # longer lists reach the scan only as their range (spark.sql.parquet.pushdown.inFilterThreshold)


def read_landed(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(location)


def landed_requests(spark: SparkSession, location: str, request_ids: list[int]) -> DataFrame:
    """The landed responses of some requests, found by the row groups' filters; ids that never landed give no row."""
    landed, ids = read_landed(spark, location), sorted(set(request_ids))
    found = [landed.filter(F.col("request_id").isin(ids[i: i + PUSHED_IDS])) for i in range(0, len(ids), PUSHED_IDS)]
    return reduce(DataFrame.unionAll, found, landed.filter(F.lit(False)))


def land_responses(responses: DataFrame, location: str) -> DataFrame:
    """Append responses not yet landed (one row per request_id) and return the landed table.

    Copies are removed with one shuffle by request_id. The rows are then rebalanced by
    fetch date: small dates give one file each, and a date with most rows is split.
    """
    spark = responses.sparkSession
    dated = responses.select(*RESPONSE_COLUMNS).withColumn("fetch_date", utc_day(F.col("fetched_at")))
    fresh = dated.dropDuplicates(["request_id"])
    try:
        first, last = dated.agg(F.min("fetch_date"), F.max("fetch_date")).first()
        landed = read_landed(spark, location).filter(F.col("fetch_date").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(landed.select("fetch_date", "request_id"), ["fetch_date", "request_id"], "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    fresh = fresh.select(*LANDING_SCHEMA.fieldNames()).hint("rebalance", "fetch_date")
    fresh.write.options(**BLOOM_FILTER).mode("append").partitionBy("fetch_date").parquet(location)
    return read_landed(spark, location)
