"""Exporting the current user table as JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import TABLE_COLUMNS


def export_json_lines(users: DataFrame, location: str) -> DataFrame:
    """Write one JSON object per row (all 12 keys, NULL as null) to a folder of text files.

    Returns (id, json) read back from the written files.
    """
    line = F.to_json(F.struct(*TABLE_COLUMNS), {"ignoreNullFields": "false"})
    users.select(line.alias("value")).write.mode("errorifexists").text(location)
    written = users.sparkSession.read.text(location)
    return written.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))
