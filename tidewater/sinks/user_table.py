"""The keyed user table.

Parquet has no primary keys or MERGE, so the table is an append-only change
log of whole rows, each tagged with the topic position that wrote it. Reading
it takes the latest row per id. Writing the same rows again, in any batch
split or order, leaves the current rows unchanged, which is what makes a
replayed micro-batch harmless. :meth:`UserTable.compact` rewrites the current
rows to a new location when the log grows.

With ``buckets``, the log is kept by hash of the id: every write puts the rows of an
id into the files of its bucket, so reading the current rows moves no data between tasks.
Such a table is written and read through the catalog.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.upsert import latest_per_key
from tidewater.schemas import TABLE_COLUMNS, USER_FIELDS

CHANGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), c != "id") for c in TABLE_COLUMNS]
    + [T.StructField("partition", T.IntegerType(), True), T.StructField("offset", T.LongType(), True)]
)

# Rows loaded from an existing export lose to any message: Kafka offsets start at 0.
SEED_POSITION = -1


def same_place(held: str, wanted: str) -> bool:
    """Whether two locations name one folder; either may lack the scheme, and ``wanted`` may be relative."""
    held, wanted = (re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", x).rstrip("/") for x in (held, wanted))
    return held == wanted if wanted.startswith("/") else held.endswith(f"/{wanted}")


@dataclass
class UserTable:
    spark: SparkSession
    location: str
    name: str = "created_users"
    namespace: str = "spark_streams"
    namespace_location: str | None = None
    fmt: str = "parquet"
    buckets: int | None = None

    @property
    def qualified_name(self) -> str:
        """The 12-column keyed view: one row per id."""
        return f"{self.namespace}.{self.name}"

    @property
    def changes_name(self) -> str:
        """The change log behind the view."""
        return f"{self.namespace}.{self.name}_changes"

    def ensure(self) -> UserTable:
        """Create the namespace, the change log and the keyed view if absent.

        An existing table is left as it is. A DDL failure raises, so the job fails
        instead of writing nowhere; so does a table of this name in another location,
        whose readers would not see the rows written here. SQL users read ``namespace.name``: 12 columns,
        one row per id, the latest write winning.
        """
        where = f" LOCATION '{self.namespace_location}'" if self.namespace_location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`{where}")
        ns, name = self.namespace, self.name
        self._create_log(f"`{ns}`.`{name}_changes`", self.location)
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{ns}`.`{name}_changes`")
        held = described.filter("col_name = 'Location'").first()["data_type"]
        if not same_place(held, self.location):
            raise ValueError(f"{self.changes_name} lies in {held}, not in {self.location}")
        fields = ", ".join(f"'{c}', `{c}`" for c in USER_FIELDS)
        picked = ", ".join(f"w.`{c}` AS `{c}`" for c in USER_FIELDS)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{ns}`.`{name}` AS "
            f"SELECT id, {picked} FROM ("
            f"SELECT id, max_by(named_struct({fields}), named_struct('offset', `offset`, 'partition', `partition`)) AS w "
            f"FROM `{ns}`.`{name}_changes` GROUP BY id)"
        )
        return self

    def _create_log(self, name: str, location: str) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in CHANGE_SCHEMA.fields)
        clustered = f" CLUSTERED BY (id) INTO {self.buckets} BUCKETS" if self.buckets else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {self.fmt}{clustered} LOCATION '{location}'")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.changes_name)

    def write(self, conformed: DataFrame, reduce: bool = True) -> None:
        """Append conformed rows (position + 12 columns). A failed write raises.

        With ``reduce``, each id is first cut to its latest row of this input, so a
        hot id adds one row per write instead of one per message.
        """
        rows = conformed.select("partition", "offset", *TABLE_COLUMNS)
        if reduce:
            rows = latest_per_key(rows, keep_order=True)
        rows = rows.select(*CHANGE_SCHEMA.fieldNames())
        if self.buckets:
            # One file per bucket and write.
            rows.repartition(self.buckets, "id").write.insertInto(self.changes_name)
            return
        rows.write.mode("append").format(self.fmt).save(self.location)
        if self.exists():
            self.spark.catalog.refreshTable(self.changes_name)

    def seed(self, existing: DataFrame) -> None:
        """Load rows of an existing export (12 columns) so that any later message replaces them."""
        rows = existing.select(*TABLE_COLUMNS).withColumn("partition", F.lit(SEED_POSITION)).withColumn(
            "offset", F.lit(SEED_POSITION).cast("long")
        )
        self.write(rows, reduce=False)

    def changes(self) -> DataFrame:
        """Every row ever written, with the position that wrote it (none for a new table)."""
        if self.buckets:
            return self.spark.table(self.changes_name)
        try:
            return self.spark.read.schema(CHANGE_SCHEMA).format(self.fmt).load(self.location)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], CHANGE_SCHEMA)

    def current(self) -> DataFrame:
        """The table as of now: per id, the row from the highest (offset, partition)."""
        return latest_per_key(self.changes(), columns=USER_FIELDS).select(*TABLE_COLUMNS)

    def compact(self, new_location: str) -> UserTable:
        """Write the current rows (with their positions) to a new location and return that table.

        A table known to the catalog moves there too, so that SQL users see later writes.
        """
        latest = latest_per_key(self.changes(), keep_order=True).select(*CHANGE_SCHEMA.fieldNames())
        if self.buckets:
            # Only the catalog writes buckets; dropping the second name of a table with a location keeps its files.
            second = f"`{self.namespace}`.`{self.name}_compacted`"
            self._create_log(second, new_location)
            latest.write.insertInto(second.replace("`", ""))
            self.spark.sql(f"DROP TABLE {second}")
        else:
            latest.write.mode("errorifexists").format(self.fmt).save(new_location)
        if self.exists():
            self.spark.sql(f"ALTER TABLE `{self.namespace}`.`{self.name}_changes` SET LOCATION '{new_location}'")
            self.spark.catalog.refreshTable(self.changes_name)
        return UserTable(self.spark, new_location, self.name, self.namespace, self.namespace_location, self.fmt, self.buckets)
