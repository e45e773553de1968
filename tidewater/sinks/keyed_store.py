"""A user table in a store with primary keys, where the write with the latest time wins.

Every write carries its time and position, so the winner does not depend on the order,
the batching or the repetition of writes. A store with native keys resolves them itself,
by the write-time option of its connector; the local form keeps all writes and resolves
them on reading.

A store with native keys is reached through its DataSource V2 catalog, configured in the
session as ``spark.sql.catalog.<name>``. Keyspace, table and primary key are then made in
the store itself.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.people import winning_writes
from tidewater.schemas import TABLE_COLUMNS

COLUMNS = ", ".join(f"`{c}` STRING" for c in TABLE_COLUMNS) + ", `at` TIMESTAMP, `partition` INT, `offset` BIGINT"
ORDER = ["at", "offset", "partition"]  # rows of an export have offset -1, so a message written at the same time wins


def _properties(clause: str, values: dict[str, str]) -> str:
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f" {clause} ({', '.join(f'{quoted(k)} = {quoted(v)}' for k, v in values.items())})" if values else ""


@dataclass
class KeyedStore:
    """``fmt`` and ``options`` go to the writer as given. Without a ``location`` the connector finds the table by its options.

    With a ``catalog``, the table is found by name there and partitioned by ``id``, which such stores take as its primary
    key. ``keyspace_properties`` (as replication) and ``table_properties`` are for the store to read.
    """

    spark: SparkSession
    keyspace: str
    table: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    location: str | None = None
    keyspace_location: str | None = None
    catalog: str | None = None
    keyspace_properties: dict[str, str] = field(default_factory=dict)
    table_properties: dict[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return ".".join(f"`{part}`" for part in (self.catalog, self.keyspace, self.table) if part)

    def ensure(self) -> "KeyedStore":
        """Create keyspace and table if absent; a failure raises."""
        if self.catalog:
            keyspace = self.name.rpartition(".")[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {keyspace}{_properties('WITH DBPROPERTIES', self.keyspace_properties)}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({COLUMNS}) USING {self.fmt} PARTITIONED BY (`id`)"
                           + _properties("TBLPROPERTIES", self.table_properties))
            return self
        where = f" LOCATION '{self.keyspace_location}'" if self.keyspace_location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.keyspace}{where}")
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.keyspace}.{self.table} ({COLUMNS}) USING {self.fmt}{where}")
        return self

    def write(self, writes: DataFrame) -> None:
        """Add writes (12 columns, at, partition, offset), one per id; a failed write raises."""
        writer = winning_writes(writes, ORDER).select(*TABLE_COLUMNS, "at", "partition", "offset").write
        writer = writer.format(self.fmt).options(**self.options).mode("append")
        if self.catalog:
            writer.partitionBy("id").saveAsTable(self.name)
        else:
            writer.save(self.location)

    def read(self) -> DataFrame:
        """One row per id: the 12 columns and written_at, the winner's time."""
        reader = self.spark.read.options(**self.options)
        writes = reader.table(self.name) if self.catalog else reader.format(self.fmt).load(self.location)
        return winning_writes(writes, ORDER).select(*TABLE_COLUMNS, "at").withColumnRenamed("at", "written_at")
