"""Ordered scans within a group that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group (a topic
partition, a producer run) into one task. Here rows are first cut into blocks
of the ordering value and each block is scanned on its own. The carry-in from
earlier blocks comes from a per-block summary, smaller than the data by the
block size, which is joined back on (group, block), a unique key, so no task
receives more than one block of rows.

The summary is aggregated from the windowed rows, which are already
partitioned by (group, block); the join back uses null-safe equality so no
inferred filter changes either branch, and Spark reuses that one shuffle for
both instead of reading and shuffling the input twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"


def _carry_join(rows: DataFrame, carry: DataFrame, group: list[str]) -> DataFrame:
    keys = [*group, _BLOCK]
    renamed = carry.select(*[F.col(k).alias("_c_" + k) for k in keys], *[c for c in carry.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed["_c_" + k]) for k in keys]
    return rows.join(renamed, cond, "left").drop(*["_c_" + k for k in keys])


def previous_row(
    df: DataFrame,
    group: list[str],
    order: list[str],
    carry: list[str],
    block_of: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the group
    in ``order`` (NULL on the first row). ``block_of`` must be non-decreasing in ``order``."""
    rows = df.withColumn(_BLOCK, block_of)
    inner = Window.partitionBy(*group, _BLOCK).orderBy(*order)
    key = F.struct(*order, *[c for c in carry if c not in order])
    for c in carry:
        rows = rows.withColumn(prefix + c, F.lag(c).over(inner))
    rows = rows.withColumn("_first_in_block", F.row_number().over(inner) == 1)
    # The last row of each block, then the last row of the nearest earlier block.
    last = rows.groupBy(*group, _BLOCK).agg(F.max(key).alias("_last"))
    by_block = Window.partitionBy(*group).orderBy(_BLOCK)
    carry_in = last.select(*group, _BLOCK, F.lag("_last").over(by_block).alias("_carry"))
    joined = _carry_join(rows, carry_in, group)
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first_in_block"), F.col(f"_carry.{c}")).otherwise(F.col(prefix + c))
        )
    return joined.drop(_BLOCK, "_first_in_block", "_carry")


def prior_max(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    block_of: Column,
    out: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the group in ``order``
    (NULL when there is none). ``initial`` (group columns + ``value``) seeds each group
    with a maximum carried over from earlier input, such as a previous micro-batch."""
    rows = df.withColumn(_BLOCK, block_of)
    inner = Window.partitionBy(*group, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max(value).over(inner))
    per_block = rows.groupBy(*group, _BLOCK).agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_block.select(*group, _BLOCK, F.max("_block_max").over(earlier).alias("_carry"))
    joined = _carry_join(rows, carry_in, group)
    if initial is not None:
        seed = initial.groupBy(*group).agg(F.max(value).alias("_seed"))
        joined = joined.join(seed, group, "left")
    else:
        joined = joined.withColumn("_seed", F.lit(None).cast(df.schema[value].dataType))
    return joined.withColumn(out, F.greatest("_within", "_carry", "_seed")).drop(
        _BLOCK, "_within", "_carry", "_seed"
    )


def prior_sum(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    block_of: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the group in ``order`` (0 on the first row)."""
    rows = df.withColumn(_BLOCK, block_of)
    inner = Window.partitionBy(*group, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    per_block = rows.groupBy(*group, _BLOCK).agg(F.sum(value).alias("_block_sum"))
    earlier = Window.partitionBy(*group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_block.select(*group, _BLOCK, F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_carry"))
    joined = _carry_join(rows, carry_in, group)
    return joined.withColumn(out, F.col("_within") + F.coalesce(F.col("_carry"), F.lit(0))).drop(
        _BLOCK, "_within", "_carry"
    )
