"""Keyed upsert as an aggregation: the latest write per key wins the whole row.

``max_by`` is combined on the map side before the shuffle, so a hot key that
holds a large share of the writes reaches the reducer as one row per map task
instead of all of its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import USER_FIELDS

ORDER = ["offset", "partition"]


def latest_per_key(
    rows: DataFrame,
    key: str = "id",
    order: list[str] = ORDER,
    columns: list[str] = USER_FIELDS,
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple, all columns taken from it.

    NULLs in the winning row are kept (they erase earlier values). Shuffles by key.
    """
    carried = list(columns) + (list(order) if keep_order else [])
    winner = F.max_by(F.struct(*carried), F.struct(*order))
    return rows.groupBy(key).agg(winner.alias("_winner")).select(key, *[F.col(f"_winner.{c}").alias(c) for c in carried])
