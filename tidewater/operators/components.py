"""Connected components of a graph given as an edge table, by alternating star contractions.

Every round hangs each node's neighbours under the smallest node it knows, first
for the larger neighbours, then for the smaller ones, so paths shorten by a factor
each time and the rounds grow with the logarithm of the longest path, not with its
length. Minima are combined before each shuffle, so a node with very many
neighbours sends one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("_near")).select("src", F.least("src", "_near").alias("_low"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(lowest, "src")
        .select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = edges.join(lowest, "src").filter(F.col("dst") != F.col("_low"))
    return (
        moved.select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        .unionByName(lowest.select("src", F.col("_low").alias("dst")))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that has a link to another.

    ``edges`` has columns src and dst of one orderable type. Loops, repeated edges
    and edges with a NULL end are ignored.
    """
    edges = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before = _signature(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
