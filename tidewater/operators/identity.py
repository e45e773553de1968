"""Persons behind user rows: connected components over shared e-mail, username or phone.

Rows are linked through the identifiers they hold (a bipartite graph of ids
and identifier values), never by emitting all pairs that share a value. The
result is the smallest id of each connected component of that graph.

Clusters held by very many rows would put all those rows into
one task of a shuffle join, so they are split off: the few values above a
threshold (at most ``max_hot`` of them, which bounds their size) are joined by
broadcast, the rest by a normal shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_email
from tidewater.operators.components import connected_components


def _links(users: DataFrame) -> DataFrame:
    email = normalize_email(F.col("email"))
    username = F.when(F.col("username").isNotNull() & (F.col("username") != ""), F.col("username"))
    phone = F.when(F.col("phone").isNotNull() & (F.col("phone") != ""), F.col("phone"))
    keys = F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(username.isNotNull(), F.concat(F.lit("u:"), username)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
    )
    return users.select("id", F.explode(F.array_compact(keys)).alias("key")).distinct()


def hot_values(sizes: DataFrame, key: str, max_hot: int) -> DataFrame:
    """Values of ``key`` holding more than 1/max_hot of the rows: at most ``max_hot`` of them.

    ``sizes`` holds (key, _rows).
    """
    total = sizes.select(F.sum("_rows")).scalar()
    return sizes.filter(F.col("_rows") * F.lit(max_hot) > total).select(key)


def split_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner join of ``big`` with ``small`` (unique on ``key``) where ``hot`` lists skewed keys.

    Hot keys join by broadcasting their few rows of ``small``; the others by shuffle.
    """
    hot_small = small.join(F.broadcast(hot), key, "left_semi")
    hot_part = big.join(F.broadcast(hot_small), key)
    cold_part = big.join(F.broadcast(hot), key, "left_anti").join(small, key)
    return hot_part.unionByName(cold_part)


def _components(links: DataFrame) -> DataFrame:
    """(id, label): the smallest id reachable through shared identifiers, for ids in ``links``.

    Ids and identifiers are nodes of one graph; their first character tells them apart and puts ids first.
    """
    edges = links.select(F.concat(F.lit("0"), "id").alias("src"), F.concat(F.lit("1"), "key").alias("dst"))
    found = connected_components(edges).filter(F.col("node").startswith("0"))
    return found.select(F.expr("substring(node, 2)").alias("id"), F.expr("substring(component, 2)").alias("label"))


def identity_clusters(users: DataFrame, max_hot: int = 10_000) -> DataFrame:
    """One row per id: cluster_id (smallest id of its component) and cluster_size.

    Only ids sharing an identifier with another id take part in the component
    search; every other id is a cluster of its own.
    """
    users = users.select("id", "email", "username", "phone").checkpoint()
    links = _links(users)
    key_sizes = links.groupBy("key").agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    shared = links.join(key_sizes.filter(F.col("_rows") >= 2).select("key"), "key", "left_semi").checkpoint()
    linked = _components(shared)
    labels = users.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_rows"))
    hot_clusters = F.broadcast(hot_values(sizes, "label", max_hot))
    joined = split_join(labels, sizes, "label", hot_clusters)
    return joined.select("id", F.col("label").alias("cluster_id"), F.col("_rows").cast("long").alias("cluster_size"))


__all__ = ["identity_clusters", "split_join"]
