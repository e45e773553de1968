"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells, one for each combination of source, language and topic.
Raking scales the cells' token weights until every source, language and topic holds
its target share of the sample; no cell may give more than it has. A document is then
kept with its cell's weight over its tokens as probability. Everything is DataFrame
work on the small table of cells, and one join back to the documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import free_name, stored

DIMENSIONS = ("source", "lang", "topic")
SHARES = tuple(f"{d}_{kind}" for d in DIMENSIONS for kind in ("target", "share"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text carries: source code or keys, licence terms, tables, contact data, or prose."""
    has = lambda *signs: reduce(Column.__or__, (text.contains(s) for s in signs))
    return (
        F.when(has(" = \"", "();", "{\n"), "code").when(has("icense", "opyright", "©"), "legal")
        .when(has(" | "), "table").when(has("@"), "contact").otherwise("prose")
    )


def tempered_shares(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """(dimension, share): token shares raised to ``exponent`` and scaled to one; below 1 it lifts small groups."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0]
    return sizes.select(dimension, F.try_divide("_size", F.lit(total)).alias("share"))


def rake(cells: DataFrame, shares: dict[str, DataFrame], sample_share: float, rounds: int = 10) -> DataFrame:
    """``cells`` (dimensions and tokens) with ``rate``: the probability with which to keep their documents.

    ``shares`` holds a (value, share) table per dimension. Values without a share get none. A group that has too few
    tokens misses its share: ``<dimension>_target`` is the share that was wanted, ``<dimension>_share`` the one reached.
    """
    budget = F.lit(sample_share * (cells.agg(F.sum("tokens")).first()[0] or 0))
    for dimension, wanted in shares.items():
        cells = cells.join(wanted.withColumnRenamed("share", f"_{dimension}"), dimension, "left")
    weighted = stored(cells.withColumn("weight", F.col("tokens") * F.lit(float(sample_share))), "cells")
    for _ in range(rounds):
        for dimension in shares:
            factor = weighted.groupBy(dimension).agg(
                F.try_divide(budget * F.coalesce(F.first(f"_{dimension}"), F.lit(0.0)), F.sum("weight")).alias("_factor"))
            weighted = weighted.join(factor, dimension).withColumn(
                "weight", F.least(F.col("tokens").cast("double"), F.col("weight") * F.coalesce("_factor", F.lit(0.0)))).drop("_factor")
        weighted = weighted.checkpoint()
    total = weighted.agg(F.sum("weight")).first()[0]
    for dimension in shares:
        reached = weighted.groupBy(dimension).agg(F.try_divide(F.sum("weight"), F.lit(total)).alias(f"{dimension}_share"))
        weighted = weighted.join(reached, dimension).withColumnRenamed(f"_{dimension}", f"{dimension}_target")
    return weighted.select(*shares, "tokens", F.coalesce(F.try_divide("weight", "tokens"), F.lit(1.0)).alias("rate"),
                           *(f"{d}_{kind}" for d in shares for kind in ("target", "share")))


def _with_rates(documents: DataFrame, sample_share: float, exponent: float, seed: int) -> tuple[DataFrame, dict[str, str]]:
    """``documents`` with the cell, tokens, rate and verdict of each row, under names that are still free."""
    names = {c: free_name(documents, f"_{c}") for c in (*DIMENSIONS, "tokens", "rate", "sampled", *SHARES)}
    text = F.coalesce("text", F.lit(""))
    cell = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")), "topic": topic_of(text)}
    placed = documents.withColumns({names[d]: e for d, e in cell.items()} | {names["tokens"]: word_count(text)})
    cells = stored(
        placed.groupBy(*(F.col(names[d]).alias(d) for d in DIMENSIONS)).agg(F.sum(names["tokens"]).alias("tokens")), "cells")
    shares = {d: tempered_shares(cells, d, exponent) for d in DIMENSIONS}
    rates = stored(rake(cells, shares, sample_share), "rates")
    rates = rates.select(*(F.col(c).alias(names[c]) for c in (*DIMENSIONS, "rate", *SHARES)))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = placed.join(rates, [names[d] for d in DIMENSIONS], "left")
    return joined.withColumn(names["sampled"], chance < F.col(names["rate"])), names


def mixture(documents: DataFrame, sample_share: float = 0.7, exponent: float = 0.7, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, its source, lang and topic, n_tokens (words), rate and whether it is sampled.

    For each of its groups there follow the share of tokens wanted and the share that the sample is expected to reach.

    The targets are tempered shares: each source, language and topic counts with its token share to the
    power ``exponent``. The sample holds about ``sample_share`` of all tokens, less where groups run out.
    A NULL source or language is a group of its own; a document without tokens is kept.
    """
    rows, names = _with_rates(documents, sample_share, exponent, seed)
    shown = {"source": "source", "lang": "lang", "topic": "topic", "tokens": "n_tokens", "rate": "rate", "sampled": "sampled"} | {c: c for c in SHARES}
    return rows.select("doc_id", *(F.col(names[c]).alias(alias) for c, alias in shown.items()))


def sample_mixture(documents: DataFrame, sample_share: float = 0.7, exponent: float = 0.7, seed: int = 1) -> DataFrame:
    """The sampled rows of ``documents``, with all their columns; see :func:`mixture`."""
    rows, names = _with_rates(documents, sample_share, exponent, seed)
    return rows.filter(F.col(names["sampled"])).select(*documents.columns)
