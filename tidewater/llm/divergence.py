"""How far each source's vocabulary lies from that of other sources and of its language.

Words are factored through white-space chunks, as far fewer chunks differ than occur. The
chunks of every document are counted, each distinct chunk is cut into terms once, and the
terms take over the counts of their chunks. A chunk also keeps its number of documents and
the first and last of them. That tells exactly whether a term has up to three documents,
without a row per document and term.

All shares are whole billionths and all divisions round down, so results do not depend on
the order of additions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, text_slices

# ASCII letters and everything beyond ASCII; all else separates terms.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BILLION = 1_000_000_000
CHUNKS = "chunk string, lang string, documents long, first_document long, last_document long, sources array<struct<source: string, n: long>>"


def count_chunks(batches):
    """Per slice of texts, chunk and language: the documents, the first and last of them, and the occurrences in each source."""
    begin = TaskContext.get().partitionId() << 33
    for piece, texts in text_slices(batches, size=16_000_000):
        # Split by Arrow: as Python objects, the chunks of a slice take many times the memory of its text.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        chunks = split.flatten().dictionary_encode()
        document = np.repeat(np.arange(len(split)), split.value_lengths().to_numpy())
        if len(chunks):
            langs, sources = (piece.column(c).dictionary_encode() for c in ("lang", "source"))
            lang, source = (c.indices.to_numpy().astype(np.int64) for c in (langs, sources))
            # Each chunk of each document once, ordered by chunk, language and source.
            document += chunks.indices.to_numpy().astype(np.int64) * len(texts)
            chunks = chunks.dictionary
            del split
            held, n = np.unique(document, return_counts=True)
            chunk, document = np.divmod(held, len(texts))
            del held
            use = (chunk * len(langs.dictionary) + lang[document]) * len(sources.dictionary) + source[document]
            order = np.argsort(use, kind="stable")
            use, document = use[order], document[order]
            uses = np.flatnonzero(np.append(True, use[1:] != use[:-1]))
            owner = use // len(sources.dictionary)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            pairs = pa.StructArray.from_arrays(
                [sources.dictionary.take(pa.array(use[uses] % len(sources.dictionary))), pa.array(np.add.reduceat(n[order], uses))], ["source", "n"])
            chunk, lang = np.divmod(owner[starts], len(langs.dictionary))
            yield pa.RecordBatch.from_arrays(
                [chunks.take(pa.array(chunk)), langs.dictionary.take(pa.array(lang)),
                 pa.array(np.diff(starts, append=len(use))), pa.array(begin + np.minimum.reduceat(document, starts)),
                 pa.array(begin + np.maximum.reduceat(document, starts)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(uses, np.append(starts, len(use))), pa.int32()), pairs)],
                ["chunk", "lang", "documents", "first_document", "last_document", "sources"])
        begin += len(texts)


def chunk_terms(documents: DataFrame) -> DataFrame:
    """(lang, term, documents, first_document, last_document, sources): one row per term of each distinct chunk and language.

    All steps after the first work on the rows of one chunk, which stay where one shuffle has put them.
    """
    bounds = [F.sum("documents").alias("documents"), F.min("first_document").alias("first_document"), F.max("last_document").alias("last_document")]
    dealt = documents.select("lang", "source", "text").mapInArrow(count_chunks, CHUNKS).repartition("chunk")
    # The documents of a chunk are counted with the first of its sources only.
    by_source = dealt.select("*", F.posexplode("sources").alias("place", "use")).select(
        "chunk", "lang", "use.*", F.when(F.col("place") == 0, F.col("documents")).alias("documents"), "first_document", "last_document"
    ).groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), *bounds)
    by_lang = by_source.groupBy("chunk", "lang").agg(F.collect_list(F.struct("source", "n")).alias("sources"), *bounds)
    by_chunk = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "documents", "first_document", "last_document", "sources")).alias("langs"))
    terms = F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return by_chunk.select(F.explode(terms).alias("term"), "langs").select("term", F.inline("langs"))


def term_counts(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """(lang, source, term, n): occurrences of each term that at least ``min_documents`` rows of its language hold."""
    if not 1 <= min_documents <= 3:
        raise ValueError("min_documents is 1, 2 or 3: the first and last document of a chunk tell no more apart")
    found = stored(chunk_terms(documents), "chunk-terms")
    often = F.col("documents") >= min_documents
    common = found.filter(often).select("lang", "term").distinct()
    # Chunks with fewer documents have just their first and last one; a term can still have enough over several chunks.
    rare = found.filter(~often).select("lang", "term", F.explode(F.array("first_document", "last_document")).alias("document")).distinct()
    together = rare.groupBy("lang", "term").count().filter(F.col("count") >= min_documents).select("lang", "term")
    kept = stored(common.union(together).distinct(), "kept-terms")
    return found.join(kept, ["lang", "term"]).select("lang", "term", F.inline("sources")).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, at least 1."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.lit(1).cast("long") + F.call_function("div", wide(wide(n + 1) * F.lit(BILLION)), wide(total + terms))


def _pair_distances(batches):
    """For each language and pair of its sources, the distances summed over the terms of a batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            lists = batch.column("shares").filter(pa.array(langs.indices.to_numpy() == code))
            shares = lists.flatten().to_numpy().reshape(len(lists), -1)
            for a in range(shares.shape[1]):
                sums = ((shares[:, a: a + 1] - shares) ** 2 // shares).sum(axis=0)
                columns = [lang] * len(sums), [a] * len(sums), np.arange(len(sums)), sums
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "a", "b", "value"])


def source_divergence(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): chi-squared distances of each source's term shares within its language.

    Part ``pair`` has every other source of the language, the most distant first. Part ``term``
    has the ``top_terms`` terms that the source uses more than its language does. Equal values
    rank by item. NULL text, lang and source are empty texts. A source without terms has even shares.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(documents, min_documents), "term-counts")
    by_lang = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")), "language-terms")
    langs = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]), "source-totals")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (
        counts.join(by_lang, ["lang", "term"]).join(groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
        .withColumn("value", F.expr("(p - q) * (p - q) div q")).drop("p", "q")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    )

    # Per term one row with the shares of all sources of its language, in the order of ``members``.
    members = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("members"), F.first("terms").alias("terms"))
    held = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"))
    shares = held.join(members, "lang").select("lang", F.transform(
        "members", lambda m: _share(F.coalesce(F.try_element_at("held", m["source"]), F.lit(0)), m["total"], F.col("terms"))).alias("shares"))
    sums = shares.mapInArrow(_pair_distances, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = members.select("lang", "members", F.posexplode("members").alias("a", "of")).select(
        "lang", "a", F.col("of.source").alias("source"), F.posexplode("members").alias("b", "other")).filter("a != b")
    pairs = named.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    ).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms)
