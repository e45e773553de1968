"""Repeated passages: word sequences that occur more than once in a corpus are found exactly and removed.

A window is ``words`` consecutive words of a document. A suffix tree over the whole corpus
would show every repeated window as an inner node that deep, but does not fit one machine.
So suffixes are split by prefix, into trees that each fit a task.

- Of the suffixes that start in a window, the one whose first ``PREFIX`` words have the
  smallest hash files the window under that prefix. Equal windows choose alike, so they meet
  in the same tree, and neighbouring windows mostly share their suffix: they are a run, and
  move as one piece of text.
- Runs with the same text are one leaf with a count. A prefix that only one run has needs no tree.
- The tree of a prefix has two sides: the words after its start, and those before it, read
  backwards. A window is repeated if a node on each side, together ``words`` deep, have two leaves in common.
- Where a prefix is so frequent that its tree would not fit a task, it is lengthened to
  the whole window. Such prefixes have only leaves, which are counted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, text_slices
from tidewater.operators.identity import split_join

PREFIX = 6
TREE_LEAVES = 100_000
MULTIPLIER = 0x9E3779B97F4A7C15
RUN = "key long, print long, first int, before int, windows int"


class SequenceHashes:
    """64-bit hashes of any word sequence in a slice of texts."""

    def __init__(self, texts: list[list[bytes]]):
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        coded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        n = len(coded)
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(hashes[coded.indices.to_numpy()] * powers(MULTIPLIER)[:n]))
        self.shifts = powers(pow(MULTIPLIER, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.shifts[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def text_runs(hashes: SequenceHashes, words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under one suffix: text, key and print, first window, words of it before the suffix, windows."""
    total, reach = int(hashes.sizes.sum()), words - PREFIX + 1
    ends = np.cumsum(hashes.sizes)
    owner = np.repeat(np.arange(len(ends)), hashes.sizes)
    starts = np.flatnonzero(np.arange(total) + words <= ends[owner])
    if not len(starts):
        return (np.empty(0, np.int64),) * 6
    places = np.arange(total - PREFIX + 1)
    keys = hashes(places, places + PREFIX)
    # The smallest hash in each stretch of ``reach`` suffixes, and the first place that has it.
    least, step = (keys & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), 1
    while 2 * step <= reach:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    chosen = (np.minimum(least[starts], least[starts + reach - step]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (owner[starts][1:] != owner[starts][:-1]))))
    windows, first, suffix = np.diff(new, append=len(starts)), starts[new], chosen[new]
    text = owner[first]
    prints = hashes(first, first + windows + words - 1)
    return text, keys[suffix].view(np.int64), prints.view(np.int64), first - (ends - hashes.sizes)[text], suffix - first, windows


def _find_runs(batches, words: int):
    for piece, texts in text_slices(batches):
        text, *columns = text_runs(SequenceHashes([t.split() for t in texts]), words)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        owners = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(owners), piece.column("version").take(owners), *(pa.array(c).cast(k) for c, k in zip(columns, kinds))],
            ["doc_id", "version", "key", "print", "first", "before", "windows"])


def _run_texts(batches, words: int):
    """The text of each wanted run of each document."""
    for piece, texts in text_slices(batches):
        wanted = piece.column("runs")
        rows = [(b" ".join(own[r["first"]: r["first"] + r["windows"] + words - 1]), r["key"], r["print"], r["before"], r["windows"], r["copies"])
                for own, runs in zip(map(bytes.split, texts), wanted.to_pylist()) for r in runs]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["text", "key", "print", "before", "windows", "copies"])


def _run_windows(batches, words: int):
    """One row per window of each wanted run: the hash of its words, and its place in the run."""
    for piece, texts in text_slices(batches):
        hashes = SequenceHashes([t.split() for t in texts])
        begin = np.cumsum(hashes.sizes) - hashes.sizes
        rows = [(r["key"], r["print"], place, start + r["first"] + place, r["copies"])
                for start, runs in zip(begin.tolist(), piece.column("runs").to_pylist()) for r in runs for place in range(r["windows"])]
        key, prints, place, start, copies = (np.array(c, np.int64) for c in zip(*rows))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, prints, place, hashes(start, start + words).view(np.int64), copies)],
                                         ["key", "print", "place", "window", "copies"])


def descend(nodes: np.ndarray, words: np.ndarray, known: np.ndarray, vocabulary: int) -> np.ndarray:
    """The nodes one word further down. Where a leaf's text has ended (not ``known``), it is alone."""
    symbols = np.where(known, words, vocabulary + np.arange(len(nodes)))
    return np.unique(nodes * (vocabulary + len(nodes)) + symbols, return_inverse=True)[1]


def tree_repeats(keys, texts: list[bytes], before: np.ndarray, windows: np.ndarray, copies: np.ndarray, words: int) -> np.ndarray:
    """For each leaf, the windows that another leaf of its prefix also has, as bits counted from its first window."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    coded = pa.array([w for own in split for w in own], pa.binary()).dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    suffix, last = np.cumsum(sizes) - sizes + before, len(codes) - 1
    root = np.unique(keys, return_inverse=True)[1]
    after, ahead = [root], [root]
    for depth in range(words):
        after.append(descend(after[-1], codes[np.minimum(suffix + depth, last)], before + depth < sizes, vocabulary))
    for depth in range(1, words - PREFIX + 1):
        ahead.append(descend(ahead[-1], codes[np.maximum(suffix - depth, 0)], depth <= before, vocabulary))
    found = np.zeros(len(texts), np.int64)
    for depth, node in enumerate(ahead):
        own = np.flatnonzero((depth <= before) & (depth > before - windows))
        both = np.unique(node[own] * len(texts) + after[words - depth][own], return_inverse=True)[1]
        shared = own[np.bincount(both, copies[own])[both] > 1] if len(own) else own
        found[shared] |= 1 << (before[shared] - depth)
    return found


def _whole_groups(batches) -> Iterator[pa.Table]:
    """Batches sorted by key, cut between keys."""
    held = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        breaks = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1].column("key")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(breaks):
            yield pa.Table.from_batches([*held, batch.slice(0, breaks[-1])])
            held = []
            batch = batch.slice(breaks[-1])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _search_trees(batches, words: int):
    for table in _whole_groups(batches):
        before, windows, copies = (table.column(c).to_numpy().astype(np.int64) for c in ("before", "windows", "copies"))
        found = tree_repeats(table.column("key").to_numpy(), table.column("text").to_pylist(), before, windows, copies, words)
        some = pa.array(np.flatnonzero(found))
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(some) for c in ("key", "print")] + [pa.array(found[found != 0])], ["key", "print", "repeated"])


def _same_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on doc_id and version, where NULL ids are equal; ``right`` has them as ``of_doc`` and ``of_version``.

    ``right`` holds lists that take far more memory than their files, and grows with the corpus, so it is never broadcast.
    """
    return left.join(right.hint("merge"), left["doc_id"].eqNullSafe(right["of_doc"]) & (left["version"] == right["of_version"]), how).drop("of_doc", "of_version")


def repeated_runs(versions: DataFrame, words: int = 35, tree_leaves: int = TREE_LEAVES) -> DataFrame:
    """(doc_id, version, first, repeated): runs with windows that occur elsewhere too, as bits counted from window ``first``.

    ``versions`` has doc_id, text and ``version``, which tells different texts of one doc_id apart.
    """
    if not PREFIX <= words < PREFIX + 63:
        raise ValueError(f"windows have {PREFIX} to {PREFIX + 62} words")
    kind = versions.schema["doc_id"].dataType.simpleString()
    runs = stored(versions.mapInArrow(partial(_find_runs, words=words), f"doc_id {kind}, version int, {RUN}"), "text-runs")
    place = F.struct("doc_id", "version", "first", "before", "windows")
    leaves = stored(runs.groupBy("key", "print").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at")), "tree-leaves")
    prefixes = stored(leaves.groupBy("key").agg(F.count(F.lit(1)).alias("leaves")).filter("leaves > 1"), "tree-prefixes")

    def wanted(some: DataFrame, name: str) -> DataFrame:
        """The documents that hold the leaves of these prefixes, each with its leaves."""
        held = leaves.join(some.select("key"), "key").groupBy(F.col("at.doc_id").alias("of_doc"), F.col("at.version").alias("of_version")).agg(
            F.collect_list(F.struct("key", "print", "copies", "at.first", "at.before", "at.windows")).alias("runs"))
        return _same_document(versions, stored(held, name), "inner")

    texts = wanted(prefixes.filter(F.col("leaves") <= tree_leaves), "leaf-places").select("text", "runs").mapInArrow(
        partial(_run_texts, words=words), "text binary, key long, print long, before int, windows int, copies long")
    in_trees = texts.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_search_trees, words=words), "key long, print long, repeated long")

    windows = stored(wanted(prefixes.filter(F.col("leaves") > tree_leaves), "crowded-places").select("text", "runs").mapInArrow(
        partial(_run_windows, words=words), "key long, print long, place long, window long, copies long"), "long-prefixes")
    again = windows.groupBy("key", "window").agg(F.sum("copies").alias("n")).filter("n > 1").select("key", "window")
    counted = windows.join(again, ["key", "window"], "left_semi").groupBy("key", "print").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place as int))")).alias("repeated"))

    copied = leaves.filter("copies > 1").select("key", "print", F.expr("shiftleft(1L, at.windows) - 1").alias("repeated"))
    found = stored(copied.unionByName(in_trees).unionByName(counted).groupBy("key", "print").agg(F.bit_or("repeated").alias("repeated")), "repeated-leaves")
    # At most 10,000 leaves can have over a 10,000th of all runs; they are joined by broadcast.
    often = leaves.filter(F.col("copies") > F.lit(runs.count() / 10_000))
    run = F.struct("key", "print").alias("run")
    return split_join(runs.select(run, "doc_id", "version", "first"), found.select(run, "repeated"), "run", stored(often.select(run), "frequent-leaves")).drop("run")


def _without_repeats(batches, words: int):
    for piece, texts in text_slices(batches):
        kept, n_words, n_removed = [], [], []
        for text, runs in zip(texts, piece.column("runs").to_pylist()):
            own = text.split()
            n_words.append(len(own))
            if runs:
                edges = np.zeros(len(own) + 1, np.int64)
                first, bits = (np.array([r[c] for r in runs], np.int64) for c in ("first", "repeated"))
                for place in range(int(bits.max()).bit_length()):
                    starts = first[bits >> place & 1 == 1] + place
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + words, -1)
                own = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(own))
            kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                         ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, words: int = 35, tree_leaves: int = TREE_LEAVES) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without the words of windows that occur elsewhere, in it or in others.

    All occurrences go, and windows are judged on the texts as given. Words are separated by ASCII white
    space and joined by one space. A NULL, empty or blank text has no words. Rows that repeat a doc_id are documents of their own.
    """
    versions = documents.select("doc_id", "text", F.hash("text").alias("version"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    repeated = repeated_runs(versions, words, tree_leaves).groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version")).agg(
        F.collect_set(F.struct("first", "repeated")).alias("runs"))
    return _same_document(versions, stored(repeated, "repeated-runs"), "left").select("doc_id", "text", "runs").mapInArrow(
        partial(_without_repeats, words=words), f"doc_id {kind}, text string, n_words long, n_removed long")
