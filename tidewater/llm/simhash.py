"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Finding the links. Fingerprints are cut into ``max_distance + 1`` blocks of bits;
two that differ in at most ``max_distance`` bits agree on one block or more. A block
with its value is a shard, so every close pair meets in some shard. Only as many bits
of a block count as give shards of about ``SHARD`` fingerprints. Where one block has too
few bits for that, there is one block more, and each pair of blocks makes a shard.
A shard is searched with a BK-tree: the children of a node are keyed by their whole
Hamming distance to it, and a search follows only the children whose key lies within
the radius of the query's own distance. A shard with many members is split into
parts; the tree of each part is sent to the queries of each other part. A shard
reports a spanning forest of its links, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import free_name, stored, text_slices
from tidewater.operators.components import connected_components

SEED = 42
LANES = np.uint64(0x0101010101010101)
LEAF = 32
SHARD = 256
PART = 1024


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every word shingle of a text, repeats included; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - words_per_shingle + 1].tolist(), ends[words_per_shingle - 1:].tolist())
    shingles = [joined[a:b] for a, b in spans]
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the 64 bits that are set in over half of them (none for an empty array).

    Eight one-byte counters share a 64-bit lane; blocks of 255 hashes cannot overflow them.
    """
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    result = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    values, sizes = np.concatenate([hashes[i] for i in full]), sizes[full]
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    block_starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((values >> np.uint64(bit)) & LANES, block_starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
        chosen = (2 * counts > sizes[:, None]).astype(np.uint64)
        for byte in range(8):
            result[full] |= chosen[:, byte] << np.uint64(8 * byte + bit)
    return result


def fingerprints(documents: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """(doc_id, version, fingerprint): one row per document; ``version`` is a hash of its text. A text without words has fingerprint 0."""

    def rows(batches):
        for piece, texts in text_slices(batches):
            bits = majority_bits([shingle_hashes(t, words_per_shingle) for t in texts])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("version"), pa.array(bits.view(np.int64))], ["doc_id", "version", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("version")).mapInArrow(rows, f"doc_id {kind}, version long, fingerprint long")


def bk_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (tree member, query) at most ``radius`` bits apart, found by one walk of a BK-tree.

    All queries walk together: a node passes on to each child only the queries that can
    have a match there. Up to ``LEAF`` members are a leaf, compared directly.
    """
    pending = [(np.arange(len(tree)), np.arange(len(queries)))]
    while pending:
        members, asked = pending.pop()
        if not len(asked) or not len(members):
            continue
        if len(members) <= LEAF:
            near = np.bitwise_count(tree[members][:, None] ^ queries[asked][None, :]) <= radius
            m, q = np.nonzero(near)
            yield members[m], asked[q]
            continue
        pivot, rest = members[0], members[1:]
        to_queries = np.bitwise_count(queries[asked] ^ tree[pivot]).astype(np.int64)
        found = asked[to_queries <= radius]
        yield np.full(len(found), pivot), found
        edges = np.bitwise_count(tree[rest] ^ tree[pivot])
        for edge in np.unique(edges).tolist():
            pending.append((rest[edges == edge], asked[np.abs(to_queries - edge) <= radius]))


def lowest_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item it is linked to, over any number of links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        moved = label.copy()
        np.minimum.at(moved, label[left], low)
        np.minimum.at(moved, label[right], low)
        moved = moved[moved]
        if np.array_equal(moved, label):
            return label
        label = moved


def _shard_links(batches, radius: int):
    """Links inside each shard part; rows arrive sorted by shard, and a shard may span batches."""
    columns = ("band", "value", "part", "other", "fingerprint", "node", "own")
    held = None
    for batch in _then_none(batches):
        if batch is None:
            rows, last = held, True
        else:
            new = [batch.column(c).to_numpy() for c in columns]
            rows, last = new if held is None else [np.concatenate(x) for x in zip(held, new)], False
        if rows is None or not len(rows[0]):
            continue
        breaks = np.flatnonzero(np.any([x[1:] != x[:-1] for x in rows[:4]], axis=0)) + 1
        if last:
            stop = len(rows[0])
        else:
            stop = breaks[-1] if len(breaks) else 0
        held = [x[stop:] for x in rows]
        if stop:
            yield from _forest([x[:stop] for x in rows], np.concatenate(([0], breaks[breaks < stop], [stop])), radius)


def _then_none(batches):
    """The batches, then None."""
    yield from batches
    yield None


def _forest(rows: list[np.ndarray], bounds: np.ndarray, radius: int):
    part, other, prints, node, own = rows[2], rows[3], rows[4].view(np.uint64), rows[5], rows[6]
    sizes = np.diff(bounds)
    left, right = [], []
    # Shards no larger than a leaf: compare each row with the next, the second next, ... of its shard.
    shard = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero((sizes[shard] <= LEAF) & (sizes[shard] > 1))
    for step in range(1, min(LEAF, int(sizes.max()))):
        a = small[small + step < len(shard)]
        a = a[shard[a] == shard[a + step]]
        if not len(a):
            break
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= radius]
        left.append(a)
        right.append(a + step)
    for k in np.flatnonzero(sizes > LEAF):
        a = np.arange(bounds[k], bounds[k + 1])
        crossing = part[a[0]] != other[a[0]]
        tree, queries = (a[own[a] == part[a]], a[own[a] == other[a]]) if crossing else (a, a)
        for m, q in bk_links(prints[tree], prints[queries], radius):
            left.append(tree[m])
            right.append(queries[q])
    if not left:
        return
    label = lowest_labels(len(prints), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(label != np.arange(len(label)))
    if len(linked):
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["src", "dst"])


def shard_masks(count: int, max_distance: int) -> list[int]:
    """Sets of bits, as masks: any two fingerprints within ``max_distance`` bits agree on all bits of one set."""
    wanted = max(1, -(-count // SHARD)).bit_length()
    shared = 1 if wanted <= 64 // (max_distance + 1) else 2
    blocks = max_distance + shared
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    used = -(-wanted // shared)
    return [sum(1 << bit for b in chosen for bit in range(cuts[b], min(cuts[b + 1], cuts[b] + used)))
            for chosen in combinations(range(blocks), shared)]


def near_links(points: DataFrame, max_distance: int = 4) -> DataFrame:
    """(src, dst) links that connect all ``points`` (fingerprint, node) within ``max_distance`` bits.

    ``fingerprint`` is unique. The links join the same groups as all close pairs would.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in shard_masks(points.count(), max_distance)]
    shards = F.array(*(
        F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("value"))
        for i, m in enumerate(signed)
    ))
    rows = points.select(F.explode(shards).alias("shard"), "fingerprint", "node").select("shard.*", "fingerprint", "node")
    crowded = stored(
        rows.groupBy("band", "value").count().filter(F.col("count") > PART)
        .select("band", "value", F.ceil(F.col("count") / PART).cast("int").alias("parts")),
        "crowded-shards",
    )
    parts = F.coalesce("parts", F.lit(1))
    placed = (
        rows.join(crowded, ["band", "value"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("band", "value", F.least("own", "met").alias("part"), F.greatest("own", "met").alias("other"),
                "fingerprint", "node", "own")
    )
    keys = ["band", "value", "part", "other"]
    dealt = placed.repartition(*keys).sortWithinPartitions(*keys)
    kind = points.schema["node"].dataType.simpleString()
    return dealt.mapInArrow(partial(_shard_links, radius=max_distance), f"src {kind}, dst {kind}")


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints`` with each row's ``group``, a fingerprint that stands for it, and the smallest doc_id in it as ``component_id``.

    Fingerprints are the nodes that are linked: a doc_id may repeat with other texts, which does not join their groups.
    """
    points = stored(prints.filter(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    nodes = points.select("fingerprint", F.col("fingerprint").alias("node"))
    linked = connected_components(near_links(nodes, max_distance)).withColumnRenamed("node", "fingerprint")
    smallest = points.join(linked, "fingerprint").groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = points.join(linked.join(smallest, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), F.coalesce("component_id", "smallest").alias("component_id"))
    return prints.join(named, "fingerprint", "left")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): fingerprints as signed longs, and each document's group.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` bits, the document itself included. Rows without a doc_id link
    nothing; they get the group of the documents with their fingerprint, or NULL.
    """
    prints = stored(fingerprints(documents, words_per_shingle), "fingerprints")
    return _groups(prints, max_distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Texts that share a doc_id are documents of their own, and stay unless they are near copies.
    Rows that repeat both are reduced to one of them. Rows without a doc_id stay.
    """
    mark, version = free_name(documents, "_dropped"), free_name(documents, "_version")
    prints = stored(fingerprints(documents, words_per_shingle), "fingerprints")
    groups = stored(_groups(prints, max_distance).filter(F.col("doc_id").isNotNull()), "near-duplicates")
    # One doc_id can have several near copies in a group, of which that with the lowest text hash stays.
    heads = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy("group").agg(
        F.min("version").alias("kept"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    again = groups.join(stored(heads, "repeated-heads"), "group").filter(F.col("doc_id") == F.col("component_id"))
    name = [F.col("doc_id").alias(mark), F.col("version").alias(version)]
    dropped = stored(groups.filter(F.col("doc_id") != F.col("component_id")).select(name).union(
        again.filter(F.col("version") != F.col("kept")).select(name)).distinct(), "dropped")
    repeated = stored(again.filter(F.col("version") == F.col("kept")).groupBy(name).count().filter("count > 1").drop("count"), "repeated")

    def listed(rows: DataFrame, those: DataFrame, how: str) -> DataFrame:
        return rows.join(those, (rows["doc_id"] == those[mark]) & (F.xxhash64(rows["text"]) == those[version]), how)

    kept = listed(documents, dropped, "left_anti")
    return listed(kept, repeated, "left_anti").unionByName(listed(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
