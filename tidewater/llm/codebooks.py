"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned by Ball k-means in whole numbers, so results are exact. The parts
assigned to an entry form a ball around it. Half the distance to another entry bounds what
can be nearer to that one, so only entries closer than the ball's diameter are its
neighbours; parts nearer to their own entry than half the way to the first neighbour are
its stable core and are done after one distance. The others lie in rings by the number of
neighbours within reach, and are compared with those only.

The bounds hold for any entry, not just the one a part is assigned to now. So each vector is
stored once with the entries nearest to it in the first round, and later rounds only read.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored

BLOCK = 65_536


def nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of each part's nearest entry, the lowest if several are; compares with every entry."""
    squares = (entries * entries).sum(axis=1)
    return np.concatenate([np.argmin(squares - 2 * (parts[i: i + 4096] @ entries.T), axis=1) for i in range(0, len(parts), 4096)])


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to the entry in the same row."""
    return ((parts - entries) ** 2).sum(axis=1)


def ball_nearest(parts: np.ndarray, entries: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, int]:
    """Like :func:`nearest`, from an ``owner`` entry for each part that is likely near; also the number of distances computed."""
    gaps = squared(np.repeat(entries, len(entries), axis=0), np.tile(entries, (len(entries), 1))).reshape(len(entries), -1)
    from_owner = squared(parts, entries[owner])
    result, work = owner.copy(), len(parts)
    order = np.argsort(owner, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        own = owner[members[0]]
        neighbours = np.argsort(gaps[own], kind="stable")
        # An entry can be as near as the owner only if its gap is at most twice the distance to the owner.
        reach = np.searchsorted(gaps[own][neighbours], 4 * from_owner[members], side="right")
        outside = members[reach > 1]
        rings = np.ceil(np.log2(reach[reach > 1])).astype(int)
        for ring in np.unique(rings):
            asked = outside[rings == ring]
            near = np.sort(neighbours[: 1 << ring])
            result[asked] = near[nearest(parts[asked], entries[near])]
            work += len(asked) * len(near)
    return result, work


def _blocks(batches) -> Iterator[pa.Table]:
    """Arrow batches joined into tables of about ``BLOCK`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    lists = table.column(column).combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, label, vector): components times ``scale``, rounded down. Vectors with a NULL or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.filter(F.col("embedding").isNotNull()).filter(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return [np.ascontiguousarray(p) for p in np.split(vectors, parts, axis=1)]


def _moved(books: list[np.ndarray], sums: pa.Table) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; an unused entry stays."""
    books = [b.copy() for b in books]
    for part, entry, position, total, n in zip(*(sums.column(c).to_pylist() for c in ("part", "entry", "position", "total", "n"))):
        books[part][entry, position] = int(total) // n
    return books


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of all ``vectors`` (vec_id, label, vector) and the codebooks, one array of entries per part.

    Codes are (vec_id, label, code, error): one byte per part, and the squared distance to the entries.
    A codebook starts as that part of the vectors with the smallest vec_ids (NULL last), and each round
    assigns all parts and moves every entry to the mean of its parts, rounded down. Vectors have whole
    components; squared distances up to 2**53 are exact. Shorter vectors end in zeros, up to the length of
    the longest, as do all if it is no multiple of ``parts``. Without vectors there are no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part: at most 256 entries")
    longest = vectors.select(F.max(F.size("vector"))).first()[0]
    if not longest:
        return vectors.select("vec_id", "label", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error")), []
    width = -(-longest // parts) * parts
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(F.concat("vector", zeros)))
    start = vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    books = _cut(_matrix(start, "vector"), parts)

    def first(batches):
        for table in _blocks(batches):
            codes = np.stack([nearest(p, b) for p, b in zip(_cut(_matrix(table, "vector"), parts), books)], axis=1).astype(np.uint8)
            yield from table.append_column("code", pa.array(map(bytes, codes), pa.binary())).to_batches()

    held = stored(vectors.select("vec_id", "label", "vector").mapInArrow(
        first, f"vec_id {kind}, label {label}, vector array<double>, code binary"), "first-codes")

    def assigned(table: pa.Table, books: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each part: the parts themselves and their nearest entries."""
        owners = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
        for part, (own, book) in enumerate(zip(_cut(_matrix(table, "vector"), parts), books)):
            yield own, ball_nearest(own, book, owners[:, part])[0]

    def part_sums(books: list[np.ndarray]):
        def rows(batches):
            for table in _blocks(batches):
                for part, (own, codes) in enumerate(assigned(table, books)):
                    used, codes = np.unique(codes, return_inverse=True)
                    order = np.argsort(codes, kind="stable")
                    n = np.bincount(codes)
                    sums = np.add.reduceat(own[order], np.cumsum(n) - n, axis=0)
                    width = own.shape[1]
                    columns = (np.full(sums.size, part), np.repeat(used, width), np.tile(np.arange(width), len(used)),
                               sums.ravel().astype(np.int64), np.repeat(n, width))
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "position", "total", "n"])
        return rows

    for _ in range(rounds):
        sums = held.select("vector", "code").mapInArrow(part_sums(books), "part long, entry long, position long, total long, n long")
        # One row per component of an entry, however many vectors there are.
        books = _moved(books, sums.groupBy("part", "entry", "position").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).toArrow())

    def last(batches):
        for table in _blocks(batches):
            codes, errors = [], 0
            for (own, found), book in zip(assigned(table, books), books):
                codes.append(found.astype(np.uint8))
                errors = errors + squared(own, book[found])
            yield from pa.table([table.column("vec_id"), table.column("label"), pa.array(map(bytes, np.stack(codes, axis=1)), pa.binary()),
                                 pa.array(errors.astype(np.int64))], ["vec_id", "label", "code", "error"]).to_batches()

    return held.mapInArrow(last, f"vec_id {kind}, label {label}, code binary, error long"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.ravel()).encode()).hexdigest()
