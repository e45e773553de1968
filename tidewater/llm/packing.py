"""Packing documents into training sequences with the sum-of-squares rule.

Full windows are cut from a long document first. Its last piece goes to the open
window whose choice gives the smallest sum of squared counts of partially filled
windows per fill level; the counts are kept in an array with one entry per level.
That keeps few windows open at any level, so pieces find windows they fill exactly.
At the end of a task's rows the windows still open are joined and cut again into
full ones, and the rest into lengths that are powers of two, which need no padding.
Every task packs its own rows, so nothing is shuffled.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.llm.shared import text_slices
from tidewater.llm.tokens import encoder

END = np.zeros(1, "<i4")


class Piece(NamedTuple):
    """Part of a document's ids: ``start`` ids of the document come before it."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class WindowPacker:
    """Packs pieces online; ``add`` and ``close`` return the windows that are complete."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id, ids: np.ndarray) -> list[list[Piece]]:
        whole = len(ids) // self.size * self.size
        done = [[Piece(doc_id, a, ids[a: a + self.size], len(ids))] for a in range(0, whole, self.size)]
        if whole < len(ids):
            done += self._place(Piece(doc_id, whole, ids[whole:], len(ids)))
        return done

    def _place(self, piece: Piece) -> list[list[Piece]]:
        length = len(piece.ids)
        levels = np.concatenate(([0], np.flatnonzero(self.counts[: self.size - length + 1])))
        after = levels + length
        # Change of the sum of squares: one window leaves its level and one more stands at the new level.
        change = np.where(levels > 0, 1 - 2 * self.counts[levels], 0) + np.where(
            after < self.size, 1 + 2 * self.counts[after], 0)
        best = np.flatnonzero(change == change.min())[-1]
        level, new = int(levels[best]), int(after[best])
        window = [piece]
        if level:
            window = self.open[level].pop() + window
            self.counts[level] -= 1
        if new == self.size:
            return [window]
        self.open[new].append(window)
        self.counts[new] += 1
        return []

    def close(self) -> list[list[Piece]]:
        """Join what is still open and cut it into full windows, then into powers of two."""
        pieces = [p for level in sorted(self.open) for window in self.open[level] for p in window]
        left = sum(len(p.ids) for p in pieces)
        lengths = [self.size] * (left // self.size)
        lengths += [1 << b for b in reversed(range(self.size.bit_length())) if left % self.size >> b & 1]
        done, queue = [], pieces[::-1]
        for length in lengths:
            window = []
            while length:
                piece = queue.pop()
                if len(piece.ids) > length:
                    queue.append(piece._replace(start=piece.start + length, ids=piece.ids[length:]))
                    piece = piece._replace(ids=piece.ids[:length])
                window.append(piece)
                length -= len(piece.ids)
            done.append(window)
        return done


PIECES = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64()}


def pack_documents(documents: DataFrame, vocabulary: str, sequence_length: int = 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts in the document, and its sequence and offset there.

    A document is its token ids and an end id 0; a NULL text has only the end id. Sequences
    hold at most ``sequence_length`` ids without gaps. ``ids`` carries the token ids themselves.
    ``vocabulary`` is the path of the encoder's ranks.
    """
    names = ["doc_id", *PIECES] + ["ids"] * with_ids
    numbers = documents.schema["doc_id"].dataType.simpleString()

    def rows(batches) -> Iterator[pa.RecordBatch]:
        packer, encode = WindowPacker(sequence_length), encoder(vocabulary).ids
        sequence, kind = TaskContext.get().partitionId() << 33, pa.int64()

        def table(windows):
            nonlocal sequence
            found = []
            for window in windows:
                offset = 0
                for p in window:
                    found.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, sequence, offset)
                                 + (p.ids,) * with_ids)
                    offset += len(p.ids)
                sequence += 1
            if found:
                kinds = [kind, *PIECES.values()] + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), kinds)], names)

        for piece, texts in text_slices(batches, size=1_000_000):
            kind, done = piece.column("doc_id").type, []
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), texts):
                done += packer.add(doc_id, np.concatenate((encode(text.decode()), END)))
            yield from table(done)
        yield from table(packer.close())

    columns = ", ".join(f"{c} long" for c in PIECES) + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {numbers}, {columns}")
