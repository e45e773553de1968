"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has, and the counts
do not add up. Here the text is encoded once. The bytes of its tokens follow each other
without gaps, so their lengths give each token's span, and a sorted search joins the
spans to the sections. A token that crosses a boundary goes to one section by a stated rule.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.shared import text_slices
from tidewater.llm.tokens import encoder

RULES = ("first", "last", "most")


def line_starts(text: bytes) -> np.ndarray:
    """Where the lines of a text start; a line includes its line feed. An empty text has one empty line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], ends[ends < len(text)]))


def attribute(lengths: np.ndarray, starts: np.ndarray, size: int, rule: str) -> np.ndarray:
    """Tokens per section, for tokens of these ``lengths`` and sections that begin at ``starts`` in a text of ``size`` bytes.

    A crossing token belongs to the section of its ``first`` byte, of its ``last`` byte, or of
    ``most`` of its bytes (the earlier one if several have as many).
    """
    ends = np.cumsum(lengths)
    first = np.searchsorted(starts, ends - lengths, side="right") - 1
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    owner = last if rule == "last" else first
    if rule == "most":
        bounds = np.append(starts, size)
        for i in np.flatnonzero(first != last):
            inside = np.arange(first[i], last[i] + 1)
            shares = np.minimum(bounds[inside + 1], ends[i]) - np.maximum(bounds[inside], ends[i] - lengths[i])
            owner[i] = inside[np.argmax(shares)]
    return np.bincount(owner, minlength=len(starts))


def _sections(batches, vocabulary: str, rule: str):
    model = encoder(vocabulary)
    for piece, texts in text_slices(batches, size=1_000_000):
        found = []
        for text in texts:
            starts = line_starts(text)
            counts = attribute(model.token_bytes[model.ids(text.decode())], starts, len(text), rule)
            found.append((starts, np.diff(starts, append=len(text)), counts))
        rows = np.array([len(s) for s, _, _ in found])
        starts, sizes, counts = (np.concatenate(x) for x in zip(*found))
        owners = pa.array(np.repeat(np.arange(len(rows)), rows))
        section = np.arange(len(starts)) - np.repeat(np.cumsum(rows) - rows, rows)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(owners), *(pa.array(x.astype(np.int64)) for x in (section, starts, sizes, counts))],
            ["doc_id", "section", "start_byte", "n_bytes", "n_tokens"])


def section_tokens(documents: DataFrame, vocabulary: str, rule: str = "most") -> DataFrame:
    """(doc_id, section, start_byte, n_bytes, n_tokens): one row per line of each document, counted from 0.

    The counts of a document add up to the tokens of its whole text. A NULL or empty text is one section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_sections, vocabulary=vocabulary, rule=rule),
        f"doc_id {kind}, section long, start_byte long, n_bytes long, n_tokens long")
