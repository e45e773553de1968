"""Quality rules: length, repetition, and how far a text's make-up lies from its language.

Two passes over the texts. The first sums, per language, the shares of character
classes and of common words over every document. A word is common when it makes up
at least 1/1000 of its language's words, so a reference holds at most 1000 of them. A
language has a reference when it has enough words of its own, however large the others
are. The second pass measures each document's Jensen-Shannon distance to its language's
reference.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, text_slices

COMMON_SHARE = 1000
REFERENCE_WORDS = 10_000  # with fewer, chance alone moves the shares of common words too far
# Byte classes of UTF-8 text: white space, lower case, upper case, digits, sentence marks, other ASCII
# signs, first bytes of other characters. Continuation bytes are not counted.
SPACE, LOWER, UPPER, DIGIT, MARK, SIGN, OTHER, INNER = range(8)
SENTENCE_MARKS = b".,;:?'\"()-"
SYMBOLS = b"#*$%&|<>"
FLUSH = 500_000


def _byte_classes() -> np.ndarray:
    table = np.full(256, SIGN, np.uint8)
    for values, kind in ((b" \t\n\v\f\r", SPACE), (range(97, 123), LOWER), (range(65, 91), UPPER), (range(48, 58), DIGIT),
                         (SENTENCE_MARKS, MARK), (range(128, 192), INNER), (range(192, 256), OTHER)):
        table[list(values)] = kind
    return table


BYTE_CLASS = _byte_classes()


def class_counts(text: bytes) -> np.ndarray:
    """Characters of each class in a text."""
    return np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=8)[:INNER]


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms, each scaled to sum to one."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, terms.sum() / 2)))


def _language_counts(batches) -> Iterator[pa.RecordBatch]:
    """(lang, kind, word, n): counts of words (kind -1) and of character classes (kind 0 and up)."""
    words: dict[str, Counter] = {}
    classes: dict[str, np.ndarray] = {}

    def flush():
        rows = [(lang, -1, w, n) for lang, c in words.items() for w, n in c.items()]
        rows += [(lang, k, b"", int(n)) for lang, c in classes.items() for k, n in enumerate(c)]
        words.clear()
        classes.clear()
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary(), pa.int64()))],
                ["lang", "kind", "word", "n"],
            )

    for piece, texts in text_slices(batches):
        for lang, text in zip(piece.column("lang").to_pylist(), texts):
            if lang is not None:
                words.setdefault(lang, Counter()).update(text.split())
                classes[lang] = classes.get(lang, 0) + class_counts(text)
        if sum(map(len, words.values())) > FLUSH:
            yield from flush()
    yield from flush()


def language_references(documents: DataFrame) -> dict[str, dict]:
    """Per language of at least ``REFERENCE_WORDS`` words: ``classes`` (character-class counts), ``words`` (common word -> count) and ``other`` words."""
    counts = stored(
        documents.select("lang", "text").mapInArrow(_language_counts, "lang string, kind int, word binary, n long")
        .groupBy("lang", "kind", "word").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    totals = counts.filter("kind = -1").groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals.filter(F.col("total") >= REFERENCE_WORDS), "lang").filter((F.col("kind") >= 0) | (F.col("n") * COMMON_SHARE >= F.col("total")))
    found: dict[str, dict] = {}
    for lang, kind, word, n, total in common.select("lang", "kind", "word", "n", "total").collect():
        ref = found.setdefault(lang, {"classes": np.zeros(INNER), "words": {}, "other": total})
        if kind >= 0:
            ref["classes"][kind] = n
        else:
            ref["words"][bytes(word)] = n
            ref["other"] -= n
    for ref in found.values():
        ref["index"] = {w: i for i, w in enumerate(sorted(ref["words"]))}
        ref["shares"] = np.array([ref["words"][w] for w in ref["index"]] + [ref["other"]], float)
    return found


def repeated_window_words(words: list[bytes], size: int) -> int:
    """Words that lie in some window of ``size`` words found twice or more in the list."""
    if len(words) <= size:
        return 0
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(codes) == len(words):
        return 0
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    count = len(ids) - size + 1
    window, span = ids[:count], len(codes)
    for k in range(1, size):
        if span * len(codes) >= 2**63:
            distinct, window = np.unique(window, return_inverse=True)
            span = len(distinct)
        window = window * len(codes) + ids[k: k + count]
        span *= len(codes)
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class DivergenceRule:
    """Accepts a text whose character classes and common words resemble its language's.

    The fewer words a text has, the further chance alone carries it from the reference, so
    each bound widens by its spread over the root of the word count. A text below ``min_words`` (characters) or ``min_common_words`` (common words) is
    too short for the test in question and passes it. So does a text in a language without a
    reference, as other languages say nothing about it. A text whose language is not given
    is held against the nearest reference.
    """

    def __init__(self, references: dict[str, dict], max_class_distance: float = 0.15, class_spread: float = 1.2,
                 min_words: int = 20, max_word_distance: float = 0.3, word_spread: float = 1.4, min_common_words: int = 50):
        self.references = references
        self.max_class_distance, self.class_spread, self.min_words = max_class_distance, class_spread, min_words
        self.max_word_distance, self.word_spread, self.min_common_words = max_word_distance, word_spread, min_common_words

    def distances(self, lang, text: bytes, words: list[bytes]) -> tuple[float | None, float | None]:
        known = list(self.references.values()) if lang is None else [self.references[lang]] if lang in self.references else []
        by_class = by_word = None
        if known and len(words) >= self.min_words:
            classes = class_counts(text)
            by_class = min(js_distance(classes, ref["classes"]) for ref in known)
        if known and len(words) >= self.min_common_words:
            by_word = min(self._word_distance(words, ref) for ref in known)
        return by_class, by_word

    @staticmethod
    def _word_distance(words, ref) -> float:
        other = len(ref["index"])
        found = np.fromiter((ref["index"].get(w, other) for w in words), np.int64, len(words))
        return js_distance(np.bincount(found, minlength=other + 1), ref["shares"])

    def accepts(self, n_words: int, by_class: float | None, by_word: float | None) -> bool:
        return (by_class is None or by_class <= self.max_class_distance + self.class_spread / n_words**0.5) and (
            by_word is None or by_word <= self.max_word_distance + self.word_spread / n_words**0.5)


def _measures(lang, text: bytes, rule: DivergenceRule) -> tuple:
    words = text.split()
    repeats = repeated_window_words(words, 5)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    by_class, by_word = rule.distances(lang, text, words)
    in_words = len(b"".join(words).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (len(words), in_words, symbols, duplicate_lines(text), repeats, failed,
            not failed and rule.accepts(len(words), by_class, by_word), by_class, by_word)


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "base_failed": "boolean", "kept": "boolean", "class_distance": "double", "word_distance": "double"}


def quality_measures(documents: DataFrame, **bounds) -> DataFrame:
    """doc_id and the measures of each document, with ``kept``: whether it passes every rule.

    A document fails with under 10 words, or when over a fifth of its words lie in
    five-word windows that it repeats, or when its character classes or common words lie
    too far from its language's. A NULL text has no words. ``bounds`` are those of :class:`DivergenceRule`.
    """
    rule = DivergenceRule(language_references(documents), **bounds)
    kinds = [{"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[t] for t in MEASURES.values()]

    def rows(batches):
        for piece, texts in text_slices(batches):
            found = [_measures(lang, text, rule) for lang, text in zip(piece.column("lang").to_pylist(), texts)]
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *arrays], ["doc_id", *MEASURES])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "lang", "text").mapInArrow(
        rows, f"doc_id {kind}, " + ", ".join(f"{c} {t}" for c, t in MEASURES.items())
    )


def keep_good_documents(documents: DataFrame, **bounds) -> DataFrame:
    """The rows of ``documents`` that pass the quality rules, with all their columns; see :func:`quality_measures`."""
    rule = DivergenceRule(language_references(documents), **bounds)

    def rows(batches):
        for piece, texts in text_slices(batches):
            kept = [_measures(lang, text, rule)[6] for lang, text in zip(piece.column("lang").to_pylist(), texts)]
            yield piece.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(rows, documents.schema)
