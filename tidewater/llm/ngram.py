"""Scoring texts with a bigram model kept as an Elias-Fano trie in memory-mapped files.

The trie has a level of words and a level of their followers. The followers of a word lie
together, in order, and a row of pointers says where each word's begin. A look-up takes two
pointers and searches for the next word between them. The word level holds exact counts,
the second smoothed probabilities as one byte each, an index into 256 values.

Smoothing. A word has p(w) = (c + 1) / (N + V + 1). After a context h it has
(c(h, w) + m * p(w)) / (c(h) + m), which sums to one over all words; an unseen context
leaves p(w). Every text starts and ends with the end mark.

Building. Texts are split into words once and kept as numbers. Tasks count their own texts,
Spark brings the counts of a shard together, and one task per shard writes its file to the
shared folder. Followers are dealt by their context; a context with more tokens than an
average shard has its followers spread over several. Scoring maps the files and shuffles
nothing.
"""

import json
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.elias_fano import EliasFano, pack, successor, unpack
from tidewater.llm.shared import open_folder, publish_file, stored, text_slices
from tidewater.workspace import fresh_dir

END = b"\n"  # no word holds white space
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads neighbouring keys
FLUSH = 1 << 21
SHARD_TOKENS = 8_000_000


class Layout(NamedTuple):
    """Where a model lies, its shards per level, and the totals that its probabilities need."""

    folder: str
    shards: int
    tokens: int = 0
    prior: float = 20.0
    first_ids: tuple[int, ...] = ()
    words: int = 0
    frequent: tuple[tuple[int, int], ...] = ()  # contexts with more tokens than an average shard, and over how many they spread


def save_level(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """One file: a line of JSON that places the arrays, then the arrays, each on a multiple of 8 bytes."""
    places, at = {}, 0
    for key, array in arrays.items():
        places[key] = (array.dtype.str, at, len(array))
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(places).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    store, base = open_folder(folder)
    body = (array.tobytes().ljust(-(-array.nbytes // 8) * 8, b"\0") for array in arrays.values())
    publish_file(store, f"{base}/{name}", lambda out: [out.write(part) for part in (head, *body)])


def load_level(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, mapped where the folder is mounted, else read; None if no key fell into this shard."""
    store, base = open_folder(folder)
    path = f"{base}/{name}"
    if store.get_file_info(path).type != fs.FileType.File:
        return None
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_file(path) as file:
            data = np.frombuffer(file.read(), np.uint8)
    size = 4096
    while not (end := data[:size].tobytes().find(b"\n") + 1):
        size *= 2
    places = json.loads(data[:end].tobytes())
    return {k: data[end + at: end + at + n * np.dtype(t).itemsize].view(t) for k, (t, at, n) in places.items()}


def _coded(name: str, keys: np.ndarray) -> dict[str, np.ndarray]:
    coded = EliasFano.of(keys)
    return {f"{name}_shape": np.array([coded.size, coded.low_bits]), f"{name}_low": coded.low, f"{name}_high": coded.high}


def _decoded(name: str, arrays: dict[str, np.ndarray]) -> EliasFano:
    return EliasFano(*arrays[f"{name}_shape"].tolist(), arrays[f"{name}_low"], arrays[f"{name}_high"])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * MIX >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def by_shard(shards: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places where it does."""
    shards = shards.astype(np.min_scalar_type(count))  # small numbers are sorted faster
    order = np.argsort(shards, kind="stable")
    ordered = shards[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1])))
    for start, stop in zip(starts, [*starts[1:], len(order)]):
        yield int(ordered[start]), order[start:stop]


class WordShard:
    """Words by hash, with their counts."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.hashes, self.counts = _decoded("hashes", arrays), arrays["counts"]


class FollowerShard:
    """Contexts, a pointer from each to its followers, and the followers with their probabilities."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.contexts, self.pointers = _decoded("contexts", arrays), _decoded("pointers", arrays)
        self.followers, self.bits = arrays["followers"], int(arrays["bits"][0])
        self.codes, self.codebook = arrays["codes"], arrays["codebook"]

    def log10_after(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each word after its context, NaN if it never followed. Equal contexts should be neighbours."""
        first = np.concatenate((np.ones(min(1, len(context)), bool), context[1:] != context[:-1]))
        group = np.cumsum(first) - 1
        place = self.contexts.find(context[first].astype(np.uint64))
        known = place >= 0
        start, stop = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        start[known], stop[known] = (self.pointers.at(place[known] + i).astype(np.int64) for i in (0, 1))
        word, stop = word.astype(np.uint64), stop[group]
        at = successor(self.followers, self.bits, word, start[group], stop)
        there = np.flatnonzero(at < stop)
        there = there[unpack(self.followers, self.bits, at[there]) == word[there]]
        found = np.full(len(word), np.nan)
        found[there] = self.codebook[self.codes[at[there]]]
        return found


class Model:
    """Look-ups in the trie. Shards are opened when first needed."""

    def __init__(self, layout: Layout):
        self.layout, self.open = layout, {}
        self.bases = np.array(layout.first_ids + (0,) * (not layout.first_ids), np.int64)
        self.frequent, self.spread = np.array(layout.frequent, np.int64).reshape(-1, 2).T

    def shard(self, kind: type, i: int) -> WordShard | FollowerShard | None:
        if (kind, i) not in self.open:
            found = load_level(self.layout.folder, f"{kind.__name__}-{i:05d}")
            self.open[kind, i] = found and kind(found)
        return self.open[kind, i]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of words by hash; -1 and 0 for words that the model has not seen."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        if self.layout.words:
            for i, own in by_shard(shard_of(hashes, self.layout.shards), self.layout.shards):
                if shard := self.shard(WordShard, i):
                    at = shard.hashes.find(hashes[own])
                    own, at = own[at >= 0], at[at >= 0]
                    ids[own], counts[own] = self.bases[i] + at, shard.counts[at]
        return ids, counts

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """Counts of words by id."""
        counts = np.zeros(len(ids), np.int64)
        for i, own in by_shard(np.searchsorted(self.bases, ids, side="right") - 1, self.layout.shards):
            counts[own] = self.shard(WordShard, i).counts[ids[own] - self.bases[i]]
        return counts

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.layout.tokens + self.layout.words + 1)

    def follower_shards(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where each pair lies: by its context alone, unless that is a frequent one."""
        shards = shard_of(context.astype(np.uint64), self.layout.shards)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, context), len(self.frequent) - 1)
            own = np.flatnonzero(self.frequent[at] == context)
            shards[own] = (shards[own] + word[own] % self.spread[at[own]]) % self.layout.shards
        return shards

    def log10_after(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each word after a context, both by id; NaN for pairs that the model has not seen."""
        found = np.full(len(word), np.nan)
        for i, own in by_shard(self.follower_shards(context, word), self.layout.shards):
            if shard := self.shard(FollowerShard, i):
                found[own] = shard.log10_after(context[own], word[own])
        return found


_models: dict[Layout, Model] = {}


def model_of(layout: Layout) -> Model:
    """The model of a layout, opened once per Python worker."""
    if layout not in _models:
        _models.clear()
        _models[layout] = Model(layout)
    return _models[layout]


def token_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts as hashes, each text's tokens as indices into them, and where each text starts."""
    parts = [[*t.lower().split(), END] for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    tokens = list(chain.from_iterable(parts))
    codes = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, codes, repeat(0)), np.uint64, len(codes))
    return hashes, np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens)), np.cumsum(sizes) - sizes


class Tokens(NamedTuple):
    """Some texts as numbers: distinct words by hash, tokens as indices into them, and each text's number of tokens."""

    hashes: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    def pairs(self) -> np.ndarray:
        """Each token and the one before it as one number, before * distinct words + token. Texts start after an end mark."""
        end = self.codes[self.sizes[0] - 1]
        before = np.concatenate(([end], self.codes[:-1]))
        before[np.cumsum(self.sizes) - self.sizes] = end
        return before * len(self.hashes) + self.codes


def tokenized(documents: DataFrame, learn_from: Column) -> DataFrame:
    """The texts as ``Tokens``, a row for every few megabytes, stored; ``learned`` counts tokens to learn from."""
    def numbers(batches):
        for piece, texts in text_slices(batches):
            hashes, codes, starts = token_codes(texts)
            sizes = np.diff(starts, append=len(codes))
            learned = sizes[_learned(piece.column("held_out"))].sum()
            whole = pa.array([0, len(texts)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                *(pa.ListArray.from_arrays(whole, piece.column(c)) for c in ("doc_id", "held_out")),
                *(pa.array([x.tobytes()], pa.binary()) for x in (hashes, codes.astype(_code_type(hashes)), sizes)),
                pa.array([int(learned)]),
            ], ["doc_id", "held_out", "hashes", "codes", "sizes", "learned"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", (~learn_from).alias("held_out"))
    return stored(rows.mapInArrow(numbers, f"doc_id array<{kind}>, held_out array<boolean>, hashes binary, codes binary, sizes binary, "
                                           "learned long"), "ngram-tokens")


def _learned(held_out: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.invert(held_out), False).to_numpy(zero_copy_only=False)


def _code_type(hashes: np.ndarray) -> type:
    return np.uint16 if len(hashes) <= 1 << 16 else np.uint32


def token_rows(batches) -> Iterator[tuple[pa.RecordBatch, int, Tokens]]:
    """Rows of a tokenized table: their batch, their place in it and their numbers."""
    for batch in batches:
        for row in range(batch.num_rows):
            hashes, codes, sizes = (batch.column(c)[row].as_buffer() for c in ("hashes", "codes", "sizes"))
            hashes = np.frombuffer(hashes, np.uint64)
            yield batch, row, Tokens(hashes, np.frombuffer(codes, _code_type(hashes)).astype(np.int64), np.frombuffer(sizes, np.int64))


def _learned_counts(batches, numbers: Callable[[Tokens], np.ndarray]) -> Iterator[tuple[Tokens, np.ndarray, np.ndarray]]:
    """Distinct ``numbers`` of the tokens to learn from, and how often each occurs."""
    for batch, row, tokens in token_rows(batches):
        learned = np.repeat(_learned(batch.column("held_out")[row].values), tokens.sizes)
        yield tokens, *np.unique(numbers(tokens)[learned], return_counts=True)


COUNTS = "shard int, keys binary, counts binary"


def _partial_counts(
    found: Iterator[tuple[np.ndarray, np.ndarray]], place: Callable[[np.ndarray], np.ndarray], shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum (keys, counts) over a task and send each shard its sorted keys, as differences, with their counts."""
    held, size = [], 0
    for keys, counts in chain(found, [(None, None)]):
        if keys is not None:
            held.append((keys, counts))
            size += len(keys)
        if held and (keys is None or size > FLUSH):
            keys, counts = (np.concatenate(x) for x in zip(*held))
            held, size = [], 0  # now, as the steps below need the memory
            keys, counts = sum_by_key(keys, counts)
            for i, own in by_shard(place(keys), shards):
                k, c = keys[own], counts[own]
                yield pa.RecordBatch.from_arrays([
                    pa.array([i], pa.int32()), pa.array([np.diff(k, prepend=np.uint64(0)).tobytes()], pa.binary()),
                    pa.array([c.astype(np.uint32 if c.max() < 2**32 else np.uint64).tobytes()], pa.binary()),
                ], ["shard", "keys", "counts"])


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def _shard_counts(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys, counts = [], []
    for row in range(table.num_rows):
        own = np.cumsum(np.frombuffer(table.column("keys")[row].as_buffer(), np.uint64))
        sums = table.column("counts")[row].as_buffer()
        keys.append(own)
        counts.append(np.frombuffer(sums, np.uint32 if sums.size == 4 * len(own) else np.uint64).astype(np.int64))
    return table.column("shard")[0].as_py(), *sum_by_key(np.concatenate(keys), np.concatenate(counts))


def fit(tokens: DataFrame, prior: float = 20.0, min_shards: int = 64) -> Layout:
    """Learn from a tokenized table. The number of shards grows with the tokens to learn from."""
    total = tokens.agg(F.sum("learned")).first()[0] or 0
    shards = max(min_shards, total // SHARD_TOKENS)
    layout = Layout(fresh_dir(tokens.sparkSession, "ngram-trie"), shards, total, prior)
    if not total:
        return layout

    def count_words(batches):
        found = ((t.hashes[codes], counts) for t, codes, counts in _learned_counts(batches, lambda t: t.codes))
        yield from _partial_counts(found, lambda keys: shard_of(keys, shards), shards)

    def write_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _shard_counts(table)
        save_level(layout.folder, f"{WordShard.__name__}-{shard:05d}", _coded("hashes", keys) | {"counts": counts})
        often = np.flatnonzero(counts > total // shards)
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)],
                         "often": pa.array([often.tolist()], pa.list_(pa.int64())),
                         "spread": pa.array([(1 + counts[often] * shards // total).tolist()], pa.list_(pa.int64()))})

    texts = tokens.select("held_out", "hashes", "codes", "sizes")
    written = texts.mapInArrow(count_words, COUNTS).groupBy("shard").applyInArrow(
        write_words, "shard int, words long, often array<long>, spread array<long>").collect()  # a row per shard, fewer frequent words than shards
    sizes = np.zeros(shards, np.int64)
    for row in written:
        sizes[row.shard] = row.words
    first_ids = (np.cumsum(sizes) - sizes).tolist()
    frequent = sorted((first_ids[row.shard] + i, n) for row in written for i, n in zip(row.often, row.spread))
    layout = layout._replace(first_ids=tuple(first_ids), words=int(sizes.sum()), frequent=tuple(frequent))

    def count_pairs(batches):
        model, size = model_of(layout), np.uint64(layout.words)

        def found():
            for own, pairs, counts in _learned_counts(batches, Tokens.pairs):
                ids = model.word_ids(own.hashes)[0]
                before, word = np.divmod(pairs, len(own.hashes))
                yield (ids[before] * layout.words + ids[word]).astype(np.uint64), counts
        yield from _partial_counts(
            found(), lambda keys: model.follower_shards((keys // size).astype(np.int64), (keys % size).astype(np.int64)), shards)

    def write_followers(table: pa.Table) -> pa.Table:
        shard, keys, counts = _shard_counts(table)
        model, size = model_of(layout), np.uint64(layout.words)
        context, word = (x.astype(np.int64) for x in (keys // size, keys % size))
        contexts, starts = np.unique(context, return_index=True)
        chance = np.log10((counts + prior * model.word_probability(model.word_counts(word))) / (model.word_counts(context) + prior))
        codebook, codes = quantise(chance)
        bits = layout.words.bit_length()
        save_level(layout.folder, f"{FollowerShard.__name__}-{shard:05d}", {
            **_coded("contexts", contexts.astype(np.uint64)), **_coded("pointers", np.append(starts, len(keys)).astype(np.uint64)),
            "bits": np.array([bits]), "followers": pack(word.astype(np.uint64), bits), "codes": codes, "codebook": codebook})
        return pa.table({"pairs": [len(keys)]})

    texts.mapInArrow(count_pairs, COUNTS).groupBy("shard").applyInArrow(write_followers, "pairs long").agg(F.sum("pairs")).collect()
    return layout


def quantise(values: np.ndarray, size: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """A codebook of ``size`` means over equally filled bins, and each value's place in it."""
    edges = np.unique(np.quantile(values, np.linspace(0, 1, size + 1)[1:-1]))
    codes = np.searchsorted(edges, values, side="left")
    filled = np.bincount(codes, minlength=size)
    return np.bincount(codes, values, size) / np.maximum(filled, 1), codes.astype(np.uint8)


def pair_log10(model: Model, ids: np.ndarray, counts: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 probability of words after the ones before them, given as indices into ``ids`` and ``counts``."""
    prior, alone, seen = model.layout.prior, model.word_probability(counts)[word], ids[before] >= 0
    result = np.log10(np.where(seen, prior * alone / (counts[before] + prior), alone))
    known = np.flatnonzero(seen & (ids[word] >= 0))
    chance = model.log10_after(ids[before[known]], ids[word[known]])
    hit = ~np.isnan(chance)
    result[known[hit]] = chance[hit]
    return result


SCORES = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def score_documents(documents: DataFrame, learn_from: Column, prior: float = 20.0) -> DataFrame:
    """doc_id, held_out and the scores of every document, by a model of those where ``learn_from`` is true.

    ``base_score`` uses single words, ``score`` the bigram model; both are log10 probabilities of the whole text
    with its end mark, which counts as a token. ``n_known`` tokens occur in the texts learned from, which hold
    ``train_tokens``. A NULL text is empty.
    """
    tokens = tokenized(documents, learn_from)
    layout = fit(tokens, prior)

    def rows(batches):
        model = model_of(layout)
        for batch, row, own in token_rows(batches):
            ids, counts = model.word_ids(own.hashes)
            pairs, places = np.unique(own.pairs(), return_inverse=True)
            chance = pair_log10(model, ids, counts, *np.divmod(pairs, len(own.hashes)))
            starts = np.cumsum(own.sizes) - own.sizes
            known, alone, score = (np.add.reduceat(x, starts) for x in (
                (counts > 0).astype(np.int64)[own.codes], np.log10(model.word_probability(counts))[own.codes], chance[places]))
            totals = own.sizes, known, np.full(len(starts), layout.tokens), alone, score
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[row].values for c in ("doc_id", "held_out")), *map(pa.array, totals, SCORES.values())],
                ["doc_id", "held_out", *SCORES])

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} {'long' if t == pa.int64() else 'double'}" for c, t in SCORES.items())
    return tokens.drop("learned").mapInArrow(rows, f"doc_id {kind}, held_out boolean, {columns}")
