"""The n-gram trie: its key sets, and scores against a plain bigram model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm.elias_fano import EliasFano
from tidewater.llm.ngram import _partial_counts, score_documents, shard_of


@given(st.sets(st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 2)), min_size=1, max_size=300), st.lists(st.integers(0, 2**64 - 2), max_size=50))
def test_keys_are_found_at_their_place(keys, others):
    ordered = np.array(sorted(keys), np.uint64)
    coded = EliasFano.of(ordered)
    assert coded.find(ordered).tolist() == list(range(len(keys)))
    place = {k: i for i, k in enumerate(sorted(keys))}
    assert coded.find(np.array(others, np.uint64)).tolist() == [place.get(k, -1) for k in others]
    assert coded.at(np.arange(len(keys))).tolist() == ordered.tolist()


def tokens(text):
    return (text or "").lower().split() + ["\n"]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(2)
    sentence = ["the", "cat", "sat", "on", "a", "mat", "and", "ran"]
    rows = []
    for i in range(300):  # each word has two likely followers
        at, words = draw.randrange(8), []
        for _ in range(draw.randint(5, 60)):
            words.append(sentence[at])
            at = (at + draw.choice([1, 1, 1, 3])) % 8
        rows.append((i, " ".join(words), "x"))
    return rows + [(300, None, "y"), (301, "", None), (302, "The unseen ZEBRA", "z"), (None, "the cat", "z"), (303, "w" * 40_000, "z")]


def test_scores_equal_a_plain_model(spark, corpus):
    learn = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    got = score_documents(spark.createDataFrame(corpus, "doc_id long, text string, score string"), learn, prior=5.0).collect()
    train = [tokens(t) for d, t, _ in corpus if d is None or d % 7 != 2]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["\n", *t], t))
    total, kinds = sum(words.values()), len(words)
    alone = lambda w: (words[w] + 1) / (total + kinds + 1)
    after = lambda h, w: (pairs[h, w] + 5 * alone(w)) / (words[h] + 5)
    texts = {d: tokens(t) for d, t, _ in corpus}
    for r in got:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in words for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10(alone(w)) for w in own), abs_tol=1e-6)
        assert math.isclose(r.score, sum(math.log10(after(h, w)) for h, w in zip(["\n", *own], own)), abs_tol=0.02 * len(own))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)  # order helps on unseen texts


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    r = score_documents(rows, F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0.0)
    assert score_documents(rows.limit(0), F.lit(True)).collect() == []


def test_counts_leave_a_task_one_shard_at_a_time():
    """The encoded counts of all shards together would double a task's memory."""
    keys = np.arange(1000, dtype=np.uint64)
    batches = list(_partial_counts(iter([(keys, np.ones(1000, np.int64))] * 2), lambda k: shard_of(k, 8), 8))
    assert [b.num_rows for b in batches] == [1] * 8
    found = {int(k): int(c) for b in batches for row in b.to_pylist()
             for k, c in zip(np.cumsum(np.frombuffer(row["keys"], np.uint64)), np.frombuffer(row["counts"], np.uint32))}
    assert found == dict.fromkeys(range(1000), 2)
