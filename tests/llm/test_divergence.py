"""Source divergence against a plain count of whole texts."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa

from tidewater.llm import divergence
from tidewater.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_documents, top_terms):
    texts = [(lang or "", source or "", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) for text, lang, source in rows]
    result = set()
    for lang in {t[0] for t in texts}:
        held = Counter(term for own, _, text in texts if own == lang for term in set(TERM.findall(text)))
        kept = {t for t, n in held.items() if n >= min_documents}
        sources = sorted({s for own, s, _ in texts if own == lang})
        counts = {s: Counter(t for own, of, text in texts if (own, of) == (lang, s) for t in TERM.findall(text) if t in kept) for s in sources}
        counts[None] = sum(counts.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        for s in sources:
            far = lambda p, q: (p - q) ** 2 // q
            pairs = [(-sum(far(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(share[s][t], share[None][t]), t.encode(), t) for t in kept if counts[s][t] and share[s][t] > share[None][t]]
            result |= {(lang, s, "pair", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(pairs), 1)}
            result |= {(lang, s, "term", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(terms)[:top_terms], 1)}
    return result


def test_equals_a_plain_count(spark):
    draw = random.Random(3)
    words = ["River", "river,", "(mill)", "mill-town", "Été", "été", "ÉTÉ", "don't", "x1y", "42", "--", " gap", "a/b/a", "old", "straße", "日本,語"]
    rows = [(" ".join(draw.choices(words[: 4 + i % 13], k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["web", "books", "", None, "news"]))
            for i in range(150)]
    # Odd rows: no text, one document with a rare word many times, two and three documents with one, spread over chunks.
    rows += [(None, "en", "web"), ("", "fr", "web"), ("solo " * 9, "en", "web"), ("pair!", "en", "web"), ("pair", "en", "books"),
             ("trio?", "en", "web"), ("(trio)", "en", "web"), ("trio trio:", "en", "web"), (None, None, None), ("!" * 50_000, "xx", "y")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    for top_terms in (3, 200):
        got = source_divergence(table, top_terms=top_terms).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plain(rows, 3, top_terms)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_chunks_are_not_held_as_python_objects(monkeypatch):
    monkeypatch.setattr(divergence, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(f"w{i % 5000}" for i in range(50_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 10, "source": ["a"] * 10, "text": [text] * 10})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in divergence.count_chunks([batch])) == 5000
        assert tracemalloc.get_traced_memory()[1] < 8 * 10 * len(text)
    finally:
        tracemalloc.stop()
