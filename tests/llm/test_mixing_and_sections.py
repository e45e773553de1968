"""Source mixing, token counts per section, and the pipeline that joins the operators."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import attribution, mixing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_raking_meets_every_margin(spark):
    cells = spark.createDataFrame([(s, g, 1000 * (1 + i * j)) for i, s in enumerate("abc") for j, g in enumerate("xyz")], "source string, lang string, tokens long")
    wanted = {"source": dict(zip("abc", (0.3, 0.3, 0.4))), "lang": dict(zip("xyz", (0.25, 0.35, 0.4)))}
    shares = {d: spark.createDataFrame(list(v.items()), f"{d} string, share double") for d, v in wanted.items()}
    rated = mixing.rake(cells, shares, 0.4, rounds=30).withColumn("weight", F.col("rate") * F.col("tokens")).collect()
    total = sum(r.weight for r in rated)
    assert max(r.rate for r in rated) <= 1 and abs(total - 0.4 * 18_000) < 1
    for dimension, values in wanted.items():
        for value, share in values.items():
            assert abs(sum(r.weight for r in rated if r[dimension] == value) / total - share) < 0.01


def test_missed_targets_are_reported(spark):
    """A group with too few tokens gives all it has; wanted and reached shares say so."""
    cells = spark.createDataFrame([("big", "x", 9_900), ("rare", "x", 100)], "source string, lang string, tokens long")
    shares = {"source": spark.createDataFrame([("big", 0.5), ("rare", 0.5)], "source string, share double"),
              "lang": spark.createDataFrame([("x", 1.0)], "lang string, share double")}
    got = {r.source: r for r in mixing.rake(cells, shares, 0.5).collect()}
    weight = {s: r.rate * r.tokens for s, r in got.items()}
    assert got["rare"].rate == 1.0 and {r.source_target for r in got.values()} == {0.5}
    for s, r in got.items():
        assert abs(r.source_share - weight[s] / sum(weight.values())) < 1e-9 and r.lang_share == r.lang_target == 1.0


def test_sample_flattens_a_hot_source_and_keeps_columns(spark):
    rows = [(i, f"text {i} " + "w " * 50, "hot" if i % 4 else f"s{i % 12}", "en", i) for i in range(4000)]
    rows += [(None, None, None, None, None), (5000, "", "s1", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, rate long")
    kept = mixing.sample_mixture(df)
    assert kept.columns == df.columns and {tuple(r) for r in kept.collect()} <= set(rows)
    share = lambda d: d.filter("source = 'hot'").count() / d.count()
    assert share(df) - share(kept) > 0.05
    assert 0.6 < kept.count() / df.count() < 0.8
    assert mixing.mixture(df.limit(0)).collect() == []


@pytest.mark.parametrize("rule", attribution.RULES)
def test_section_counts_add_up(spark, small, vocabulary, rule):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = ["\n\n\n\nfour", "one\n\n\ntwo\n", "", None, "é\n日本\n"]
    docs = docs.unionByName(spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sections = {}
    for r in attribution.section_tokens(docs, vocabulary, rule).collect():
        sections.setdefault(r.doc_id, []).append(r)
    for doc_id, text in docs.collect():
        own, data = sorted(sections[doc_id], key=lambda r: r.section), (text or "").encode()
        assert b"".join(data[r.start_byte: r.start_byte + r.n_bytes] for r in own) == data
        assert len(own) == max(1, len(data.splitlines(True))) or b"\r" in data
        assert sum(r.n_tokens for r in own) == len(library.encode(text or "", add_special_tokens=False).ids)


def test_crossing_tokens_follow_the_rule():
    lengths, starts = np.array([2, 5, 1]), np.array([0, 3, 4, 7])  # the second token covers bytes 2 to 6
    assert attribution.attribute(lengths, starts, 8, "first").tolist() == [2, 0, 0, 1]
    assert attribution.attribute(lengths, starts, 8, "last").tolist() == [1, 0, 1, 1]
    assert attribution.attribute(lengths, starts, 8, "most").tolist() == [1, 0, 1, 1]


def test_pipeline_stages_chain(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        stages = dict(corpus_pipeline.STAGES)
        good = stages["quality rules"](spark, docs, folder)
        assert good.schema == docs.schema and 0.5 * docs.count() < good.count() < docs.count()
        assert corpus_pipeline.run(spark, folder).filter("length > 0").count() > 0
