"""Every operator on odd tables: NULLs in any column, empty and very long texts, repeated rows, clashing column names, no rows."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.llm import archive, attribution, mixing, ngram, packing, pii, quality, simhash, site_style, topk
from tidewater.llm.jobs import VOCABULARY

LONG = "the river runs past old mills and quiet towns " * 20_000
VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
# Names that operators use for columns of their own.
CLASHING = ["_rate", "_tokens", "_topic", "_dropped", "fingerprint", "component_id", "node", "kept", "held_out", "sampled", "ids", "host", "paths", "count"]


@pytest.fixture(scope="module")
def documents(spark):
    made_up = [
        (1, "a short note", "en", "web"), (1, "a short note", "en", "web"), (2, None, None, None), (None, "text without an id", "en", None),
        (None, None, None, None), (3, "", "en", "web"), (4, " \n\t ", None, "books"), (5, LONG, "en", "web"), (6, "x" * 300_000, "xx", "web"),
        (7, "write to ann@mail.example or 10.0.0.1\n\né\U0001f600", "en", "web"),
    ]
    table = spark.createDataFrame(made_up, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    return table.withColumns({name: F.lit(None).cast("string") for name in CLASHING})


PER_DOCUMENT = {
    "personal data": pii.personal_spans,
    "near duplicates": simhash.near_duplicates,
    "quality": quality.quality_measures,
    "mixture": mixing.mixture,
    "scores": lambda docs: ngram.score_documents(docs, learn_from=F.coalesce(F.col("doc_id") != 3, F.lit(True))),
}
FILTERS = {
    "quality": quality.keep_good_documents,
    "near duplicates": simhash.drop_near_duplicates,
    "redaction": pii.redact_documents,
    "sampling": mixing.sample_mixture,
}


def ids(df):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_for_each_document(documents, name):
    assert ids(PER_DOCUMENT[name](documents)) == ids(documents)
    assert PER_DOCUMENT[name](documents.limit(0)).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(documents, name):
    kept = FILTERS[name](documents)
    assert kept.columns == documents.columns
    assert not set(ids(kept)) - set(ids(documents))
    assert FILTERS[name](documents.limit(0)).count() == 0


def test_tokens_of_every_document(documents):
    pieces = packing.pack_documents(documents, VOCABULARY_PATH, 1024)
    sections = attribution.section_tokens(documents, VOCABULARY_PATH)
    assert set(ids(pieces)) == set(ids(sections)) == set(ids(documents))
    packed, counted = (df.agg(F.sum(c)).first()[0] for df, c in ((pieces, "length"), (sections, "n_tokens")))
    assert packed == counted + documents.count()  # each document has one end id
    for empty in (packing.pack_documents(documents.limit(0), VOCABULARY_PATH), attribution.section_tokens(documents.limit(0), VOCABULARY_PATH)):
        assert empty.count() == 0


def test_odd_pages(spark):
    made_up = [(1, None, None), (None, "http://a.example/", "<p>no id</p>"), (2, "not a url", ""), (3, "http://a.example/x", "<p>" + LONG + "</p>"),
               (3, "http://a.example/x", "<p>" + LONG + "</p>"), (4, "http://[", "<div class='a")]
    pages = spark.createDataFrame(made_up, "page_id long, url string, html string").withColumns({c: F.lit(1) for c in ("host", "paths", "payload", "_sha", "refers_to")})
    texts = site_style.main_text(pages)
    assert sorted(len(r["text"]) for r in texts.collect())[-2:] == [len(LONG.strip())] * 2
    assert texts.count() == archive.archive_pages(pages).count() == len(made_up)


def test_odd_vectors(spark):
    made_up = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 0.0]),
               (6, [float("-inf"), 0.0]), (None, [1.0, 1.0]), (7, []), (8, [1.0]), (9, [0.0, 0.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(made_up, "vec_id long, embedding array<float>").withColumn("vector", F.lit(0)))
    found = topk.top_k(vectors.filter("vec_id = 1"), vectors, k=3)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(2, 5 * 64 * 64), (2, 5 * 64 * 64), (9, 0)]
