"""Quality measures against a plain recount, and the divergence rule on made-up junk."""

import random
import re

import pytest

from tidewater.llm import quality

SCHEMA = "doc_id long, text string, lang string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    copies = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered), failed


@pytest.fixture(scope="module")
def corpus():
    """Invented prose in two languages, with junk that no language looks like."""
    draw = random.Random(1)
    stems = {"aa": ["the", "of", "and"] * 8 + [f"wor{i}d" for i in range(100)], "bb": ["und", "der"] * 12 + [f"ügo{i}n" for i in range(90)]}
    rows = [(i, " ".join(draw.choices(stems[lang], k=draw.randint(250, 500))) + ".", lang) for i, lang in enumerate(["aa", "bb"] * 80)]
    good = [r[0] for r in rows]
    junk = {200: " ".join(w + "%%%" for w in rows[0][1].split()), 201: rows[2][1].upper().replace(" ", "!! "),
            202: " | ".join(f"cell{i}" for i in range(200))}
    return [(*r, "x") for r in rows] + [(d, t, "aa", None) for d, t in junk.items()], good, list(junk)


def test_counts_equal_a_recount(spark, corpus):
    line = "a line that comes again and again in this text"
    odd = [None, "", " \n ", "one two", "a b c d e f g h i j " * 3, f"{line}\n{line}\n x \n x \n\n", "é ü x y " * 20, "#*$%&|<> " * 12,
           "long" * 40_000, "a " * 11]
    rows = corpus[0] + [(1000 + i, t, None if i % 2 else "aa", "y") for i, t in enumerate(odd)] + [(None, "no id", "zz", None)]
    got = quality.quality_measures(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {d: recount(t) for d, t, *_ in rows}
    assert {r.doc_id: tuple(r)[1:7] for r in got} == want
    assert not any(r.kept for r in got if r.base_failed)


def test_junk_goes_and_prose_stays(spark, corpus):
    rows, good, junk = corpus
    df = spark.createDataFrame(rows, SCHEMA)
    kept = quality.keep_good_documents(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == good


def test_small_languages_are_not_judged_by_large_ones(spark):
    """Invented texts: one language with under 1/1000 of all words but a reference of its own, and one with too few words for any."""
    draw = random.Random(2)
    text = lambda stem, n: " ".join(draw.choices([f"{stem}{a}{b}" for a in "αβγδε" for b in "ικλμν"], k=n))
    large = " ".join(draw.choices(["the", "of", "and", "words", "here", "with", "more"], k=200_000))
    rows = [(i, large, "aa", "x") for i in range(60)]
    small = [(100 + i, text("ωρ", 300), "bb", "x") for i in range(39)] + [(200, text("φχ", 300), "cc", "x")]
    junk = (300, " | ".join(f"cell{i}" for i in range(200)), "bb", "x")
    got = {r.doc_id: r for r in quality.quality_measures(spark.createDataFrame(rows + small + [junk], SCHEMA)).collect()}
    assert all(got[d].kept for d, *_ in small)
    assert got[100].word_distance is not None and got[200].word_distance is None and not got[300].kept


def test_large_vocabulary_windows_stay_exact():
    words = [b"%d" % i for i in range(9000)] + [b"%d" % i for i in range(100, 107)]
    assert quality.repeated_window_words(words, 5) == 14


def test_empty_table(spark):
    assert quality.quality_measures(spark.createDataFrame([], SCHEMA)).collect() == []
