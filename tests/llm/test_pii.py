"""Personal data: exact spans against the plain patterns, and rewritten forms that only the model accepts.

All addresses and numbers here are made up for the tests.
"""

import random
import re

import pytest

from tidewater.llm import pii

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def card(draw) -> str:
    start = "".join(draw.choices("0123456789", k=15))
    return next(start + d for d in "0123456789" if pii.luhn(start + d))


def test_exact_spans_equal_the_patterns():
    draw = random.Random(3)
    parts = ["a.b@c-d.example", "@", "x@y", ".", "..", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "+1 (555) 010-4477", "+", "-", " ", "é", "00",
             "4000 1234 5678 9017", "4000-1234-5678-9010", "user+tag@", "mail.example.com", "\n", "255.255.255.255", "0001.2.3.4"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert pii.exact_spans(text) == plain_spans(text), text


def test_long_texts_stay_fast():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 100_000, "+1 " * 100_000):
        pii.exact_spans(text)
        pii.candidates(text[:100_000])


@pytest.fixture(scope="module")
def documents(spark):
    """Prose with known spellings to learn from, distractors that are no personal data, and rewritten forms to find."""
    draw = random.Random(1)
    prose = lambda: " ".join(draw.choices(["the", "and", "words", "here", "of", "prose"], k=12))
    known = lambda: draw.choice([f"u{draw.randint(1, 999)}@mail.example.com", f"10.2.{draw.randint(0, 255)}.7", card(draw),
                                 f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}", f"{draw.randint(10**15, 10**16 - 1)}x", "2026-01-02 10:20",
                                 f"no. {draw.randint(10**6, 10**8)}"])
    rows = [(i, f"{prose()} {known()} {prose()}", "x") for i in range(600)]
    rows += [(1000, "please write to jane.doe (at) example (dot) com today", None), (1001, "only words and 12 apples", "y"), (1002, None, "z"), (1003, "", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, exact string")


def test_the_model_adds_rewritten_forms_only(documents):
    spans = {r.doc_id: r for r in pii.personal_spans(documents).collect()}
    assert [(s.kind, s.start, s.end) for s in spans[1000].added] == [("email", 16, 47)]
    assert all(not spans[i].added and not spans[i].exact for i in (1001, 1002, 1003))
    assert sum(bool(r.added) for r in spans.values()) <= 5


def test_numbers_are_proposed_at_every_group():
    for text, wanted in {"555-010-4477 555-010-4478": ["555-010-4477", "555-010-4478"], "2024-05-01 555-010-4477": ["555-010-4477"],
                         "room 12 (555) 010-4477": ["(555) 010-4477"], "7 4000.1234.5678.9017": ["4000.1234.5678.9017"]}.items():
        assert set(wanted) <= {text[c.start: c.end] for c in pii.candidates(text)}, text


def test_national_numbers_are_added_where_they_are_common(spark):
    """Made-up texts, half of them with phone numbers that no exact pattern matches."""
    draw = random.Random(5)
    prose = lambda: " ".join(draw.choices(["the", "and", "words", "here", "of", "prose"], k=12))
    national = lambda: f"{draw.randint(200, 999)}-555-{draw.randint(1000, 9999)}"
    other = lambda: draw.choice(["2026-01-02 10:20", f"no. {draw.randint(10**6, 10**9)}", f"{draw.randint(10, 99)} {draw.randint(100, 999)} {draw.randint(10, 999)}",
                                 f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}", card(draw)])
    rows = [(i, f"{prose()} {national() if i % 2 else other()} {prose()}") for i in range(1200)]
    asked = {2000: ("call 555-010-4477 now", ["555-010-4477"]), 2001: ("at 555-010-4477 555-010-4478 or", ["555-010-4477", "555-010-4478"]),
             2002: ("on 2024-05-01 555-010-4477 rang", ["555-010-4477"]), 2003: ("paid with 4000.1234.5678.9017 today", ["4000.1234.5678.9017"]),
             2004: ("on 2024-05-01 10:20 and no. 12345678", [])}
    documents = spark.createDataFrame(rows + [(i, t) for i, (t, _) in asked.items()], "doc_id long, text string")
    added = {r.doc_id: r.added for r in pii.personal_spans(documents).collect()}
    assert {i: [t[s.start: s.end] for s in added[i]] for i, (t, _) in asked.items()} == {i: w for i, (_, w) in asked.items()}
    assert not any(added[i] for i in range(0, 1200, 2)) and all(len(added[i]) == 1 for i in range(1, 1200, 2))


def test_redaction_keeps_rows_and_columns(documents):
    clean = pii.redact_documents(documents)
    assert clean.columns == documents.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert len(texts) == 604 and texts[1002] is None and texts[1001] == "only words and 12 apples"
    assert texts[1000] == "please write to [EMAIL] today"
    assert not any(pii.exact_spans(t or "") for t in texts.values())


def test_without_examples_there_is_no_model(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pii.fit_span_model(empty) is None
    assert pii.personal_spans(empty).collect() == []


def test_address_part_with_very_many_zeros():
    text = "1.2.3." + "0" * 5000 + "7"  # Python refuses to read so long a number
    assert pii.exact_spans(text) == [pii.Span(1, 0, len(text))]
