"""Personal data in texts: exact patterns, plus rewritten forms that a boosted-tree model accepts.

E-mail addresses, IPv4 addresses, payment-card numbers and phone numbers in their
usual spelling are found by pattern and check. People also write them otherwise
("jane (at) example (dot) com", "555-010-4477", "4000.1234.5678.9017"). Generators
with high recall propose such spans, also overlapping ones; boosted trees, one set per kind,
score them by their format and the words before them; a threshold per kind, set on held-out
candidates for a wanted precision, selects the ones to add.

The model learns from the corpus itself: known matches, also rewritten into other
spellings in their own context, are the positive examples. The negative ones are wrong
borders around these, and the remaining numbers, such as dates and ids, unless they have the
format of a phone or card number. It is fitted on a bounded sample of documents.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.boosting import BoostedTrees
from tidewater.llm.shared import text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
SCORED_AT_ONCE = 10_000


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of local part, @ and domain, from left to right; looks back from each @, so long words cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield Span(0, start, match.end())
        free = match.end() if match else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Spans in their usual spelling, by kind, then start."""
    found = list(_emails(text))
    found += [Span(1, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(2, *m.span()))
    if "+" in text:
        found += [Span(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


# Generators: looser spellings. Repetition is bounded, so very long words and numbers stay cheap.
DIGITS = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,19}(?![0-9A-Za-z])")
BETWEEN_DIGITS = re.compile(r"[ ()./-]{1,2}")
LENGTHS = {2: range(13, 20), 3: range(7, 16)}  # digits of a card and of a phone number
# National phone numbers: three, three and four digits, or groups after a leading zero.
PHONE_FORMAT = re.compile(r"(?:1[ .-])?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}|(?=(?:[^0-9]*[0-9]){9,12}\Z)\(?0[0-9]{1,4}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}")
DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
SPELLED_AT = re.compile(r"[ ]?[(\[{](?:at|AT)[)\]}][ ]?|[ ](?:at|AT)[ ](?=[A-Za-z0-9-]{1,63}[ ](?:dot|DOT)[ ])")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|[ ]?[(\[{](?:dot|DOT)[)\]}][ ]?|[ ](?:dot|DOT)[ ])[A-Za-z0-9-]{1,63}){1,5}")
SPELLED_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:[(\[{]\.[)\]}][0-9]{1,3}){3}(?![0-9])")
CUES = tuple(re.compile(p, re.IGNORECASE) for p in (
    r"mail|contact|write to|reach", r"\bip\b|host|server|address", r"card|visa|credit|payment|iban", r"phone|tel|call|mobile|fax|cell"))


def _numbers(text: str) -> Iterator[Span]:
    """Every stretch of neighbouring digit groups that has the length of a card or phone number."""
    run: list[tuple[int, int]] = []  # groups that may still begin a number which ends at the present one
    for m in DIGITS.finditer(text):
        if run and not BETWEEN_DIGITS.fullmatch(text, run[-1][1], m.start()):
            run = []
        run.append(m.span())
        count = 0
        for k in range(len(run) - 1, -1, -1):
            start, end = run[k]
            count += end - start
            if count > 19:
                del run[: k + 1]
                break
            first = text[start - 1: start]
            if first == "+" or first == "(" and text.find(")", start, m.end()) >= 0:
                start -= 1
            for kind, lengths in LENGTHS.items():
                if count in lengths:
                    yield Span(kind, start, m.end())


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data in another spelling. They may overlap."""
    found = []
    if "at)" in text or "at]" in text or "at}" in text or "AT" in text or " dot " in text:
        for m in SPELLED_AT.finditer(text):
            before = text[max(0, m.start() - 64): m.start()]
            local = len(before) - len(before.rstrip(LOCAL_PART))
            domain = SPELLED_DOMAIN.match(text, m.end())
            if local and domain:
                found.append(Span(0, m.start() - local, domain.end()))
    if ".]" in text or ".)" in text or ".}" in text:
        found += [Span(1, *m.span()) for m in SPELLED_IP.finditer(text)]
    found += _numbers(text)
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers. E-mail addresses are not judged by their digits and separators."""
    body, before = text[span.start: span.end], text[max(0, span.start - 24): span.start]
    number = body if span.kind else ""
    groups = [g for g in NOT_DIGIT.split(number) if g]
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    return [
        span.kind, len(body), len(digits), len(groups), max(sizes), min(sizes), sizes[-1],
        float(luhn(digits)) if digits else 0.0, number.count("-"), number.count("."), number.count(" "), number.count("/"),
        float(body[0] in "+("), float("(" in body), float(digits[:1] == "0"),
        float(all(int(g[:4]) < 256 for g in groups)) if groups else 0.0,
        float(bool(CUES[span.kind].search(before))), float(before[-1:] in "=:#\"'"), float(before.endswith("\n") or not before),
    ]


def rewritten(kind: int, body: str, turn: int) -> str:
    """Another spelling of a known match; ``turn`` chooses which."""
    digits = NOT_DIGIT.sub("", body)
    if kind == 0:
        name, _, host = body.partition("@")
        at, dot = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "))[turn % 3]
        return name + at + host.replace(".", dot)
    if kind == 1:
        return body.replace(".", ("[.]", "(.)")[turn % 2])
    if kind == 2:
        return (".", "/")[turn % 2].join(digits[i: i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return (f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}",
            f"{local[:3]}.{local[3:6]}.{local[6:]}")[turn % 3]


def overlaps(a: Span, b: Span) -> bool:
    return a.start < b.end and b.start < a.end


def apart_from(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken``."""
    if not spans or not taken:
        return spans
    covered = bytearray(max(s.end for s in (*spans, *taken)))
    for s in taken:
        covered[s.start: s.end] = b"\1" * (s.end - s.start)
    return [s for s in spans if covered.find(1, s.start, s.end) < 0]


def may_be_personal(text: str, span: Span) -> bool:
    """Whether a number has the format of a card or of a national phone number."""
    body = text[span.start: span.end]
    if span.kind == 2:
        return luhn(NOT_DIGIT.sub("", body))
    return bool(PHONE_FORMAT.fullmatch(body)) and not DATE.search(body)


def thinned(spans: list[Span], most: int = 50) -> list[Span]:
    """At most ``most`` of the spans, evenly spread, so that a long list of numbers does not fill the sample."""
    return spans[:: -(-len(spans) // most) or 1]


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """(features, label) of one text: its unmatched numbers, and its matches in other spellings.

    A spelled-out address, or a number in the format of a phone or card number, that no pattern
    matches is no counter-example: it is what the model is to find.
    """
    known = exact_spans(text)
    numbers = apart_from([c for c in candidates(text) if c.kind >= 2], known)
    for span in thinned(apart_from(numbers, [c for c in numbers if may_be_personal(text, c)])):
        yield features(text, span), 0
    for turn, span in enumerate(thinned(known)):
        for spelling in range(2):
            before, after = text[max(0, span.start - 40): span.start], text[span.end: span.end + 40]
            body = rewritten(span.kind, text[span.start: span.end], turn + spelling)
            places = [Span(span.kind, len(before), len(before) + len(body))]
            if spelling and span.kind >= 2:  # beside another number, to learn where one ends
                places.append(Span(span.kind, places[0].end + 1, places[0].end + 1 + len(body)))
            snippet = before + " ".join([body] * len(places)) + after
            for c in candidates(snippet):
                if any(overlaps(c, p) for p in places):
                    yield features(snippet, c), int(c in places)


class SpanModel(NamedTuple):
    """Boosted trees per kind and, per kind, the lowest accepted probability."""

    trees: dict[int, BoostedTrees]
    thresholds: np.ndarray

    def added(self, text: str, known: list[Span]) -> list[Span]:
        """Accepted candidates that overlap no known span, the most probable first where they overlap each other."""
        free = apart_from([c for c in candidates(text) if self.thresholds[c.kind] <= 1], known)
        accepted: list[tuple[float, Span]] = []
        for at in range(0, len(free), SCORED_AT_ONCE):
            part = free[at: at + SCORED_AT_ONCE]
            rows = np.array([features(text, c) for c in part], float)
            for kind, trees in self.trees.items():
                own = np.flatnonzero(rows[:, 0] == kind)
                if len(own):
                    chance = trees.probabilities(rows[own])
                    accepted += [(-p, part[i]) for p, i in zip(chance.tolist(), own) if p >= self.thresholds[kind]]
        chosen: list[Span] = []
        covered = bytearray(max((s.end for _, s in accepted), default=0))
        for _, span in sorted(accepted):
            if covered.find(1, span.start, span.end) < 0:
                covered[span.start: span.end] = b"\1" * (span.end - span.start)
                chosen.append(span)
        return chosen


def fit_span_model(documents: DataFrame, sample_documents: int = 20_000, precision: float = 0.99) -> SpanModel | None:
    """Fit on about ``sample_documents`` documents (all, if there are fewer), chosen by a hash of their id and text.

    A fifth of the examples is held out; each kind's threshold is the lowest probability,
    0.5 or more, above which the held-out candidates reach ``precision``. Without positive examples there is no model.
    """
    share = min(1.0, sample_documents / max(1, documents.count()))
    sample = documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))).select("text")

    def rows(batches):
        for _, texts in text_slices(batches):
            found = [(x, y) for t in texts for x, y in examples(t.decode())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.list_(pa.float64())), pa.array([y for _, y in found], pa.int32())], ["x", "y"])

    table = sample.mapInArrow(rows, "x array<double>, y int").toPandas()
    if not len(table) or not 0 < table.y.sum() < len(table):
        return None
    x, y = np.stack(table.x), table.y.to_numpy(float)
    order = np.lexsort((y, *x.T))  # the same examples give the same model, however they were dealt to tasks
    order = order[np.random.default_rng(0).permutation(len(order))]
    x, y = x[order], y[order]
    held = np.arange(len(y)) % 5 == 0
    trees, thresholds = {}, np.full(len(KINDS), 2.0)
    for kind in range(len(KINDS)):
        learn, test = (np.flatnonzero((x[:, 0] == kind) & part) for part in (~held, held))
        if not y[learn].any():
            continue
        trees[kind] = BoostedTrees().fit(x[learn], y[learn])
        chance = trees[kind].probabilities(x[test])
        for bound in np.linspace(0.5, 0.99, 50):
            accepted = y[test][chance >= bound]
            if len(accepted) and accepted.mean() >= precision:
                thresholds[kind] = bound
                break
    return SpanModel(trees, thresholds)


def personal_spans(documents: DataFrame, sample_documents: int = 20_000, precision: float = 0.99) -> DataFrame:
    """(doc_id, exact, added): two arrays of (kind, start, end) per document, in code points, end exclusive.

    ``exact`` holds the spans in their usual spelling, ``added`` those the model accepts. A NULL text has none.
    """
    model = fit_span_model(documents, sample_documents, precision)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def rows(batches):
        for piece, texts in text_slices(batches):
            exact, added = [], []
            for text in map(bytes.decode, texts):
                known = exact_spans(text)
                extra = sorted(model.added(text, known)) if model else []
                for out, spans in ((exact, known), (added, extra)):
                    out.append([(KINDS[s.kind], s.start, s.end) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(exact, pa.list_(span)), pa.array(added, pa.list_(span))],
                ["doc_id", "exact", "added"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, exact {spans}, added {spans}")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done: span.start], f"[{KINDS[span.kind].upper()}]"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def redact_documents(documents: DataFrame, sample_documents: int = 20_000, precision: float = 0.99) -> DataFrame:
    """``documents`` with personal data replaced in ``text`` and ``n_chars`` set to the new length. NULL texts stay."""
    model = fit_span_model(documents, sample_documents, precision)

    def clean(text: str) -> str:
        known = exact_spans(text)
        return redact(text, known + (model.added(text, known) if model else []))

    def rows(batches):
        for piece, texts in text_slices(batches):
            empty = piece.column("text").is_null().to_pylist()
            clear = [None if none else clean(t.decode()) for none, t in zip(empty, texts)]
            columns = dict(zip(piece.schema.names, piece.columns)) | {"text": pa.array(clear, piece.column("text").type)}
            if "n_chars" in columns:
                lengths = [old if t is None else len(t) for t, old in zip(clear, columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(rows, documents.schema)
