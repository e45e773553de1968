"""Main text of web pages, with a style tree per site that tells furniture from content.

The pages of one host are merged into a style tree: elements with the same path of tags
and classes are one node, which counts the child sequences (presentation) and the texts
(content) it has on each page. A node whose presentation and content are the same on most
pages has low entropy and so low importance: it is furniture, such as a menu or notice,
even if its markup does not say so. Each page then loses its low-importance branches and
those that are furniture by their markup; what is left of the article is its main text.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, text_slices

# A quote opens a value only after "="; elsewhere it is part of a name. A tag that never closes takes the rest of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements by their role in HTML.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption tr table tbody ul ol dl figure".split())
FURNITURE = frozenset("""nav footer aside form button select option script style noscript template iframe svg canvas object
    dialog menu head title textarea""".split())
# Names in class, id or role of a part that is no article text: one of these words, alone or with words for its place or form.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement adsense banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notification pagination popup promo
    related share sharing sidebar signup social sponsor sponsored subscribe toolbar complementary contentinfo""".split())
PLACE_NAMES = frozenset("""site global main primary secondary top bottom left right upper lower inner outer area bar block box container
    wrapper wrap section widget list links link item items buttons button icons icon form media text message posts post article
    articles entry page""".split())
# A name that ends in one of these is a part by readers, whatever comes before.
READER_NAMES = frozenset("comment comments review reviews reply replies discussion".split())
TITLED = frozenset("post article articles entry page section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
NAME = re.compile(r"[A-Za-z]+")


@lru_cache(10_000)
def names_furniture(name: str, titles: bool) -> bool:
    """Whether a class, id or role names furniture. With ``titles``, a header is a title: in an article, or a heading itself."""
    parts = NAME.findall(name.lower())
    if parts and parts[-1] in READER_NAMES and parts[0] not in ("has", "no", "with"):
        return True
    words = set(parts)
    found = words & FURNITURE_NAMES
    if "header" in found and (titles or words & TITLED):
        found -= {"header"}
        words -= {"header"}
    return bool(found) and words <= FURNITURE_NAMES | PLACE_NAMES


def code(parts: Iterable[str]) -> int:
    """A 64-bit hash of a sequence of texts."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Element(NamedTuple):
    """An open element. ``named``: furniture only by the name of a branch, which an article inside it overrules.

    ``article`` is 2 in an article, 1 in one that lies in a named branch, such as a comment, and else 0.
    """

    tag: str
    path: int
    furniture: bool
    named: bool
    article: int


class Page:
    """One walk over a page: its text blocks, and what each element's path holds.

    ``unimportant`` are paths whose branches are dropped; ``observe`` also records the nodes.
    """

    def __init__(self, unimportant: frozenset[int] = frozenset(), observe: bool = False):
        self.unimportant, self.observe = unimportant, observe
        self.stack = [Element("", 0, False, False, 0)]
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[int, str]] = []
        self.held: list[str] = []
        self.article = 0
        self.nodes: dict[int, tuple[int, list[str], list[str]]] = {}

    def read(self, source: str) -> "Page":
        at = 0
        while match := MARKUP.search(source, at):
            if match.start() > at:
                self._text(source[at: match.start()])
            at = match.end()
            if match[2]:
                tag = match[2].lower()
                if match[1]:
                    self._close(tag)
                elif tag in RAW:
                    end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)|\Z", re.IGNORECASE).search(source, at)
                    at = end.end()
                    self._flush()
                else:
                    self._open(tag, match[3])
        self._text(source[at:])
        self._flush()
        return self

    def _text(self, text: str) -> None:
        if not (self.stack[-1].furniture or self.stack[-1].named):
            self.held.append(text)
        if self.observe and not text.isspace():
            self.nodes.setdefault(self.stack[-1].path, (0, [], []))[2].append(text)

    def _flush(self) -> None:
        if self.held:
            text = " ".join(html.unescape("".join(self.held)).split())
            if text:
                self.blocks.append((self.stack[-1].article, text))
            self.held = []

    def _open(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.held.append(" ")
            return
        if tag in INLINE and "class" not in attributes and "id" not in attributes:
            parent = self.stack[-1]
            self._push(parent._replace(tag=tag))
            return
        if tag not in INLINE:
            self._flush()
            self._end_implied(tag)
        parent = self.stack[-1]
        names = [next(filter(None, m.groups()[1:]), "") for m in ATTRIBUTE.finditer(attributes)] if "=" in attributes else []
        path = code([str(parent.path), tag, *sorted(names)])
        named = any(names_furniture(n, parent.article > 0 or tag in HEADINGS) for value in names for n in value.split())
        main = tag in ("article", "main") or tag == "div" and not named and any("main" in NAME.findall(n.lower()) for n in names)
        furniture = parent.furniture or tag in FURNITURE or tag == "header" and not parent.article
        if not main and tag not in ("html", "body"):
            furniture |= path in self.unimportant and not (parent.article and tag in PROSE)
            named |= parent.named
        else:
            named = False
        article = 0 if furniture or named else 1 if main and parent.named else parent.article or 2 * main
        self.article = max(self.article, article)
        if self.observe:
            self.nodes.setdefault(parent.path, (0, [], []))[1].append(tag)
            self.nodes.setdefault(path, (parent.path, [], []))
        self._push(Element(tag, path, furniture, named, article))

    def _push(self, element: Element) -> None:
        self.stack.append(element)
        self.count[element.tag] += 1

    def _cut(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        self.count.subtract(e.tag for e in self.stack[depth:])
        del self.stack[depth:]

    def _end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; a new list item or cell ends the one before it."""
        ended = CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in ended:
                self._cut(depth)
                return
            if self.stack[depth].tag not in INLINE:
                return

    def _close(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                if tag not in INLINE:
                    self._flush()
                self._cut(depth)
                return
            if tag in INLINE and self.stack[depth].tag not in INLINE:
                return

    def text(self) -> str:
        """The article's blocks, or all that are left where the markup names no article."""
        return "\n".join(t for inside, t in self.blocks if inside == self.article)


def page_nodes(source: str) -> Iterator[tuple[int, int, int]]:
    """(path, presentation, content) of each node of a page: hashes of its child tags and of the text of its branch."""
    nodes = Page(observe=True).read(source).nodes
    below: dict[int, list[str]] = defaultdict(list)
    for path, (parent, children, texts) in reversed(nodes.items()):  # a node comes after its parent
        if path:
            content = code(texts + below.pop(path, []))
            below[parent].append(str(content))
            yield path, code(dict.fromkeys(children)), content


def distinct_pages(pages: DataFrame) -> DataFrame:
    """(host, html): every different page of each host once. Only pages that have copies are moved between tasks."""
    hashed = pages.filter("host is not null and html is not null").select("host", "html", F.sha1("html").alias("sha"))
    copied = stored(hashed.groupBy("host", "sha").count().filter("count > 1").drop("count"), "copied-pages")
    one_of_each = hashed.join(copied, ["host", "sha"], "left_semi").dropDuplicates(["host", "sha"])
    return hashed.join(copied, ["host", "sha"], "left_anti").unionByName(one_of_each).select("host", "html")


def unimportant_nodes(pages: DataFrame, min_pages: int = 8, threshold: float = 0.3, content_weight: float = 0.9) -> DataFrame:
    """(host, paths): the paths of low importance in each host's style tree. ``pages`` has host and html.

    A node's importance is the entropy of its presentations and contents over its pages, each divided by
    that of all-different pages. Copies of a page count once, as they say nothing new about the site.
    Nodes on fewer than ``min_pages`` pages are not judged.
    """

    def rows(batches):
        for piece, texts in text_slices(batches, "html"):
            found = [(host, *node) for host, t in zip(piece.column("host").to_pylist(), texts) for node in page_nodes(t.decode())]
            if found:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["host", "path", "presentation", "content"])

    seen = distinct_pages(pages).mapInArrow(
        rows, "host string, path long, presentation long, content long")
    signs = F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("presentation").alias("sign")),
                              F.struct(F.lit(1).alias("kind"), F.col("content").alias("sign"))))
    counts = seen.select("host", "path", signs.alias("s")).groupBy("host", "path", "s.kind", "s.sign").count()
    logs = F.sum(F.col("count") * F.log("count"))
    by_kind = counts.groupBy("host", "path", "kind").agg(F.sum("count").alias("n"), logs.alias("logs"))
    entropy = (F.log("n") - F.col("logs") / F.col("n")) / F.log("n")
    weight = F.when(F.col("kind") == 1, content_weight).otherwise(1 - content_weight)
    return (
        by_kind.filter(F.col("n") >= min_pages).groupBy("host", "path").agg(F.sum(weight * entropy).alias("importance"))
        .filter(F.col("importance") < threshold).groupBy("host").agg(F.collect_list("path").alias("paths"))
    )


def main_text(pages: DataFrame, **bounds) -> DataFrame:
    """(page_id, url, text): the main text of every page, one line per block.

    White space inside a block is one space. A page without main text, or with NULL html, has an empty text.
    A page whose url has no host is judged by its markup alone. ``bounds`` are those of :func:`unimportant_nodes`.
    """
    placed = pages.select("page_id", "url", "html", F.try_parse_url("url", F.lit("HOST")).alias("host"))
    low = stored(unimportant_nodes(placed, **bounds), "unimportant-nodes")

    def rows(batches):
        for piece, texts in text_slices(batches, "html"):
            paths = piece.column("paths").to_pylist()
            found = [Page(frozenset(p or ())).read(t.decode()).text() for p, t in zip(paths, texts)]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.join(low, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(rows, f"page_id {kind}, url string, text string")
