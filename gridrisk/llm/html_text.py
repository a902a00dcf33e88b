"""Main text of web pages by wrappers learned from each host's pages.

The pages of a host come from one template. Their DOM trees are aligned from the root down:
nodes match when their labels and their parents match, repeated siblings as one node. So a
node's path of labels names its slot in the host's template. A slot whose text is the same on
every page belongs to the template; slots that vary hold content. Menus, adverts, comments
and other parts that vary without being content are known by their tags, classes and roles,
unless they hold most of the page's own text. Inside an article, a slot that never varies is
template if its element is also named like one: an article may say the same as another.

The time for a page grows with its length, also with unclosed or deeply nested tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.common import sent_if_small, ship_package, slices, stored

#: A comment, an element whose text is never shown, a tag, or a declaration. Every "<" that could
#: start a tag ends a match, at the end of the page if need be, so no text is read twice.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose start ends an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that begin and end a line; all others, unknown ones too, run on in the text.
BLOCKS = ENDS_PARAGRAPH | frozenset("body caption center dd details dialog dir dt figcaption figure frameset head hgroup html legend li listing menu optgroup option search select summary tbody td tfoot th thead tr xmp".split())
#: Named elements inside each other that are told apart; deeper ones count with the last.
MOST_NAMED = 30
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
#: Names of parts that often hold more text than the article.
OTHER_TEXTS = r"ads?|advert\w*|comments?|cookies?|disqus|promo\w*|related|replies|respond|sponsor\w*"
_ASIDE_WORD = rf"(?:{OTHER_TEXTS}|banner|breadcrumbs?|consent|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|share|sharing|sidebar|signup|social|subscribe|toolbar|widget)"
_PLACE = r"(?:\d+|area|bar|block|bottom|box|buttons?|container|form|header|inner|items?|left|links?|list|main|page|posts?|primary|right|secondary|section|site|slot|top|unit|wrap|wrapper)"
#: A whole class, id or role that marks a part outside the article: "site-footer" does, "no-sidebar" doesn't.
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_PLACE}))*(?!\S)", re.I)
_OTHER_TEXTS = re.compile(rf"(?:^|[_-])(?:{OTHER_TEXTS})(?:$|[_-])", re.I)


class Named(NamedTuple):
    """An element whose name marks it as outside the article."""

    number: int
    other_text: bool


class Piece(NamedTuple):
    """A text of a page: its slot (a digest of its path of labels), the named elements around it, how many of them are also
    around its article element (None outside articles), and the text."""

    slot: str
    named: tuple[Named, ...]
    article: int | None
    text: str


def pieces(page: str) -> Iterator[Piece]:
    """Texts of a page outside menus, forms and the like. A blank stands where a block begins
    or ends."""
    stack: list[tuple[str, str, bool, tuple[Named, ...], int | None]] = [("", "", False, (), None)]  # tag, slot, aside, named, article
    at = count = 0
    opened: Counter[str] = Counter()

    def close(tags: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                opened.subtract(x[0] for x in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in stop:
                return

    for m in TAG.finditer(page):
        _, slot, aside, named, article = stack[-1]
        if m.start() > at and not aside:
            yield Piece(slot, named, article, html.unescape(page[at:m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if not m[5]:  # the page ends inside a tag: text
            at = m.start()
            break
        if name in BLOCKS and not aside:
            yield Piece(slot, named, article, " ")
        if m[2]:
            close({name}, frozenset() if name in BLOCKS else ENDS_PARAGRAPH)
        elif name not in VOID:
            if name in ENDS_PARAGRAPH:
                close({"p"}, frozenset(("article", "body", "button", "div", "li", "main", "section", "table", "td")))
            elif name in SELF_CLOSING:
                close(SELF_CLOSING[name], frozenset(("dl", "ol", "select", "table", "ul")))
            _, slot, aside, named, article = stack[-1]
            marks = " ".join(x.strip("\"'") for x in NAMES.findall(m[4])) if "=" in m[4] else ""
            if marks and name not in ("html", "body", "article", "main") and (mark := ASIDE_NAMES.search(marks)) and len(named) < MOST_NAMED:
                count += 1
                named = (*named, Named(count, bool(_OTHER_TEXTS.search(mark[0]))))
            out = aside or name in ASIDE or name == "header" and article is None
            if name in MAIN and article is None:
                article = len(named)
            if name in BLOCKS or marks:
                slot = blake2b(f"{slot}/{name}.{marks}".encode("utf-8", "replace"), digest_size=8).hexdigest()
            opened[name] += 1
            stack.append((name, slot, out, named, article))
        elif name == "br":
            yield Piece(slot, named, article, " ")
    if at < len(page) and not stack[-1][2]:
        _, slot, _, named, article = stack[-1]
        yield Piece(slot, named, article, html.unescape(page[at:]))


def without_asides(found: list[Piece]) -> list[Piece]:
    """The pieces outside named elements, where an element around most of the page's own text
    doesn't count, whatever its name. Adverts, comments and the like can be longer than the
    article; they only count as content if there is no other text.

    Once an article element is found, only the text inside it matters.
    """
    open_elements: set[Named] = set()
    while True:
        closed = [next((i for i, e in enumerate(p.named) if e not in open_elements), None) for p in found]
        in_article = [p.article is not None and (c is None or c >= p.article) for p, c in zip(found, closed)]
        bare = any(in_article)
        total, held = 0, Counter()
        for p, c, inside in zip(found, closed, in_article):
            if inside or not bare:
                size = len(p.text.strip())
                total += size
                if c is not None:
                    held[p.named[c]] += size
        wrappers = {e for e, size in held.items() if size and (size == total or 2 * size > total and not e.other_text)}
        if not wrappers:
            return [p for p, c in zip(found, closed) if c is None]
        open_elements |= wrappers


def may_be_template(piece: Piece) -> bool:
    return piece.article is None or len(piece.named) > piece.article


def main_text(page: str, template: frozenset[str] = frozenset()) -> str:
    """A page's article as one line; if it has article elements, only what is inside them.

    ``template`` holds the slots that the host's pages have in common.
    """
    found = without_asides([p for p in pieces(page) if p.text.isspace() or not (p.slot in template and may_be_template(p))])
    inside = any(p.article is not None and not p.text.isspace() for p in found)
    return " ".join("".join(p.text for p in found if p.article is not None or not inside).split())


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            hosts, slots, texts = [], [], []
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                by_slot: dict[str, list[str]] = {}
                for piece in pieces(page):
                    # Article texts only show whether the host's pages differ.
                    by_slot.setdefault(piece.slot if may_be_template(piece) else "article", []).append(piece.text)
                for slot, found in by_slot.items():
                    if text := " ".join("".join(found).split()):
                        hosts.append(host)
                        slots.append(slot)
                        texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(slots, pa.string()), pa.array(texts, pa.string())], ["host", "slot", "text"])


def templates(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """Slots outside articles, or in named elements inside them, that hold one and the same text on ``least_pages`` pages of a
    host or more, and no other: host, slots. Hosts where nothing varies have none, since
    copies of one page don't show what is template."""
    found = pages.select("host", "html").mapInArrow(_slots, "host string, slot string, text string").withColumn("text", F.xxhash64("text"))
    counted = stored(found.groupBy("host", "slot").agg(F.count("*").alias("pages"), F.min("text").alias("low"), F.max("text").alias("high")), "slots")
    varying = counted.where("low <> high").select("host").distinct()
    constant = counted.where((F.col("low") == F.col("high")) & (F.col("pages") >= least_pages))
    return stored(constant.join(varying, "host", "left_semi").groupBy("host").agg(F.collect_set("slot").alias("slots")), "templates")


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text.

    Null or empty html gives an empty text. Pages without a readable host share one template
    group. Repeated pages each get their row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1))
    pages = ship_package(pages).select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(p, frozenset(s or ())) for p, s in zip(part.column("html").to_pylist(), part.column("slots").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    learned = pages.join(sent_if_small(templates(pages), 100_000), "host", "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "slots")
    return learned.mapInArrow(run, "page_id long, url string, text string")
