"""Main text of web pages by deducing the template of each site.

Pages of a host are made from one template.  Elements at the same place of the
document tree that occur equally often on each of its pages form an equivalence
class.  The class whose elements occur once on nearly every page is the frame
of the template, and the tree nests all other classes in its slots.  The slot
that holds the article is the frame's article element or, where it has none,
the innermost frame element that still holds most of the site's text; what
reads the same there on every page belongs to the template too.

Names of tags and classes are only hints.  A name that says outright what an
element is (``comments``) is believed; one that merely contains such a word
(``comment-box``, ``related-work``) only if the element is part of the frame.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.storage import stored

#: Comments; elements that hold no prose, whole where they are closed; tags.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|textarea)\b[^>]*>.*?(?:</(?:script|style|textarea)\s*>|\Z)"
    r"|<(noscript|template|svg|iframe|select|button|title)\b(?:[^>]*[^/>])?>(?:(?!<\1\b).)*?</\1\s*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.IGNORECASE)

#: Elements without an end tag; elements that do not break a line.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
        "button", "select", "svg", "iframe", "noscript", "template", "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the values when they start.
ENDS = {name: {"p"} for name in ("address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                                 "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul")} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
    "th": {"td", "th", "p"}, "body": {"head"}}
#: Elements beyond which a start tag ends nothing.
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "html", "blockquote", "aside", "nav"}
#: Elements, and names in class, id or role, that mark what surrounds an article.
AROUND = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
AROUND_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
                "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies", "consent", "notice",
                "popup", "modal", "newsletter", "subscribe", "comment", "comments", "disqus", "reply", "replies", "related",
                "share", "sharing", "social", "contentinfo", "complementary", "login"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@lru_cache(maxsize=20_000)
def described(name: str, attributes: str) -> tuple[str, bool, bool]:
    """A tag with its class, id and role, whether that says outright that the
    element surrounds an article, and whether it merely hints at it."""
    names = [x for found in _NAMES.findall(attributes) for x in "".join(found).lower().split()] if "=" in attributes else []
    sure = name in AROUND or bool(_HIDDEN.search(attributes)) or any(x in AROUND_NAMES for x in names)
    hinted = any(part in AROUND_NAMES for x in names for part in re.split(r"[^a-z]+", x))
    kept = name in HEADINGS or name in ("html", "body") or name in ARTICLE
    return ".".join([name, *(x for x in names if not any(ch.isdigit() for ch in x))]), sure and not kept, hinted and not kept


@lru_cache(maxsize=200_000)
def place_of(parent: int, label: str) -> int:
    """Number of a place in the document tree: the labels from the root down."""
    return xxhash.xxh64_intdigest(f"{parent} {label}") >> 1


class Element:
    __slots__ = ("name", "place", "depth", "skipped", "in_article", "link", "start", "size")

    def __init__(self, name, place, depth, skipped, in_article, link, start):
        self.name, self.place, self.depth, self.skipped, self.in_article, self.link = name, place, depth, skipped, in_article, link
        #: Where the element's text starts, and how much prose it holds.
        self.start, self.size = start, 0


def read_page(page: str, frame: set[int] = frozenset()) -> tuple[list[str], list[tuple[Element, int]]]:
    """Text of a page in parts, without what surrounds an article, and its
    elements with the part at which each ends.

    Elements end where HTML ends them without an end tag; end tags that nothing
    opened are ignored.  Elements of the ``frame`` are skipped on a hint."""
    parts: list[str] = []
    stack = [Element("", 0, 0, False, False, False, 0)]
    done: list[tuple[Element, int]] = []

    def end(count: int) -> None:
        for _ in range(count):
            element = stack.pop()
            stack[-1].size += element.size
            done.append((element, len(parts)))

    def text(found: str) -> None:
        if found and not stack[-1].skipped:
            parts.append(html.unescape(found) if "&" in found else found)
            if not stack[-1].link:
                stack[-1].size += len(found.strip())

    at = 0
    for match in _TOKEN.finditer(page):
        text(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if name not in INLINE:
            parts.append(" " if name or match[1] else "")
        if not name:
            continue
        if match[2]:
            for count, element in enumerate(reversed(stack[1:]), 1):
                if element.name == name:
                    end(count)
                    break
            continue
        ended = ENDS.get(name)
        if ended:
            last = 0
            for count, element in enumerate(reversed(stack[1:]), 1):
                if element.name in ended:
                    last = count
                elif element.name in SCOPES:
                    break
            end(last)
        if name in VOID:
            continue
        above = stack[-1]
        label, sure, hinted = described(name, match[4] or "")
        place = place_of(above.place, label)
        around = sure or (hinted and place in frame) or (name == "header" and not above.in_article)
        stack.append(Element(name, place, above.depth + 1, above.skipped or around, above.in_article or name in ARTICLE,
                             above.link or name == "a", len(parts)))
    text(page[at:])
    end(len(stack) - 1)
    done.append((stack[0], len(parts)))
    return parts, done


def _joined(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and place of an element: how often it occurs, how much
    prose it holds and what it reads."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            parts, elements = read_page(page or "")
            text = xxhash.xxh64_intdigest(_joined(parts)) >> 1
            found: dict[int, list] = {}
            for element, stop in elements:
                if element.name in INLINE or not element.name:
                    continue
                own = found.setdefault(element.place, [element.depth, element.name in ARTICLE and not element.skipped, 0, 0, []])
                own[2] += 1
                own[3] += 0 if element.skipped else element.size
                own[4].append((element.start, stop))
            for place, (depth, article, n, size, spans) in found.items():
                reads = xxhash.xxh64_intdigest(_joined([x for a, b in spans for x in parts[a:b]])) >> 1 if size else None
                rows.append((host, text, place, depth, article, n, size, reads))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [()] * 8, kinds)],
                                         ["host", "page", "place", "depth", "article", "n", "size", "reads"])


def site_templates(pages: DataFrame, least_share: float = 0.75) -> DataFrame:
    """(host, frame, article, fixed) from ``pages`` (host, html), as places.

    ``frame`` are the places of the equivalence classes that occur once on at
    least ``least_share`` of the host's pages, ``article`` the one of them that
    holds the article, ``fixed`` those that read the same on all pages that
    differ.  Pages with the same text count once.  An occurrence vector is held
    as the exclusive or of a hash of each page and its count.
    """
    once = (pages.mapInArrow(_places, "host string, page bigint, place bigint, depth int, article boolean, n bigint, size bigint, reads bigint")
            .groupBy("host", "place", "page").agg(*(F.max(c).alias(c) for c in ("depth", "article", "n", "size", "reads"))))
    places = once.groupBy("host", "place").agg(
        F.max("depth").alias("depth"), F.max("article").alias("article"), F.count("*").alias("pages"), F.sum("n").alias("n"),
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        ((F.count("reads") == F.count("*")) & (F.count("*") > 1) & (F.min("reads") == F.max("reads"))).alias("same"))
    classes = places.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.max("n").alias("n"), F.collect_list(F.struct("article", "size", "depth", "place", "same")).alias("members"))
    sites = classes.groupBy("host").agg(F.max("pages").alias("most"), F.collect_list(F.struct("pages", "n", "members")).alias("classes"))
    frame = sites.select("host", F.expr(
        f"flatten(transform(filter(classes, c -> c.n = c.pages and c.pages >= {least_share} * most), c -> c.members))").alias("members"),
        F.expr("flatten(transform(classes, c -> c.members))").alias("all"))
    return frame.withColumn("whole", F.expr("array_max(transform(members, m -> m.size))")).select(
        "host", F.expr("transform(members, m -> m.place)").alias("frame"),
        # The largest article element, else the innermost element with most of the text.
        F.expr("""coalesce(
            array_max(transform(filter(members, m -> m.article), m -> struct(m.size, m.depth, m.place))).place,
            array_max(transform(filter(members, m -> m.size >= 0.6 * whole), m -> struct(m.depth, m.size, m.place))).place)""").alias("article"),
        F.expr("transform(filter(all, m -> m.same and m.size <= 0.5 * whole), m -> m.place)").alias("fixed"))


def main_text(page: str | None, frame: set[int] = frozenset(), article: int | None = None, fixed: set[int] = frozenset()) -> str:
    """Text of the slot that holds the article.  A page that lacks the slot of
    its site gives its own longest article element, or else all text that does
    not surround an article."""
    parts, elements = read_page(page or "", frame)
    usable = [(element, stop) for element, stop in elements if not element.skipped]
    named = [(element.size, -element.start, stop) for element, stop in usable if element.name in ARTICLE]
    slots = [(element.size, -element.start, stop) for element, stop in usable if element.place == article and element.name]
    if named:
        # The site's slot decides between several article elements.
        _, start, stop = max([x for x in named if x in slots] or named)
        return _joined(parts[-start:stop])
    _, start, stop = max(slots) if slots else (0, 0, len(parts))
    for element, last in usable:
        if element.place in fixed and element.start >= -start and last <= stop:
            parts[element.start:last] = [" "] * (last - element.start)
    return _joined(parts[-start:stop])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page, set(frame or ()), article, set(fixed or ()))
                 for page, frame, article, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "frame", "article", "fixed")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url,
    html; other columns are ignored).

    Character references are decoded, white space becomes one space, and
    blocks follow each other with one space between.  Pages without text, and
    null ones, give an empty text.  Pages without a host share a template.
    Templates are stored first: while they are small, as Spark measures them,
    they are sent to the pages, which then stay where they are.
    """
    named = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return named.join(stored(site_templates(named), "templates"), "host", "left").select(
        "page_id", "url", "html", "frame", "article", "fixed").mapInArrow(_extracted, "page_id bigint, url string, text string, n_chars bigint")
