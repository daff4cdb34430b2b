"""Main text of web pages, with the templates of each site removed.

Pages of a site repeat the same menus, boxes and banners. Every element subtree is hashed, and
Spark counts on how many different pages of a host each one occurs. Subtrees that recur on several
of them are deleted before the text is read. What the markup itself names as navigation,
advert, form and the like goes too, also on a host with a single page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.session import ship_package

#: A subtree belongs to the template when it occurs on this many different pages of the host,
#: however many pages the host has.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new block closes when they are still open.
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Elements without main text, and names in class, id or role that mark such parts unless an article
#: or main element lies inside. A compound name counts when nothing but a place is added, as in
#: "sidebar-left"; "has-sidebar" or "share-prices" say something else.
DROPPED = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer footer menu nav navbar navigation newsletter notice notices popup "
    "promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
PLACES = frozenset("area bar block bottom box center container content footer head header inner left list main outer "
                   "page right section site top wrap wrapper".split())
COMMENTS = frozenset("comment comments reply replies".split())
MAIN = frozenset(("article", "main"))
#: Text of an article whatever its class.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Blocks that are text of the article even if other pages repeat them.
ARTICLE_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr table ul ol dl figure figcaption".split())


class Element:
    __slots__ = ("tag", "start", "end", "first", "last", "dropped", "by_name", "in_main", "holds_main", "comments")

    def __init__(self, tag: str, start: int, first: int, dropped: bool, by_name: bool, in_main: bool):
        self.tag, self.start, self.first, self.in_main = tag, start, first, in_main
        self.dropped, self.by_name = dropped or by_name, by_name and not dropped
        self.end = self.last = 0
        self.holds_main = self.comments = False


def _marks(names: set[str], parts: frozenset[str]) -> bool:
    """Whether one of the names consists of ``parts`` and places."""
    for name in names:
        words = {word for word in re.split(r"[_-]+", name) if word and not word.isdigit()}
        if words & parts and words <= parts | PLACES:
            return True
    return False


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements with their place in the source and in the list of texts, and the texts: (position,
    text), with None where a block begins or ends."""
    elements: list[Element] = []
    stack: list[Element] = []
    texts: list[tuple[int, str | None]] = []

    def close(depth: int, at: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.end, element.last = at, len(texts)

    done = 0
    for token in _TOKEN.finditer(page):
        start, end = token.span()
        if start > done:
            texts.append((done, page[done:start]))
        done = end
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            texts.append((start, " "))
            continue
        if tag not in INLINE:
            texts.append((start, None))
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag), None)
            if depth is not None:
                close(depth, end)
            continue
        if tag in VOID:
            continue
        if tag in INLINE:
            continue
        closes = SIBLINGS.get(tag, CLOSED_BY_BLOCK)
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in closes:
                close(depth, start)
                break
            if stack[depth].tag not in CLOSED_BY_BLOCK and tag not in SIBLINGS or stack[depth].tag in (
                    "ul", "ol", "dl", "table", "select"):
                break
        names = {name for found in _NAMES.findall(token["attributes"] or "") for name in "".join(found).lower().split()}
        inside = bool(stack) and stack[-1].in_main
        in_main = tag in MAIN or inside
        dropped = tag in DROPPED or tag == "header" and not in_main
        by_name = bool(names) and tag not in ("html", "body", "main") and not (inside and tag in PARAGRAPHS) and _marks(
            names, COMMENTS if tag == "article" else DROPPED_NAMES)
        element = Element(tag, start, len(texts), dropped, by_name, in_main)
        element.comments = by_name and _marks(names, COMMENTS)
        if tag in MAIN and not element.dropped:
            # A wrapper can be named after another of its parts, as in "has-sidebar".
            for outer in reversed(stack):
                if outer.dropped and not outer.by_name:
                    break
                outer.dropped, outer.holds_main = False, True
        elements.append(element)
        stack.append(element)
    if done < len(page):
        texts.append((done, page[done:]))
    close(0, len(page))
    return elements, texts


def _may_be_template(element: Element) -> bool:
    return element.tag not in ("html", "body", "article", "main") and not element.holds_main and not (
        element.in_main and element.tag in ARTICLE_TEXT)


def subtree_hash(page: str, element: Element) -> int:
    return xxhash.xxh64_intdigest(page[element.start : element.end]) - (1 << 63)


def _without_marked_parts(elements: list[Element], texts: list[tuple[int, str | None]]) -> bytearray:
    """Which texts belong to the main text as far as the markup tells. A page that has an article or
    main element gives the text within; another page gives that of its whole body. There, a part that holds
    over half of the text stays whatever its name, unless it holds comments."""
    has_main = any(element.tag in MAIN and not element.dropped for element in elements)
    keep = bytearray(len(texts)) if has_main else bytearray(b"\x01") * len(texts)
    for element in elements:
        if has_main and element.tag in MAIN:
            keep[element.first : element.last] = b"\x01" * (element.last - element.first)
    for element in elements:
        if element.dropped and not element.by_name:
            keep[element.first : element.last] = bytes(element.last - element.first)
    sizes = [0, *accumulate(len(text.strip()) if kept and text else 0 for kept, (_, text) in zip(keep, texts))]
    for element in elements:
        most = not has_main and not element.comments and 2 * (sizes[element.last] - sizes[element.first]) > sizes[-1]
        if element.dropped and element.by_name and not most:
            keep[element.first : element.last] = bytes(element.last - element.first)
    return keep


def main_text(page: str | None, template: set[int]) -> str:
    """Blocks of the main text in page order, one a line, without the subtrees of ``template``."""
    if not page:
        return ""
    elements, texts = parse(page)
    keep = _without_marked_parts(elements, texts)
    for element in elements if template else ():
        if _may_be_template(element) and subtree_hash(page, element) in template:
            keep[element.first : element.last] = bytes(element.last - element.first)
    blocks: list[list[str]] = [[]]
    for kept, (_, text) in zip(keep, texts):
        if text is None:
            if blocks[-1]:
                blocks.append([])
        elif kept:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def possible_templates(page: str) -> set[int]:
    """Hashes of the subtrees that hold main text and would take it away."""
    elements, texts = parse(page)
    keep = _without_marked_parts(elements, texts)
    filled = [0, *accumulate(bool(kept and text and text.strip()) for kept, (_, text) in zip(keep, texts))]
    return {subtree_hash(page, element) for element in elements
            if _may_be_template(element) and filled[element.last] > filled[element.first]}


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, keys, subtrees = [], [], []
        for host, key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "key", "page"))):
            own = possible_templates(page) if page else ()
            hosts += [host] * len(own)
            keys += [key] * len(own)
            subtrees += own
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()),
                                          pa.array(subtrees, pa.int64())], ["host", "key", "subtree"])


def page_templates(pages: DataFrame) -> DataFrame:
    """(host, key, template) with the hashes of those subtrees of a page that recur on its host,
    from (host, key, page). Pages with the same key are copies and count as one."""
    subtrees = cut_lineage(pages.mapInArrow(_subtrees, "host string, key long, subtree long").distinct())
    recurring = (subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= TEMPLATE_PAGES).drop("n"))
    return (subtrees.join(recurring, ["host", "subtree"])
            .groupBy("host", "key").agg(F.collect_list("subtree").alias("template")))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html",
                 text_column: str = "text") -> DataFrame:
    """Add the main text of every whole page as ``text_column``; null and empty pages have ''.

    Pages without a usable address are treated as one site. Repeated rows get equal texts.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1))
    key = F.xxhash64(html_column)
    # Written out, so that Spark knows its size when it chooses how to join it.
    templates = cut_lineage(page_templates(pages.select(host.alias("host"), key.alias("key"),
                                                        F.col(html_column).alias("page"))))

    def text_of(page: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(own, set(hashes or ())) for own, hashes in
                         zip(page.to_pylist(), template.to_pylist())], pa.string())

    return (pages.withColumn("_host", host).withColumn("_key", key)
            .join(templates.withColumnsRenamed({"host": "_host", "key": "_key", "template": "_template"}),
                  ["_host", "_key"], "left")
            .withColumn(text_column, F.arrow_udf(text_of, "string")(html_column, "_template"))
            .drop("_host", "_key", "_template"))
