"""Extracts the main text of web pages with the help of their neighbours on the site.

Pages of a host are sorted by URL path, and each is compared with the neighbour whose path is
most like its own; copies of a page are passed over, since they tell nothing about the template.
What both show in the same order, by a longest common subsequence of their
lines, belongs to the site's template and is deleted. Lines inside an article are the page's own
and can't be template, even if another page has the same text; the lines of menus, adverts and
the like are compared by their place, since their wording changes from page to page, and are
never main text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.frames import shuffle_tasks
from lotsight.llm.urltree import url_host, url_path

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements without text of their own, or whose text isn't shown as such.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "header"}
# Words in a class, id or role that tell what an element is for.
_ASIDE_ROLES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
_MAIN = {"article", "main"}


class Line(NamedTuple):
    text: str
    aside: str
    """The menu, advert or the like that holds the line, or empty."""
    main: bool
    """Whether an article holds the line."""


def _aside(name: str, attributes: str, in_main: bool) -> str:
    if name in _ASIDE and not (name == "header" and in_main):
        return name
    if name in _MAIN or name in ("html", "body"):
        return ""
    for found in _ROLE.findall(attributes):
        # Inside an article, only a whole name tells: "share-price" is no row of share buttons.
        for word in re.split(r"\s+" if in_main else r"[\s_-]+", "".join(found).lower()):
            if word in _ASIDE_ROLES:
                return word
    return ""


def page_lines(html: str) -> list[Line]:
    """The text blocks of a page in order, with character references decoded and white space
    turned into single spaces. Tags may be unclosed, crossed or cut off."""
    lines: list[Line] = []
    texts: list[str] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    opened: dict[str, list[int]] = {}  # places of each name in the stack, so that unclosed tags need no search

    def leave(depth: int) -> None:
        for name, *_ in reversed(stack[depth:]):
            opened[name].pop()
        del stack[depth:]

    def close_line() -> None:
        text = " ".join(unescape("".join(texts)).split())
        texts.clear()
        if text:
            lines.append(Line(text, *stack[-1][1:]))

    at = 0
    while found := _TAG.search(html, at):
        texts.append(html[at : found.start()])
        at = found.end()
        closing, name = found[1], (found[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_line()
        elif name in ("br", "td", "th"):
            texts.append(" ")
        if closing:
            if opened.get(name):
                depth = opened[name][-1]
                if stack[depth][1:] != stack[-1][1:] or stack[depth - 1][1:] != stack[-1][1:]:
                    close_line()
                leave(depth)
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in _VOID:
            if name not in _INLINE and opened.get("p"):
                leave(opened["p"][-1])
            _, aside, main = stack[-1]
            own = aside or _aside(name, found[3], main)
            if own != aside:
                close_line()
            opened.setdefault(name, []).append(len(stack))
            stack.append((name, own, main or name in _MAIN))
    texts.append(html[at:])
    close_line()
    return lines


def common_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Rows of the usual table are bits of one integer each (Hyyro, "Bit-parallel LCS-length
    computation revisited", 2004): a zero bit marks a place where the length grows. Only the first
    row of each block of rows is kept, and the way back works out one block at a time. Of the lines
    of ``a``, only those that stand in many places keep the bits of these places."""
    where: dict = {}
    for i, item in enumerate(a):
        where.setdefault(item, []).append(i)
    b = [item for item in b if item in where]
    often = {item: _bits(places, len(a)) for item, places in where.items() if len(places) >= 16}
    full = (1 << len(a)) - 1

    def rows_after(row: int, items: list) -> Iterator[int]:
        for item in items:
            hit = row & (often.get(item) or sum(1 << i for i in where[item]))
            row = (row + hit | row - hit) & full
            yield row

    size = math.isqrt(len(b)) + 1
    firsts = [full]
    for start in range(0, len(b), size):
        *_, last = rows_after(firsts[-1], b[start : start + size])
        firsts.append(last)
    found, i = set(), len(a) - 1
    for block in range(len(firsts) - 2, -1, -1):
        items = b[block * size : (block + 1) * size]
        rows = [firsts[block], *rows_after(firsts[block], items)]
        j = len(items)
        while i >= 0 and j:
            if rows[j] >> i & 1:
                i -= 1
            elif not rows[j - 1] >> i & 1:
                j -= 1
            else:
                found.add(i)
                i, j = i - 1, j - 1
    return found


def _bits(places: list[int], length: int) -> int:
    """An integer with the bits at ``places`` set."""
    held = bytearray(length // 8 + 1)
    for i in places:
        held[i >> 3] |= 1 << (i & 7)
    return int.from_bytes(held, "little")


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The page's own lines: those of its articles, or of the whole page if it has none."""
    template = lambda of: [line for line in of if not line.main or line.aside]
    key = lambda line: (line.aside, "" if line.aside else line.text)
    outside = template(lines)
    shared = common_lines([key(line) for line in outside], [key(line) for line in template(neighbour)])
    deleted = {id(outside[i]) for i in shared} | {id(line) for line in lines if line.aside}
    articles = any(line.main and not line.aside for line in lines)
    return "\n\n".join(line.text for line in lines if id(line) not in deleted and (line.main or not articles))


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _same_text(a: _Page, b: _Page) -> bool:
    """Whether two pages of a host show the same lines, apart from menus and the like."""
    shown = lambda page: [line for line in page.lines if not line.aside]
    return a.host == b.host and shown(a) == shown(b)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: page_id, url and text, blocks joined by an empty line.

    Pages are range-sorted by host and path, so a large site spreads over many tasks; each page
    is compared with the nearer of the two beside it in its range, of the same host and with other
    lines than its own. A page without such a neighbour keeps all but what its markup tells apart.
    A null or empty page has an empty text; null URLs count as one host; repeated pages have the
    same text. An empty table gives no rows; other columns are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[_Page]:
            for batch in batches:
                for k in range(batch.num_rows):
                    *address, page = (column[k].as_py() for column in batch.columns)
                    # The wording of menus and the like plays no part.
                    yield _Page(*address, [line._replace(text="") if line.aside else line for line in page_lines(page or "")])

        def near(a: _Page | None, b: _Page) -> int:
            return len(os.path.commonprefix((a.path, b.path))) if a and a.host == b.host else -1

        def nearer(page: _Page, before: _Page | None, after: _Page | None) -> _Page | None:
            best = after if near(after, page) > near(before, page) else before
            return best if near(best, page) >= 0 else None

        def texts() -> Iterator[tuple[_Page, _Page | None]]:
            before, copies = None, []
            for page in rows():
                if copies and not _same_text(page, copies[-1]):
                    yield from ((copy, nearer(copy, before, page)) for copy in copies)
                    before, copies = copies[-1], []
                if copies and page.lines == copies[-1].lines:
                    page = page._replace(lines=copies[-1].lines)  # kept in memory once
                copies.append(page)
            yield from ((copy, nearer(copy, before, None)) for copy in copies)

        out = []
        for page, neighbour in texts():
            out.append((page.page_id, page.url, main_text(page.lines, neighbour.lines if neighbour else [])))
            if len(out) == 1000:
                yield _batch(out)
                out = []
        yield _batch(out)

    order = ["host", "path", "page_id"]
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
    )
    near = rows.repartitionByRange(shuffle_tasks(pages.sparkSession), *order).sortWithinPartitions(*order)
    return near.select("page_id", "url", "host", "path", "html").mapInArrow(extract, "page_id long, url string, text string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    types = [pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["page_id", "url", "text"])
