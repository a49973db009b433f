"""Visible text of web pages, laid out as a reader sees it.

Tags build a stack of open elements with HTML's implied end tags; hidden elements are
left out.  Blocks are set apart, list items are marked, and table cells are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas svg".split())
# Blocks with an empty line around them, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
PLAIN = frozenset("html body div section article header footer main nav aside address li dt dd form figcaption"
                  " summary details caption legend center tr option".split())
BLOCKS = SPACED | PLAIN
# An opening tag ends these open elements, up to the nearest element of its scope.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{group: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for group in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
# All that may stand in a head; any other tag, and text, ends a head that has no end tag.
IN_HEAD = frozenset("title meta link style script base noscript template".split())
# Cells are padded up to this width, so that one long cell doesn't widen every row.
CELL_WIDTH = 40
# Most columns that HTML lets a cell span.
MAX_SPAN = 1000

_SPACE = re.compile(r"[ \t\n\r\f]+")
_GAP = re.compile(r"[\t\n\r\f]|  ")
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")
_CONCEALED = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*(?:!important\s*)?(?:;|$)", re.I)


class _Lines:
    """Text under layout: inline text joins the last line, blocks begin new ones."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank = False

    def end_line(self) -> None:
        line = "".join(self.parts).rstrip(" ")
        self.parts = []
        if line.strip():
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.blank = False

    def space(self) -> None:
        self.end_line()
        self.blank = True

    def add(self, text: str) -> None:
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class _Renderer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.hidden = 0
        self.preformatted = 0
        self.pages = [_Lines()]
        self.lists: list[list] = []
        self.tables: list[list[list[tuple[str, int]]]] = []
        self.spans: list[int] = []

    def handle_starttag(self, tag, attrs):
        if self.hidden and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        ended, scope = ENDED_BY.get(tag, ((), ()))
        if any(self.places[name] for name in ended):
            limit = self._last(scope)
            found = [places[at] for name in ended if (at := bisect_right(places := self.places[name], limit)) < len(places)]
            if found:
                self._close(min(found))
        if tag in BLOCKS and self.places["p"]:
            self._end("p", {"td", "th", "table"})
        values = dict(attrs)
        if tag in VOID:
            if not self.hidden:
                if tag == "br":
                    self.pages[-1].parts.append(" ")
                    self.pages[-1].end_line()
                elif tag == "hr":
                    self.pages[-1].space()
            return
        concealed = tag in HIDDEN or "hidden" in values or bool(values.get("style") and _CONCEALED.search(values["style"]))
        self.places[tag].append(len(self.open))
        self.open.append((tag, concealed))
        self.hidden += concealed
        if self.hidden:
            return
        page = self.pages[-1]
        if tag in SPACED and not (tag in ("ul", "ol") and self.lists):
            page.space()
        elif tag in BLOCKS:
            page.end_line()
        if tag in ("ul", "ol"):
            start = values.get("start") or "1"
            self.lists.append([tag, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1])
        elif tag == "li":
            kind = self.lists[-1] if self.lists else ["ul", 1]
            page.parts.append("  " * max(0, len(self.lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- "))
            kind[1] += 1
        elif tag == "pre":
            self.preformatted += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.pages.append(_Lines())
            span = re.match(r"\s*([0-9]{1,4})", values.get("colspan") or "")
            self.spans.append(min(max(int(span[1]), 1), MAX_SPAN) if span else 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag):
        if tag == "table":
            self._end(tag, ())
        elif tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            self._end(tag, ("table",))
        else:
            self._end(tag, ("td", "th", "table"))

    def _end(self, tag: str, scope) -> None:
        """End the innermost open ``tag`` unless an element of ``scope`` lies between."""
        if self.places[tag] and self.places[tag][-1] > self._last(scope):
            self._close(self.places[tag][-1])

    def _last(self, tags) -> int:
        """Place of the innermost open element among ``tags``, -1 without one."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close(self, place: int) -> None:
        """End the element at ``place`` and all those within it."""
        while len(self.open) > place:
            tag, concealed = self.open.pop()
            self.places[tag].pop()
            shown = not self.hidden
            self.hidden -= concealed
            if not shown:
                continue
            if tag in ("td", "th") and self.tables:
                cell = self.pages.pop().text()
                self.tables[-1][-1].append((_SPACE.sub(" ", cell), self.spans.pop()))
                continue
            page = self.pages[-1]
            if tag == "table" and self.tables:
                page.end_line()
                rows = self.tables.pop()
                page.lines += ([""] if page.blank and page.lines and any(text for row in rows for text, _ in row) else []) + _aligned(rows)
                page.blank = False
            if tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            elif tag == "pre":
                self.preformatted -= 1
            if tag in SPACED and not (tag in ("ul", "ol") and self.lists):
                page.space()
            elif tag in BLOCKS:
                page.end_line()

    def handle_data(self, data):
        if self.hidden and self.open[-1][0] == "head" and data.strip(" \t\n\r\f"):
            self._close(len(self.open) - 1)
        if self.hidden:
            return
        page = self.pages[-1]
        if self.preformatted:
            first, *rest = data.split("\n")
            page.parts.append(first)
            for line in rest:
                page.end_line()
                page.parts.append(line)
        else:
            page.add(_SPACE.sub(" ", data) if _GAP.search(data) else data)

    def result(self) -> str:
        self.close()
        self._close(0)
        return self.pages[0].text()


def _aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """One line for each row that has text, its cells padded to the width of the columns they span."""
    placed = [list(zip(row, accumulate((span for _, span in row), initial=0))) for row in rows]
    # Only columns in which some cell begins take up room.
    columns = sorted({start for row in placed for _, start in row})
    cells = [[(text, bisect_left(columns, start), bisect_left(columns, start + span)) for (text, span), start in row] for row in placed]
    widths = [0] * len(columns)
    for row in cells:
        for text, first, end in row:
            if end == first + 1 and len(text) <= CELL_WIDTH:
                widths[first] = max(widths[first], len(text))
    edges = list(accumulate((width + 2 for width in widths), initial=0))
    lines = ("  ".join(text.ljust(edges[end] - edges[first] - 2) for text, first, end in row).rstrip() for row in cells)
    return [line for line in lines if line]


def render(html: str | None) -> str:
    """Visible text of one page; empty for a null or empty page."""
    if not html:
        return ""
    page = _Renderer()
    cut = _CUT_TAG.search(html, html.rfind("<")) if "<" in html else None
    page.feed(html[:cut.start()] if cut else html)
    return page.result()


def page_text(html: Column) -> Column:
    """Visible text of each page.

    Null and empty pages give an empty text.  Broken or cut markup is read as far as
    it goes, and nesting may be of any depth.
    """
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([render(page.as_py()) for page in pages], pa.string())

    return run(html)
