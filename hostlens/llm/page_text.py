"""The visible text of web pages, laid out as a reader sees it.

A page is read into elements, with the end tags that HTML lets authors leave out.
Each element is laid out when it ends: inline text flows together, blocks stand on
lines of their own with the space their kind has around it, list items get marks
and indents, and the cells of a table line up in columns.  What a browser doesn't
show (scripts, styles, the head, hidden elements) is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.textbuf import map_texts

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "audio", "video", "canvas", "svg"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "form", "fieldset", "details", "summary", "figcaption", "hr"}
GROUPS = {"tr", "thead", "tbody", "tfoot"}
APART = BLOCKS | {"select", "option"}  # elements with parts of their own
# An element of the key ends an open one of the values, unless one of BOUNDS lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option"}, "tr": {"tr", "td", "th", "caption"}, "td": {"td", "th"}, "th": {"td", "th"}, **dict.fromkeys(("tbody", "thead", "tfoot"), {"tr", "td", "th", "caption", "tbody", "thead", "tfoot"})}
BOUNDS = {"ul", "ol", "dl", "table", "select"}
P_BOUNDS = BOUNDS | {"td", "th", "li", "div"}
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
FOREIGN = {"svg", "math"}  # only in these does a tag like <g/> end its element
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
MOST_COLUMNS = 1000  # that a cell may span in HTML
WIDEST_GAP = 200  # spaces between two cells


def whole(value: str | None, default: int) -> int:
    """The number that an attribute begins with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", value or "")
    return int(found[1]) if found else default


class Element:
    """An open element.  Its parts are texts, and blocks as (lines, space around).

    An inline element writes into the parts of the one around it.  An element that
    isn't ``shown`` is gone with all it holds; one that isn't ``visible`` may hold
    others that are."""

    def __init__(self, tag: str, values: dict[str, str | None], around: Element | None = None) -> None:
        style = values.get("style") or ""
        visibility = VISIBILITY.search(style)
        self.tag, self.values = tag, values
        self.shown = (around is None or around.shown) and tag not in UNSEEN and "hidden" not in values and not GONE.search(style)
        self.visible = visibility[1].lower() == "visible" if visibility else around is None or around.visible
        self.exact = tag in ("pre", "textarea") or around is not None and around.exact
        self.foreign = tag in FOREIGN or around is not None and around.foreign
        self.parts: list[str | tuple[list[str], bool]] = []
        self.rows: list[list[Cell]] = []  # of a table
        self.options: list[tuple[list[str], bool]] = []  # of a menu, each with whether it is chosen
        self.number = whole(values.get("start"), 1)  # of a list's next item
        if around is not None and self.shown and tag not in APART:
            self.parts, self.rows, self.options = around.parts, around.rows, around.options


class Cell(NamedTuple):
    """A table cell: its lines, and the columns it spans."""

    lines: list[str]
    columns: int = 1


class Page(HTMLParser):
    """Reads a page and lays it out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", {})]
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.apart: list[int] = []  # places of those with parts of their own

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end({"p"}, P_BOUNDS)
        if tag in ENDS:
            self.end(ENDS[tag], BOUNDS)
        top = self.open[-1]
        if top.shown and top.visible and tag in ("br", "hr"):
            top.parts.append(([], True) if tag == "hr" else "\n" if top.exact else "\v")
        if tag in VOID:
            return
        if tag in APART:
            self.apart.append(len(self.open))
        self.open.append(Element(tag, dict(attrs), top))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].foreign:
            self.finish()

    def end_head(self) -> None:
        """End an open head, as what comes next can't stand in one."""
        while self.open[-1].tag == "head":
            self.finish()

    def end(self, tags: set[str], bounds: set[str]) -> None:
        """End the outermost open element of ``tags`` above the next bound."""
        if not any(self.count[tag] for tag in tags):
            return
        found = None
        for i in reversed(self.apart):
            if self.open[i].tag in tags:
                found = i
            elif self.open[i].tag in bounds:
                break
        while found is not None and len(self.open) > found:
            self.finish()

    def handle_endtag(self, tag: str) -> None:
        while self.count[tag]:
            last = self.open[-1].tag
            self.finish()
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if SPACE.sub("", data):
            self.end_head()
        top = self.open[-1]
        if top.shown and top.visible:
            top.parts.append(data if top.exact else SPACE.sub(" ", data))

    def finish(self) -> None:
        """Lay out the innermost element and hand it to the one around it."""
        own = self.open.pop()
        self.count[own.tag] -= 1
        if own.tag in APART:
            self.apart.pop()
        around = self.open[-1]
        if not own.shown:
            return
        if own.tag in ("td", "th"):
            columns = min(max(whole(own.values.get("colspan"), 1), 1), MOST_COLUMNS)
            made = lines(own.parts, own.exact) + aligned(own.rows)
            (around.rows or around.rows.append([]) or around.rows)[-1].append(Cell(made, columns))
        elif own.tag in GROUPS:
            around.rows += own.rows
            around.parts += own.parts
        elif own.tag == "option":
            around.options.append((lines(own.parts, own.exact), "selected" in own.values))
        elif own.tag == "select":
            self.show_menu(own, around)
        elif own.tag in BLOCKS:
            made = lines(own.parts, own.exact)
            if own.rows:
                made += aligned(own.rows)
            if own.tag == "li":
                mark = "- "
                if around.tag == "ol":
                    number = whole(own.values.get("value"), around.number)
                    mark, around.number = f"{number}. ", number + 1
                made = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(made)]
            elif own.tag in ("dd", "blockquote"):
                made = ["  " + line if line else line for line in made]
            if made or own.tag not in SPACED:
                around.parts.append((made, own.tag in SPACED and not (around.tag == "li" and own.tag in BOUNDS)))

    def show_menu(self, own: Element, around: Element) -> None:
        """A list box shows all its options, a closed menu the chosen or first one."""
        if "multiple" in own.values or whole(own.values.get("size"), 1) > 1:
            around.parts += [(made, False) for made, _ in own.options]
        elif own.options:
            chosen = [made for made, selected in own.options if selected]
            around.parts.append(" ".join(chosen[-1] if chosen else own.options[0][0]))

    def text(self) -> str:
        while len(self.open) > 1:
            self.finish()
        top = self.open[0]
        return "\n".join(lines(top.parts, False) + aligned(top.rows))


def lines(parts: list[str | tuple[list[str], bool]], exact: bool) -> list[str]:
    """Texts that flow together and blocks, as lines."""
    out: list[str] = []
    flow: list[str] = []
    space = False

    def add(new: list[str], around: bool) -> None:
        nonlocal out, space
        if new:
            if out and (space or around):
                out.append("")
            if out:
                out.extend(new)
            else:
                out = new  # not copied once more by each element around it
            space = around
        elif around:
            space = True

    def close() -> None:
        text = "".join(flow)
        flow.clear()
        if exact:
            add(text.strip("\n").split("\n") if text.strip() else [], False)
        else:
            found = [SPACE.sub(" ", line).strip(" ") for line in text.split("\v")]
            while found and not found[-1]:
                found.pop()
            while found and not found[0]:
                found.pop(0)
            add(found, False)

    for part in parts:
        if isinstance(part, str):
            flow.append(part)
        else:
            close()
            add(*part)
    close()
    return out


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows as lines, with cells padded to the width of their column.

    A cell that spans columns has their joint width, and widens the last if it needs
    more.  No gap is wider than ``WIDEST_GAP``, so that one long cell doesn't fill the
    page with spaces; what follows a wider one just stands further left."""
    placed = [list(zip(accumulate((cell.columns for cell in row), initial=0), row)) for row in rows]
    starts = sorted({at for here in placed for at, _ in here})
    index = {at: i for i, at in enumerate(starts)}
    widths = [0] * len(starts)
    for spanning in (False, True):
        for here in placed:
            for at, cell in here[:-1]:
                if (cell.columns > 1) == spanning:
                    first, last = index[at], bisect_left(starts, at + cell.columns) - 1
                    room = sum(widths[first:last]) + 2 * (last - first)
                    widths[last] = max(widths[last], max(map(len, cell.lines), default=0) - room)
    left = list(accumulate((width + 2 for width in widths), initial=0))
    out: list[str] = []
    for here in placed:
        made: list[list[str]] = [[] for _ in range(max((len(cell.lines) for _, cell in here), default=0))]
        ends = [0] * len(made)
        for at, cell in here:
            for k, text in enumerate(cell.lines):
                if text:
                    made[k] += [" " * min(left[index[at]] - ends[k], WIDEST_GAP), text]
                    ends[k] = left[index[at]] + len(text)
        out += ["".join(line).rstrip() for line in made]
    return out


def page_text(html: str) -> str:
    """The visible text of one page."""
    page = Page()
    page.feed(html)
    page.close()
    return page.text()


def extract_text(pages: DataFrame, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Each row's columns packed as ``row`` (``carry`` names some) and the visible
    ``text`` of its ``html``; a null or empty page has an empty text."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([page_text(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())]

    return map_texts(pages, work, [T.StructField("text", T.StringType())], html, carry)


def pages_as_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page, and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_text(pages, carry=["page_id", "url"]).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
