"""Visible text of web pages, laid out as a browser would stack it.

The page is read once. Missing end tags are implied as HTML defines them, hidden elements
are left out, and the rest is written as text: blocks on lines of their own, paragraphs
apart, list items with their marks, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import table_path

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("audio canvas datalist head iframe noscript object script style svg template title video".split())
#: Blocks by the number of empty lines around them.
BLOCKS = {tag: 0 for tag in "address article aside body dd details div dt fieldset figcaption figure footer form "
          "header html legend li main nav option section summary tr caption center".split()}
BLOCKS |= {tag: 1 for tag in "blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split()}
#: Start tags that end an open element, and the elements beyond which they don't look for it.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set()),
}
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: A column of cells wider than this is not filled up with spaces.
WIDEST = 60


def _lines(pieces: list) -> list[str]:
    """Lay out text, line breaks (``None``), gaps (the number of empty lines wanted) and
    finished lines (lists)."""
    lines: list[str] = []
    inline: list[str] = []
    gap = 0

    def put(finished: list[str]) -> None:
        nonlocal gap
        if any(finished):
            lines.extend([""] * (gap if lines else 0))
            lines.extend(finished)
            gap = 0

    def end_line() -> None:
        if inline:
            put([_SPACE.sub(" ", "".join(inline)).strip(" ")])
            inline.clear()

    for piece in pieces:
        if isinstance(piece, str):
            inline.append(piece)
        elif piece is None and not "".join(inline).strip(" \t\n\r\f"):
            inline.clear()
            gap += 1  # a break on an empty line leaves that line
        else:
            end_line()
            if isinstance(piece, list):
                put(piece)
            elif piece is not None:
                gap = max(gap, piece)
    end_line()
    return lines


def _lines_as_typed(pieces: list) -> list[str]:
    """Lay out the same pieces with all white space kept; blocks start and end lines."""
    lines = [""]
    for piece in pieces:
        if isinstance(piece, str):
            first, *more = piece.split("\n")
            lines[-1] += first
            lines += more
        elif piece is not None:
            lines[-1:] = [line for line in lines[-1:] if line] + (piece if isinstance(piece, list) else []) + [""]
    filled = [i for i, line in enumerate(lines) if line]
    return lines[filled[0] : filled[-1] + 1] if filled else []


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, as aligned columns."""
    width: dict[int, int] = {}
    for row in rows:
        for k, cell in enumerate(row):
            width[k] = max([width.get(k, 0), *map(len, cell)])
    lines = []
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            cells = [cell[i] if i < len(cell) else "" for cell in row]
            lines.append("  ".join(c.ljust(width[k]) if width[k] <= WIDEST else c for k, c in enumerate(cells)).rstrip())
    return lines


class _Page(HTMLParser):
    """Builds the open elements and writes their text. Elements whose text is changed when
    they end (list items, quotes, cells, tables) collect it for themselves."""

    OWN = {"li", "blockquote", "td", "th", "table", "pre", "dd"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[dict] = [{"tag": "", "hidden": False, "pieces": [], "pre": False, "gap": None}]
        self.places: dict[str, list[int]] = {}  # of each tag's open elements

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # HTML knows none

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._end({"p"}, {"td", "th", "table", "li", "div", "blockquote"})
        given, top = dict(attrs), self.open[-1]
        hidden = top["hidden"] or tag in HIDDEN or "hidden" in given or tag == "dialog" and "open" not in given
        hidden = hidden or bool(_NOT_SHOWN.search(given.get("style") or ""))
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                top["pieces"].append(BLOCKS.get(tag))
                if tag == "br" and top["pre"]:
                    top["pieces"].append("\n")
            return
        inner = tag in ("ul", "ol") and self._innermost("ul", "ol") > 0  # a list in a list stands close
        gap = 0 if inner else BLOCKS.get(tag)
        if gap is not None and not hidden:
            top["pieces"].append(gap)
        own = tag in self.OWN
        element = {"tag": tag, "hidden": hidden, "pieces": [] if own or hidden else top["pieces"], "pre": top["pre"] or tag == "pre", "gap": gap}
        if tag in ("ul", "ol"):
            element["next"] = _number(given.get("start"), 1) if tag == "ol" else None
        elif tag == "li":
            listed = self.open[self._innermost("ul", "ol")]
            if listed.get("next") is None:
                element["mark"] = "- "
            else:
                number = _number(given.get("value"), listed["next"])
                element["mark"], listed["next"] = f"{number}. ", number + 1
        elif tag == "table":
            element["rows"] = []
        elif tag in ("tr", "td", "th"):
            element["span"] = min(max(_number(given.get("colspan"), 1), 1), 1000)
            if tag == "tr" and (table := self._table()):
                table["rows"].append([])
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top["hidden"]:
            top["pieces"].append(data)

    def _innermost(self, *tags: str) -> int:
        """Place of the innermost open element of these tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _table(self) -> dict | None:
        place = self._innermost("table")
        return self.open[place] if place else None

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` with all that it holds, unless an element
        of ``within`` lies between."""
        place = self._innermost(*tags)
        if place and place >= self._innermost(*within):
            while len(self.open) > place:
                self._close()

    def _close(self) -> None:
        element, top = self.open.pop(), self.open[-1]
        tag = element["tag"]
        self.places[tag].pop()
        if element["hidden"]:
            return
        if tag in self.OWN:
            lines = _lines_as_typed(element["pieces"]) if element["pre"] else _lines(element["pieces"])
            if tag == "li":
                mark = element["mark"]
                lines = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(lines)]
            elif tag in ("blockquote", "dd"):
                lines = ["  " + line if line else line for line in lines]
            elif tag in ("td", "th") and (table := self._table()):
                if not table["rows"]:
                    table["rows"].append([])
                table["rows"][-1] += [lines] + [[]] * (element["span"] - 1)
                return
            elif tag == "table":
                lines += _table(element["rows"])
            top["pieces"].append(lines)
        if element["gap"] is not None:
            top["pieces"].append(element["gap"])

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close()
        return "\n".join(_lines(self.open[0]["pieces"]))


def _number(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,9}", text.strip()) else otherwise


def render(html: str | None) -> str | None:
    """All visible text of a page; null stays null, and a page without text gives an empty one.

    Any text is accepted as a page, however broken its markup. Time grows with its length, but for
    deeply nested quotes and lists, whose lines are moved once a level."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    return page.text()


def visible_text(html: Column) -> Column:
    """Column expression of :func:`render`."""

    @F.pandas_udf("string")
    def rendered(html: pd.Series) -> pd.Series:
        return html.map(render)

    return rendered(html)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The visible text of every web page."""
    pages = spark.read.parquet(table_path(location, "pages"))
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text"))
