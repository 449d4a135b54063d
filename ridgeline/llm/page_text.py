"""The visible text of web pages, laid out as a reader sees it.

A page is read into a tree, closing elements where HTML implies it. The tree is
then rendered: hidden elements are left out, blocks start on lines of their
own, paragraphs stand apart, list items carry their mark and indentation, and
the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm.texts import bound_batches
from ridgeline.session import read_table

#: Quotes hold a value only right after the equals sign; elsewhere they are characters like others.
_VALUE = r"=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*))"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:{_VALUE}|[^>])*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(rf"([^\s=/>]+)(?:\s*{_VALUE})?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title".split())
UNSEEN = set("head script style template noscript title datalist audio video canvas iframe object svg select".split())
#: Blocks, and those among them that stand apart by an empty line.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table ul caption tr td th tbody thead tfoot".split()
)
APART = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
#: A start tag closes open elements of these names, up to the nearest of the elements that hold them.
_SECTIONS = {"tbody", "thead", "tfoot"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, {"html"}),
    **{k: (_SECTIONS | {"caption", "tr"}, {"table"}) for k in _SECTIONS},
}
#: A paragraph ends where another block begins; these hold paragraphs of their own.
_HOLDS_P = {"td", "th", "table", "button", "caption", "object"}


@dataclass
class Element:
    """An element with its attributes as written, and its texts and elements in order."""

    name: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)

    def attribute(self, name: str) -> str | None:
        """The value of an attribute, empty if it has none; nothing if it is not there."""
        for found in _ATTRIBUTE.finditer(self.attributes):
            if found[1].lower() == name:
                return unescape(found[2] or found[3] or found[4] or "")
        return None

    def displayed(self) -> bool:
        """Whether the element takes part in the layout; if not, nothing in it does."""
        if self.name in UNSEEN:
            return False
        if not self.attributes or not re.search("hidden|none", self.attributes, re.I):
            return True
        kind = self.name == "input" and self.attribute("type") == "hidden"
        return not (kind or self.attribute("hidden") is not None or _NO_DISPLAY.search(self.attribute("style") or ""))

    def visible(self, around: bool) -> bool:
        """Whether text in the element is seen; unless the element says so itself, it is as ``around`` it."""
        if "visibility" not in self.attributes.lower():
            return around
        said = _VISIBILITY.findall(self.attribute("style") or "")
        return said[-1].lower() not in ("hidden", "collapse") if said else around


class OpenElements:
    """The elements that are open while a page is read, each within the one before."""

    def __init__(self, root: Element) -> None:
        self.stack = [root]
        self.places: dict[str, list[int]] = defaultdict(list)  # where the elements of each name are

    def open(self, element: Element) -> None:
        """Add an element within the innermost one."""
        self.places[element.name].append(len(self.stack))
        self.stack.append(element)

    def close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """End the outermost open element of ``names`` that no element of ``within`` holds, and all inside it."""
        holder = max((self.places[k][-1] for k in within if self.places[k]), default=0)
        inside = [self.places[k][at] for k in names if (at := bisect_right(self.places[k], holder)) < len(self.places[k])]
        self._close_from(min(inside, default=len(self.stack)))

    def close_innermost(self, name: str) -> None:
        """End the innermost open element of a name, if there is one, and all inside it."""
        if self.places[name]:
            self._close_from(self.places[name][-1])

    def _close_from(self, place: int) -> None:
        while len(self.stack) > place:
            self.places[self.stack.pop().name].pop()


def parse(html: str) -> Element:
    """The tree of a page; wrong or missing tags never fail."""
    root = Element("page")
    opened = OpenElements(root)
    at, last = 0, html.rfind(">") + 1  # no tag ends after that
    while found := _MARKUP.search(html, at, last):
        inner = opened.stack[-1].children
        if found.start() > at:
            inner.append(unescape(html[at : found.start()]))
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)  # a comment that never ends
            continue
        if found[1]:
            opened.close_innermost(name)
            continue
        if name in IMPLIED:
            opened.close(*IMPLIED[name])
        if name in BLOCKS:
            opened.close({"p"}, _HOLDS_P)
        element = Element(name, found[3])
        opened.stack[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            element.children.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif name not in VOID:
            opened.open(element)
    opened.stack[-1].children.append(unescape(html[at:].partition("<!--")[0]))
    return root


class Lines:
    """Lines of text under way."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.parts: list[str] = []
        self.apart = False
        self.mark = self.indent = ""

    def write(self, text: str, as_is: bool = False) -> None:
        """Add text to the line, with its white space kept or drawn together."""
        if as_is:
            first, *rest = text.split("\n")
            self.parts.append(first)
            for line in rest:
                self.end()
                self.parts.append(line)
            return
        text = _SPACES.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.parts.append(text)

    def end(self, apart: bool = False) -> None:
        """End the line if it has text; ``apart`` asks for an empty line before the next."""
        line = "".join(self.parts).rstrip()
        self.parts = []
        if line:
            if self.apart and self.done:
                self.done.append("")
            self.done.append((self.mark or self.indent) + line)
            self.mark, self.apart = "", False
        self.apart |= apart


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of a table with each column as wide as its widest cell."""
    widths = [max(len(row[k]) for row in rows if k < len(row)) for k in range(max(map(len, rows), default=0))]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows]


def render(root: Element) -> str:
    """All visible text of a tree."""
    outs, tables, lists = [Lines()], [], []
    preformatted = 0
    steps: list[tuple[Element | str, bool, bool]] = [(root, True, True)]
    while steps:
        node, enter, seen = steps.pop()
        out = outs[-1]
        if isinstance(node, str):
            if seen:
                out.write(node, preformatted > 0)
            continue
        name = node.name
        if enter:
            if not node.displayed():
                continue
            seen = node.visible(seen)
            steps.append((node, False, seen))
            steps += [(child, True, seen) for child in reversed(node.children)]
        if name == "br" and enter:
            out.end()
        if name == "pre":
            preformatted += 1 if enter else -1
        if name in ("td", "th") and tables:
            if enter:
                outs.append(Lines())
            else:
                cell = outs.pop()
                cell.end()
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(" ".join(x.strip() for x in cell.done if x))
            continue
        if name not in BLOCKS:
            continue
        out.end(name in APART and not (name in ("ul", "ol", "menu") and len(lists) > (not enter)))
        if name == "table":
            if enter:
                tables.append([])
            else:
                for line in aligned([row for row in tables.pop() if any(row)]):
                    out.write(line, True)
                    out.end()
                out.end(True)
        elif name == "tr" and tables and enter:
            tables[-1].append([])
        elif name in ("ul", "ol", "menu"):
            lists.append([name, 0]) if enter else lists.pop()
        elif name == "li":
            depth = max(0, len(lists) - 1)
            if enter:
                number = lists[-1] if lists else ["ul", 0]
                number[1] += 1
                out.mark = "  " * depth + (f"{number[1]}. " if number[0] == "ol" else "- ")
                out.indent = " " * len(out.mark)
            else:
                out.mark, out.indent = "", "  " * depth if depth else ""
    outs[0].end()
    return "\n".join(outs[0].done)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of each page's ``html``; a missing page has no text (null)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else render(parse(x)) for x in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    bound_batches(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string")


def page_visible_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of all pages."""
    return page_texts(read_table(spark, root, "pages"))
