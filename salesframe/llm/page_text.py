"""The visible text of web pages, laid out as a reader sees it.

A tree is built from the markup with the end tags that HTML leaves out. Elements
that a browser would not show are dropped by tag, attribute, inline style and the
page's own style sheets. The rest is written with one line per block, blank
lines between paragraphs, list marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.page_style import Styles, on_screen

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "area audio base canvas datalist head iframe link meta noembed noframes noscript object param rp script source "
    "style template title track video".split()
)
#: Parts of an SVG that describe it or are drawn only where something refers to them.
UNDRAWN = frozenset("clippath defs desc lineargradient marker mask metadata pattern radialgradient symbol".split())
#: Blocks that start a line of their own, and those that a blank line sets apart.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split())
LISTS = frozenset(("ul", "ol", "menu"))
#: Start tags that end an open element: the open elements they end, and those that shield it.
ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "thead": ({"tbody", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
ENDS |= {tag: ({"p"}, {"button", "td", "th", "table", "object"}) for tag in BLOCKS - {"li", "dt", "dd", "option", "optgroup", "body", "html"}}
#: Start tags that leave an open head open. Any other one, and any text, begins the body.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: The most columns that one cell takes, as browsers have it.
MAX_SPAN = 1000


class Element:
    __slots__ = ("tag", "attributes", "children", "parent", "before", "last")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None = None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.before: Element | None = None  # the element before it in its parent
        self.last: Element | None = None  # its last child so far
        if parent:
            self.before, parent.last = parent.last, self
        self.children: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page and gathers its style sheets."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.sheets: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head":
            if tag in ("head", "html"):
                return
            if tag not in IN_HEAD:
                self.close_from(len(self.open) - 1)
        ended, shields = ENDS.get(tag, ((), ()))
        for k in range(len(self.open) - 1, 0, -1) if any(map(self.depth.__getitem__, ended)) else ():
            if self.open[k].tag in ended:
                self.close_from(k)
                break
            if self.open[k].tag in shields:
                break
        element = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(element)
        if tag == "style":
            self.sheets.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.depth[tag] += 1

    def close_from(self, k: int) -> None:
        """End the open elements from number ``k`` on."""
        self.depth.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1) if self.depth[tag] else ():
            if self.open[k].tag == tag:
                self.close_from(k)
                return
            if self.open[k].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.close_from(len(self.open) - 1)
        self.open[-1].children.append(data)

    def styles(self) -> Styles:
        """What the page's style sheets for screens say."""
        styles = Styles()
        for sheet in self.sheets:
            if on_screen(sheet.attributes.get("media") or ""):
                styles.add_sheet("".join(x for x in sheet.children if isinstance(x, str)))
        return styles


def is_hidden(element: Element, styles: Styles) -> bool:
    """Whether a browser would leave an element out."""
    tag, attributes = element.tag, element.attributes
    closed = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    if tag in UNDRAWN:
        around = element.parent
        while around and around.tag != "svg":
            around = around.parent
        if around:
            return True
    return tag in UNSEEN or styles.hides(element, shown=not closed)


class Layout:
    """Lines of text under construction: runs of inline text, broken by blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, data: str, kept: bool) -> None:
        if kept:
            *whole, last = data.replace("\r\n", "\n").split("\n")
            for part in whole:
                self.line.append(part)
                if "".join(self.line).strip():
                    self.end_line(kept)
                else:
                    self.line = []
                    self.blank = True
            self.line.append(last)
        else:
            self.line.append(re.sub(r"[ \t\n\r\f]+", " ", data))

    def end_line(self, kept: bool = False) -> None:
        line = "".join(self.line)
        line = line.rstrip() if kept else re.sub(" {2,}", " ", line).strip(" ")
        self.line = []
        if line:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.blank = False

    def add(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Finished lines of a block, the first one after a mark, the others indented alike."""
        self.end_line()
        if lines:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines += [(rest if k else first) + x if x else x for k, x in enumerate(lines)]
            self.blank = False


def _number(value: str | None, otherwise: int) -> int:
    return int(value) if value and re.fullmatch(r"\s*-?[0-9]{1,6}\s*", value) else otherwise


def result_of(call: Generator) -> list[str]:
    """What a layout step returns. Steps hand out the steps they need, so that pages may be nested to any depth."""
    steps, value = [call], None
    while steps:
        try:
            steps.append(steps[-1].send(value))
            value = None
        except StopIteration as end:
            steps.pop()
            value = end.value
    return value


def lay_out(element: Element, styles: Styles, kept: bool = False) -> Generator:
    """The lines that an element's content takes."""
    out = Layout()

    def write(node: Element, kept: bool) -> Generator:
        number = _number(node.attributes.get("start"), 1)
        folded = node.tag == "details" and "open" not in node.attributes
        for child in node.children:
            if folded and (isinstance(child, str) or child.tag != "summary"):
                continue
            if isinstance(child, str):
                out.text(child, kept)
                continue
            tag = child.tag
            if is_hidden(child, styles):
                continue
            if tag == "br":
                if "".join(out.line).strip():
                    out.end_line(kept)
                else:
                    out.line, out.blank = [], True
            elif tag == "table":
                out.end_line()
                out.blank = True
                out.add((yield table_lines(child, styles)))
                out.blank = True
            elif tag == "li":
                mark = "- "
                if node.tag == "ol":
                    number = _number(child.attributes.get("value"), number)
                    mark = f"{number}. "
                    number += 1
                out.add((yield lay_out(child, styles)), mark, " " * len(mark))
            elif tag == "img":
                out.text(child.attributes.get("alt") or "", kept)
            elif tag == "input":
                if (child.attributes.get("type") or "").lower() in ("submit", "button", "reset"):
                    out.text(child.attributes.get("value") or "", kept)
            elif tag == "text":  # each text of a drawing has a place of its own
                out.add((yield lay_out(child, styles)))
            elif tag in BLOCKS:
                spaced = tag in SPACED and not (tag in LISTS and element.tag == "li")
                out.end_line(kept)
                out.blank |= spaced
                if tag in ("blockquote", "dd"):
                    out.add((yield lay_out(child, styles)), "  ", "  ")
                else:
                    yield write(child, kept or tag == "pre")
                out.end_line(kept or tag == "pre")
                out.blank |= spaced
            else:
                yield write(child, kept or tag == "textarea")

    yield write(element, kept)
    out.end_line(kept)
    return out.lines


class Grid:
    """Rows of table cells, each in its column, below cells that span several rows."""

    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []
        self.spans: Counter[int] = Counter()  # rows that a cell above still takes, by column

    def begin_row(self) -> None:
        self.rows.append([])

    def add(self, cell: list[str], columns: int, rows: int) -> None:
        row = self.rows[-1]
        self.skip_taken()
        self.spans.update({c: rows - 1 for c in range(len(row), len(row) + columns) if rows > 1})
        row += [cell, *[[]] * (columns - 1)]

    def skip_taken(self) -> None:
        row = self.rows[-1]
        while self.spans[len(row)] > 0:
            self.spans[len(row)] -= 1
            row.append([])

    def end_row(self) -> None:
        self.skip_taken()
        self.spans.subtract([c for c, left in self.spans.items() if left > 0 and c >= len(self.rows[-1])])


def table_lines(table: Element, styles: Styles) -> Generator:
    """A table's caption and rows, with cells of a column starting at one place."""
    captions: list[str] = []
    grid = Grid()

    def gather(node: Element) -> Generator:
        for child in node.children:
            if isinstance(child, str):
                if child.strip():
                    captions.append(" ".join(child.split()))
            elif is_hidden(child, styles):
                continue
            elif child.tag in ("tbody", "thead", "tfoot"):
                yield gather(child)
            elif child.tag == "tr":
                grid.begin_row()
                for cell in child.children:
                    if isinstance(cell, str):
                        if cell.strip():
                            grid.add([cell.strip()], 1, 1)
                    elif not is_hidden(cell, styles):
                        lines = yield lay_out(cell, styles)
                        span = lambda name, most: min(most, max(1, _number(cell.attributes.get(name), 1)))
                        grid.add([x for x in lines if x], span("colspan", MAX_SPAN), span("rowspan", len(node.children)))
                grid.end_row()
            elif child.tag not in ("col", "colgroup"):
                captions.extend((yield lay_out(child, styles)))

    yield gather(table)
    rows = grid.rows
    widths = [max(len(x) for cell in column for x in cell or [""]) if any(column) else 0 for column in zip_longest(*rows, fillvalue=[])]
    lines = list(captions)
    for row in rows:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(x.ljust(w) for x, w in zip(parts, widths)).rstrip())
    return lines


def visible_text(html: str) -> str:
    """All text of a page that a browser would show."""
    builder = TreeBuilder()
    builder.feed(html.replace("\0", ""))
    builder.close()
    return "\n".join(result_of(lay_out(builder.root, builder.styles())))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column text instead of ``html``: each page's visible text.

    A null page has a null text; a page without visible text has an empty one. A
    column of ``pages`` already named text is replaced.
    """

    @F.pandas_udf("string")
    def text_of(markup: pd.Series) -> pd.Series:
        return markup.map(visible_text, na_action="ignore")

    return pages.withColumn("text", text_of(html)).drop(*({html} - {"text"}))
