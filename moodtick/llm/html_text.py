"""The visible text of HTML pages, laid out as a browser would show it.

A page is read tag by tag into a stack of open elements. Tags that HTML implies are added: a new
paragraph ends the open one, a list item its predecessor, a table cell the cell and so on. When an
element ends, its text joins its parent's, so no page is too deep. Blocks stand on lines of their
own, paragraphs apart from each other; list items are marked and indented; table cells are aligned.
Elements that a browser hides (scripts, styles, the head, ``hidden``, ``display: none``) emit nothing.

The spaces that align and indent are limited to ``SPACES`` for each character of the page, so a text
is never much longer than its page. A table or block for which too few are left stands without them.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame

from moodtick.llm import tables

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
FIRST_NUMBER = re.compile(r"""(?<!\S)start\s*=\s*["']?\s*(-?\d{1,9})(?!\d)""", re.I)
HIDDEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "object", "svg", "math", "audio", "video", "canvas", "datalist", "noembed", "noframes"}
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "fieldset"}
BLOCKS = APART | {"html", "body", "div", "article", "aside", "section", "nav", "main", "header", "footer", "address", "center", "details", "dialog", "summary",
                  "dd", "dt", "figcaption", "form", "hgroup", "legend", "li", "menu", "caption", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "optgroup", "search"}
#: What can stand in a head; any other start tag ends it, and so does text.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
#: What a start tag ends if it is open, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
} | {group: (ROW_GROUPS | {"caption"}, {"table"}) for group in ROW_GROUPS}
SPACES = 2
BREAK, FIXED = "\x0b", "\xa0"
WHITE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """An open element: its tag, what it shows so far, and how its content is to be read."""

    __slots__ = ("tag", "parts", "shown", "fixed", "count", "rows")

    def __init__(self, tag: str, parent: Element | None, shown: bool = True):
        self.tag = tag
        self.shown = shown and (parent is None or parent.shown)
        self.fixed = tag in ("pre", "textarea") or (parent is not None and parent.fixed)
        own = parent is None or tag in BLOCKS
        self.parts: list[str | tuple[str, bool]] = [] if own else parent.parts
        self.count = 0
        self.rows: list[list[str]] = []


def laid_out(parts: list[str | tuple[str, bool]]) -> str:
    """Inline text is joined and its white space collapsed; blocks get lines of their own."""
    if len(parts) == 1 and not isinstance(parts[0], str):
        return parts[0][0]
    lines, run, apart = [], [], False

    def add(text: str, alone: bool) -> None:
        nonlocal apart
        if text:
            lines.append("\n\n" if lines and (alone or apart) else "\n" if lines else "")
            lines.append(text)
            apart = alone

    def end_run() -> None:
        text = WHITE.sub(" ", "".join(run))
        add("\n".join(line.strip(" ") for line in text.split(BREAK)).strip("\n "), False)
        run.clear()

    for part in parts:
        if isinstance(part, str):
            run.append(part)
        else:
            end_run()
            add(*part)
    end_run()
    return "".join(lines)


class Room:
    """The spaces that may still be added to a page's text."""

    def __init__(self, spaces: int):
        self.left = spaces

    def take(self, spaces: int) -> bool:
        enough = spaces <= self.left
        self.left -= spaces if enough else 0
        return enough

    def indented(self, text: str, first: str, width: int) -> str:
        """``text`` after ``first``, with its further lines ``width`` to the right if there is room."""
        further = text.count("\n")
        return first + (text.replace("\n", "\n" + " " * width) if further and self.take(further * width) else text)


def aligned(rows: list[list[str]], room: Room) -> str:
    """Table rows with every column as wide as its widest cell; cells may have several lines.

    Without room for that, a row's cells follow each other, on lines of their own if one has several.
    """
    split = [[cell.split("\n") for cell in row] for row in rows]
    widths: list[int] = []
    for row in split:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], max(map(len, cell)))
    before = [0, *accumulate(width + 2 for width in widths)]
    if not room.take(sum(max(map(len, row)) * before[len(row) - 1] for row in split if row)):
        return "\n".join(("\n" if any("\n" in cell for cell in row) else "  ").join(filter(None, row)) for row in rows)
    lines = []
    for row in split:
        for i in range(max(map(len, row), default=0)):
            cells = [cell[i] if i < len(cell) else "" for cell in row]
            lines.append("".join(cell.ljust(widths[j] + 2) for j, cell in enumerate(cells[:-1])) + cells[-1])
    return "\n".join(line.rstrip(" ") for line in lines)


def close(stack: list[Element], room: Room) -> None:
    """Ends the innermost element and hands its text to its parent."""
    element = stack.pop()
    parent = stack[-1]
    if element.parts is parent.parts or not element.shown:
        return
    tag = element.tag
    if tag == "table":
        if element.rows:
            element.parts.append((aligned(element.rows, room), False))
    elif tag in ROW_GROUPS or tag == "tr":
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
        if table is not None:
            if element.rows and element.rows[0]:
                table.rows.append(element.rows[0])
            if text := laid_out(element.parts):
                table.parts.append((text, False))
            return
        if element.rows:
            element.parts.append((aligned(element.rows, room), False))
    text = laid_out(element.parts)
    if tag in ("td", "th"):
        row = next((e for e in reversed(stack) if e.tag == "tr"), None)
        if row is not None:
            row.rows = row.rows or [[]]
            row.rows[0].append(text)
            return
    if tag == "li":
        parent.count += 1
        mark = f"{parent.count}. " if parent.tag == "ol" else "- "
        text = room.indented(text, mark, len(mark)) if text else ""
    elif tag in ("dd", "blockquote") and text:
        text = room.indented(text, "  " if room.take(2) else "", 2)
    inner = tag in ("ul", "ol") and parent.tag == "li"
    parent.parts.append((text, tag in APART and not inner))


def visible(attributes: str) -> bool:
    if not attributes.strip():
        return True
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    return "hidden" not in found and not INVISIBLE_STYLE.search(found.get("style", "")) and found.get("type", "").lower() != "hidden"


def render(html: str | None) -> str:
    """The visible text of a page; empty for null. Text without any tag is shown as it is laid out in HTML."""
    html = (html or "").replace(BREAK, " ").replace("\0", "")
    stack, room = [Element("", None)], Room(SPACES * len(html))
    at, size = 0, len(html)

    def emit(text: str) -> None:
        if stack[-1].tag == "head" and unescape(text).strip(" \t\n\r\f"):
            close(stack, room)
        element = stack[-1]
        if text and element.shown:
            text = unescape(text) if "&" in text else text
            element.parts.append(text.replace("\r\n", "\n").replace("\n", BREAK).replace(" ", FIXED).replace("\t", FIXED * 4) if element.fixed else text)

    def end(tags: set[str], limits: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    close(stack, room)
                return
            if stack[depth].tag in limits:
                return

    while at < size:
        match = MARKUP.search(html, at)
        if match is None:
            emit(html[at:])
            break
        emit(html[at : match.start()])
        at = match.end()
        ending, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if tag in ("br", "p") and not any(e.tag == tag for e in stack):
                stack[-1].parts.append(BREAK)
            end({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close(stack, room)
        if tag in BLOCKS:
            end({"p"}, {"td", "th", "li", "button", "table", "div"})
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in ("td", "th") and stack[-1].tag in {"table", *ROW_GROUPS}:
            stack.append(Element("tr", stack[-1]))
        if tag in VOID:
            if stack[-1].shown:
                stack[-1].parts += {"br": [BREAK], "hr": [("", False)], "wbr": []}.get(tag, [])
            continue
        stack.append(Element(tag, stack[-1], tag not in HIDDEN and visible(attributes)))
        if tag == "ol" and (first := FIRST_NUMBER.search(attributes)):
            stack[-1].count = int(first[1]) - 1
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            stop = closing.start() if closing else size
            emit(html[at:stop])
            at = stop
    while len(stack) > 1:
        close(stack, room)
    return laid_out(stack[0].parts).replace(FIXED, " ")


def extract(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``pages`` (html) with the column ``text``."""
    return tables.with_computed(pages, lambda html: ((render(h),) for h in html), ["html"], "text string", keep)
