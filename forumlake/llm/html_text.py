"""Extract visible text from HTML, with browser-like layout of paragraphs, lists and tables.

Pages can be nested arbitrarily deep, so layout uses a trampoline instead of recursion. Each step is
a generator that yields the child steps to run before it resumes, and one loop manages the stack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from forumlake.llm.html_styles import SelectorMatchState, StyleSheet
from forumlake.llm.html_tables import GUTTER_WIDTH, PAGE_WIDTH, TableGrid
from forumlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    ParsedPage,
    tag_set,
)
from forumlake.llm.tasks import Columns, text_bytes, with_computed_columns

# Element defaults from the browser's user-agent style sheet.
_UNRENDERED_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
_INDENTED_TAGS = tag_set("blockquote dd")
_DEFAULT_BOX_TYPES = dict.fromkeys(
    BLOCK_TAGS | tag_set("caption option text textarea"), "block"
)
_DEFAULT_BOX_TYPES |= {"li": "item"}
# HTML table elements keep their box type for every ``display`` value except ``none``.
_TABLE_BOX_TYPES = dict.fromkeys(CELL_TAGS, "cell") | dict.fromkeys(
    ROW_GROUP_TAGS, "rows"
)
_TABLE_BOX_TYPES |= {"table": "table", "tr": "row"}
_GRID_BOX_TYPES = ("cell", "row", "rows")

# Box type generated by each ``display`` value.
_DISPLAY_BOX_TYPES = {
    "none": "none",
    "list-item": "item",
    "table-cell": "cell",
    "table-row": "row",
    **dict.fromkeys(
        tag_set("table-footer-group table-header-group table-row-group"), "rows"
    ),
    **dict.fromkeys(tag_set("block flex flow-root grid table table-caption"), "block"),
    **dict.fromkeys(
        tag_set("contents inline inline-block inline-flex inline-grid"), "inline"
    ),
}
# Whitespace characters preserved by each ``white-space`` value.
_PRESERVED_WHITESPACE = {
    **dict.fromkeys(tag_set("normal nowrap"), ""),
    "pre-line": "\n",
    **dict.fromkeys(tag_set("break-spaces pre pre-wrap"), "\n "),
}

# CSS list style types, mapped to the equivalent value of a list's ``type`` attribute.
_LIST_STYLE_TYPES = {
    "none": "none",
    "disc": "disc",
    "decimal": "1",
    "lower-alpha": "a",
    "upper-alpha": "A",
    "lower-roman": "i",
    "upper-roman": "I",
}
# Roman numerals with their values, largest first.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_VISIBILITY_VALUES = {"visible": True, "hidden": False, "collapse": False}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from ``html``, without a shuffle.

    Blocks start a new line, and paragraphs, headings, lists and tables are surrounded by blank
    lines. List items get a bullet, number or letter and a hanging indent, and table cells are
    aligned. Scripts, comments, and closed dialogs and details are omitted, as is content hidden by
    an attribute or by the page's own CSS; see :mod:`.html_styles`.

    Nesting depth never affects which text is extracted. Only padding is capped, since it would
    otherwise grow quadratically with page size: once nested lists, quotes and cells reach
    ``PAGE_WIDTH``, deeper ones get their own lines but no further indentation. For wide tables see
    :mod:`.html_tables`.

    Null or empty HTML yields empty text, and a missing title yields null. Malformed markup is
    repaired, and long or deeply nested pages are not truncated. Rows are processed independently,
    so duplicates are preserved and empty input returns an empty DataFrame. Other columns pass
    through unchanged, including nulls, unless an output column has the same name.
    """

    def render_batch(html_batch: pa.Array) -> Columns:
        rendered = [
            render_page(html.decode(errors="replace"))
            for html in html_batch.to_pylist()
        ]
        return {
            "title": [page[0] for page in rendered],
            "text": [page[1] for page in rendered],
        }

    return with_computed_columns(
        pages_df, text_bytes("html"), render_batch, "title string, text string"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and the visible text of one page."""
    page = ParsedPage(html)
    layout = _Layout(StyleSheet("\n".join(page.styles)))
    flow = _TextFlow()
    stack = [layout.fill(flow, Element("", children=[page.root]), _ComputedStyle())]
    while stack:
        if (step := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(step)
    return page.title, "\n".join(flow.finish())


class _ComputedStyle(NamedTuple):
    """An element's computed style. Children inherit every field except ``box`` and ``to_right``."""

    box: str = "inline"
    to_right: bool = False
    progress: SelectorMatchState = SelectorMatchState()
    numbering: str = "disc"
    visible: bool = True
    kept_space: str = ""
    in_list: bool = False
    indent: int = 0


_StyledNode = tuple[Element | str, _ComputedStyle]
_LayoutSteps = Iterator["_Steps"]


class _TextFlow:
    """Accumulates output lines, collapsing whitespace and the margins of adjacent blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blank_due = False

    def write(self, text: str, preserved_whitespace: str) -> None:
        if "\n" in preserved_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.write(line, preserved_whitespace)
                self.end_line()
        if " " not in preserved_whitespace:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def end_line(self) -> None:
        line, self._line = "".join(self._line), []
        self.add([line.replace("\xa0", " ").rstrip(" ")])

    def end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self.end_line()
        self._blank_due |= has_margin

    def add(self, lines: list[str]) -> None:
        if lines and (self._lines or any(lines)):
            if self._blank_due and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._blank_due = False

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Layout:
    def __init__(self, stylesheet: StyleSheet) -> None:
        self._sheet = stylesheet

    def fill(
        self, flow: _TextFlow, parent: Element, parent_style: _ComputedStyle
    ) -> _LayoutSteps:
        """Lay out an element's children. Consecutive rows or cells form an anonymous table."""
        children = self._shown(parent, parent_style)
        table_parts = []
        number, step = _get_list_start_and_step(parent, children)
        for child, style in children:
            box_type = _get_box_type(child, style)
            if (
                box_type in _GRID_BOX_TYPES
                or table_parts
                and box_type == "text"
                and child.isspace()
            ):
                table_parts.append((child, style))
                continue
            if table_parts:
                yield self._table(flow, table_parts)
                table_parts = []
            if box_type == "text":
                flow.write(child, style.kept_space)
            elif box_type == "item":
                number = _get_int_attribute(child, "value", number)
                marker = _format_list_marker(style.numbering, number)
                yield self._hanging(flow, marker, child, style._replace(in_list=True))
                number += step
            else:
                yield self._place(flow, child, style)
        if table_parts:
            yield self._table(flow, table_parts)

    def _place(
        self, flow: _TextFlow, element: Element, style: _ComputedStyle
    ) -> _LayoutSteps:
        if element.tag == "br":
            flow.end_line()
        elif style.box == "inline":
            yield self.fill(flow, element, style)
        else:
            has_margin = element.tag in _MARGIN_TAGS and not (
                style.in_list and element.tag in LIST_TAGS
            )
            flow.end_block(has_margin)
            if style.box == "table":
                yield self._table(flow, self._shown(element, style))
            elif element.tag in _INDENTED_TAGS:
                yield self._hanging(flow, "  ", element, style)
            else:
                yield self.fill(flow, element, style)
            flow.end_block(has_margin)

    def _hanging(
        self, flow: _TextFlow, marker: str, element: Element, style: _ComputedStyle
    ) -> _LayoutSteps:
        """Lay out an element with ``marker`` on its first line and a matching hanging indent."""
        inner_flow = _TextFlow()
        indent = " " * len(marker)
        yield self.fill(
            inner_flow, element, style._replace(indent=style.indent + len(marker))
        )
        lines = inner_flow.finish()
        if style.indent < PAGE_WIDTH:
            lines = [
                line and (indent if i else marker) + line
                for i, line in enumerate(lines)
            ]
        elif lines:
            lines[0] = marker.lstrip() + lines[0]
        flow.end_block()
        flow.add(lines)

    def _table(self, flow: _TextFlow, parts: list[_StyledNode]) -> _LayoutSteps:
        """Lay out table cells on a grid, with the caption and any non-cell content above it."""
        grid = TableGrid()
        yield self._fill_grid(flow, grid, parts)
        flow.end_block()
        flow.add(grid.lines())

    def _fill_grid(
        self, flow: _TextFlow, grid: TableGrid, parts: list[_StyledNode]
    ) -> _LayoutSteps:
        for part, style in parts:
            box_type = _get_box_type(part, style)
            if box_type == "text":
                flow.write(part, "")
            elif box_type == "cell":
                cell_flow = _TextFlow()
                yield self.fill(
                    cell_flow, part, style._replace(indent=style.indent + GUTTER_WIDTH)
                )
                spans = _get_int_attribute(part, "colspan", 1), _get_int_attribute(
                    part, "rowspan", 1
                )
                grid.add(cell_flow.finish(), *spans, style.to_right)
            elif box_type in _GRID_BOX_TYPES:
                grid.end_implied_row()
                yield self._fill_grid(flow, grid, self._shown(part, style))
                (grid.end_row if box_type == "row" else grid.end_group)()
                flow.end_block()
            else:
                yield self._place(flow, part, style)

    def _shown(self, parent: Element, style: _ComputedStyle) -> list[_StyledNode]:
        """Return the displayed children with their styles. Text nodes use the parent's style."""
        children, displayed = parent.children, []
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [
                node
                for node in children
                if not isinstance(node, str) and node.tag == "summary"
            ]
        elif (
            parent.tag in _PREFORMATTED_TAGS
            and children
            and isinstance(children[0], str)
        ):
            children = [children[0].removeprefix("\n"), *children[1:]]
        for child in children:
            if isinstance(child, str):
                if style.visible:
                    displayed.append((child, style))
            elif child.tag not in _UNRENDERED_TAGS:
                if (child_style := self._style(child, style)).box != "none":
                    displayed.append((child, child_style))
        return displayed

    def _style(self, element: Element, parent_style: _ComputedStyle) -> _ComputedStyle:
        tag, attributes = element.tag, element.attributes
        match_state = self._sheet.advance(element, parent_style.progress)
        declarations = self._sheet.properties(match_state, attributes.get("style"))
        box_type = _resolve_box_type(element, declarations.get("display"))
        white_space = declarations.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else None
        )
        return _ComputedStyle(
            (
                "block"
                if box_type == "cell" and parent_style.indent >= PAGE_WIDTH
                else box_type
            ),
            declarations.get("text-align", attributes.get("align", "")).lower()
            == "right",
            match_state,
            _get_list_style_type(element, declarations.get("list-style", ""))
            or parent_style.numbering,
            _VISIBILITY_VALUES.get(
                declarations.get("visibility"), parent_style.visible
            ),
            _PRESERVED_WHITESPACE.get(white_space, parent_style.kept_space),
            parent_style.in_list,
            parent_style.indent,
        )


def _get_box_type(node: Element | str, style: _ComputedStyle) -> str:
    return "text" if isinstance(node, str) else style.box


def _resolve_box_type(element: Element, display: str | None) -> str:
    tag = element.tag
    attributes = element.attributes
    declared_type = _DISPLAY_BOX_TYPES.get(display)
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    if declared_type == "none" or is_hidden and not declared_type:
        return "none"
    return (
        _TABLE_BOX_TYPES.get(tag)
        or declared_type
        or _DEFAULT_BOX_TYPES.get(tag, "inline")
    )


def _get_list_start_and_step(
    parent: Element, children: list[_StyledNode]
) -> tuple[int, int]:
    """Return the first list item's number and the increment, which is -1 for reversed lists."""
    if parent.tag == "ol" and "reversed" in parent.attributes:
        return (
            _get_int_attribute(
                parent,
                "start",
                sum(_get_box_type(*child) == "item" for child in children),
            ),
            -1,
        )
    return _get_int_attribute(parent, "start", 1), 1


def _get_list_style_type(element: Element, list_style: str) -> str | None:
    """Return the marker style set by a list or list item, or ``None`` to inherit it."""
    if element.tag != "li" and element.tag not in LIST_TAGS:
        return None
    css_types = [
        _LIST_STYLE_TYPES[keyword]
        for keyword in list_style.split()
        if keyword in _LIST_STYLE_TYPES
    ]
    default_type = {"ol": "1", "li": None}.get(element.tag, "disc")
    candidates = (*css_types, element.attributes.get("type"))
    return next(
        (value for value in candidates if value in _LIST_STYLE_TYPES.values()),
        default_type,
    )


def _format_list_marker(style_type: str, number: int) -> str:
    """Format a list item's marker. Numbers outside the style's range fall back to decimal."""
    if style_type in ("none", "disc"):
        return "* " if style_type == "disc" else ""
    letters = ""
    if style_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            letters = ascii_lowercase[letter_index] + letters
    elif style_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            letters += numeral * count
    return f"{(letters.upper() if style_type.isupper() else letters) or number}. "


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _INTEGER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
