"""Grid layout of HTML table cells, rendered as plain text with aligned columns."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

# Cell text wraps at this width when another cell follows in the same row. Words are never split.
MAX_CELL_WIDTH = 120
# Columns that would start beyond this width move to a separately aligned section below.
PAGE_WIDTH = 1000
GUTTER_WIDTH = 2

# Maximum colspan allowed by the HTML standard.
_MAX_COLUMN_SPAN = 1000

# A line may break before a space, and before or after any East Asian character.
_UNBREAKABLE_RUN = re.compile(r" *(?:[\u2e80-\ud7ff]|[^ \u2e80-\ud7ff]+)")


class _Cell(NamedTuple):
    row: int
    first: int
    end: int
    lines: list[str]
    to_right: bool


class TableGrid:
    """Lays out cells row by row, placing each in the next column not occupied by a rowspan."""

    def __init__(self) -> None:
        self._cells: list[_Cell] = []
        self._row = self._column = 0
        # Tracks rowspans: maps a cell's first column to its exclusive (end row, end column).
        self._taken: dict[int, tuple[float, int]] = {}

    def add(
        self, lines: list[str], colspan: int, rowspan: int, align_right: bool
    ) -> None:
        """Add a cell to the current row. A ``rowspan`` of 0 extends to the end of the row group."""
        while self._taken.get(self._column, (0,))[0] > self._row:
            self._column = self._taken[self._column][1]
        first_column, self._column = self._column, self._column + min(
            max(colspan, 1), _MAX_COLUMN_SPAN
        )
        self._taken[first_column] = (self._row + (rowspan or inf), self._column)
        if not lines:
            return
        if self._cells and (prev_cell := self._cells[-1]).row == self._row:
            prev_cell.lines[:] = [
                wrapped for line in prev_cell.lines for wrapped in _wrap_line(line)
            ]
        self._cells.append(
            _Cell(self._row, first_column, self._column, lines, align_right)
        )

    def end_row(self) -> None:
        self._row, self._column = self._row + 1, 0

    def end_implied_row(self) -> None:
        """End the implicit row formed by cells outside a ``<tr>``, if there are any."""
        if self._column:
            self.end_row()

    def end_group(self) -> None:
        self.end_implied_row()
        self._taken.clear()

    def lines(self) -> list[str]:
        offsets, margins, margin = self._edges(), {}, 0
        for column, offset in offsets.items():
            margin = margins[column] = (
                offset if offset - margin > PAGE_WIDTH else margin
            )
        rows: dict[tuple[int, int], list[_Cell]] = defaultdict(list)
        for cell in self._cells:
            rows[margins[cell.first], cell.row].append(cell)
        lines, last_margin = [], 0
        for (margin, _), cells in sorted(rows.items()):
            if margin != last_margin:
                lines.append("")
            lines += _render_row(cells, offsets, margin)
            last_margin = margin
        return lines

    def _edges(self) -> dict[int, int]:
        """Return the character offset of each column where a cell starts or ends, left to right."""
        cells_by_end: dict[int, list[_Cell]] = {cell.first: [] for cell in self._cells}
        for cell in self._cells:
            cells_by_end.setdefault(cell.end, []).append(cell)
        last_cell_by_row = {cell.row: cell for cell in self._cells}
        offsets, offset = {}, 0
        for column in sorted(cells_by_end):
            for cell in cells_by_end[column]:
                cell_width = max(map(_width, cell.lines))
                # Nothing follows the last cell in a row, so it may overflow its columns.
                if cell is last_cell_by_row[cell.row]:
                    cell_width = min(cell_width, MAX_CELL_WIDTH)
                offset = max(offset, offsets[cell.first] + cell_width + GUTTER_WIDTH)
            offsets[column] = offset
        return offsets


def _render_row(cells: list[_Cell], offsets: dict[int, int], margin: int) -> list[str]:
    if len(cells) == 1 and offsets[cells[0].first] == margin and not cells[0].to_right:
        return cells[0].lines
    height = max(len(cell.lines) for cell in cells)
    parts = [[] for _ in range(height)]
    cursors = [margin] * height
    for cell in cells:
        left = offsets[cell.first]
        right = min(offsets[cell.end] - GUTTER_WIDTH, left + PAGE_WIDTH)
        for i, line in enumerate(cell.lines):
            width = _width(line)
            start = max(left, right - width) if cell.to_right else left
            parts[i].append(" " * (start - cursors[i]) + line)
            cursors[i] = start + width
    return ["".join(line).rstrip(" ") for line in parts]


def _wrap_line(line: str) -> Iterator[str]:
    """Wrap a line to ``MAX_CELL_WIDTH``, unless inner runs of spaces show it is already aligned."""
    text = line.lstrip(" ")
    if _width(line) <= MAX_CELL_WIDTH or "  " in text:
        yield line
        return
    indent = line[: len(line) - len(text)]
    current_line = ""
    for chunk in _UNBREAKABLE_RUN.findall(text):
        if current_line and _width(indent + current_line + chunk) > MAX_CELL_WIDTH:
            yield indent + current_line
            current_line, chunk = "", chunk.lstrip(" ")
        current_line += chunk
    yield indent + current_line


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    num_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in line)
    return len(line) + num_wide - sum(unicodedata.combining(char) > 0 for char in line)
