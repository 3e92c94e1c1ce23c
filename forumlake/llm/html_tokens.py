"""Tokenize HTML into tags and text in linear time, following the HTML standard.

Python's ``html.parser`` is not used because it parses tags inside ``textarea`` and ``xmp``, and its
handling of marked sections and unterminated markup varies between versions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple


class Tag(NamedTuple):
    name: str
    attributes: dict[str, str]
    is_end: bool
    closes_itself: bool


# Every alternative can match through to the end of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?: [^>=]+ | =\s*(?: "[^"]*"? | '[^']*'? | [^\s>]* ) )*) (?P<close>>?)
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?/][^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")

# Text-only elements and their end tag patterns. Only RCDATA elements decode character references.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in "iframe noembed noframes noscript style textarea title xmp".split()
}
_RAW_TEXT_TAGS = frozenset([*_RAW_TEXT_END_PATTERNS, "plaintext", "script"])
_RCDATA_TAGS = ("textarea", "title")
_SCRIPT_DELIMITERS = re.compile(
    r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE | re.ASCII
)


def tokenize_html(
    html: str, in_foreign_content: Callable[[], object]
) -> Iterator[Tag | str]:
    """Yield tag and text tokens, dropping comments, declarations and a truncated final tag.

    ``in_foreign_content`` reports whether the parser is currently inside SVG or MathML, where
    CDATA sections are text and no element is treated as raw text.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield _unescape_references(html[pos : markup.start()])
        pos = markup.end()
        if markup["close"]:
            name = markup["name"].lower()
            raw_attributes = markup["attributes"]
            yield Tag(
                name,
                _parse_attributes(raw_attributes),
                bool(markup["slash"]),
                raw_attributes.endswith("/"),
            )
            if (
                name in _RAW_TEXT_TAGS
                and not markup["slash"]
                and not in_foreign_content()
            ):
                start = pos
                pos = _find_raw_text_end(html, pos, name)
                yield (
                    _unescape_references(html[start:pos])
                    if name in _RCDATA_TAGS
                    else html[start:pos]
                )
        elif in_foreign_content() and (cdata := _CDATA.match(html, markup.start())):
            pos = cdata.end()
            yield cdata[1]
    yield _unescape_references(html[pos:])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): _unescape_references("".join(value)) for name, *value in matches
    }


def _unescape_references(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to avoid Python's int parsing limit. Eight digits already exceed the Unicode range.
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _find_raw_text_end(html: str, start: int, tag: str) -> int:
    if tag == "script":
        return _find_script_end(html, start)
    match = tag in _RAW_TEXT_END_PATTERNS and _RAW_TEXT_END_PATTERNS[tag].search(
        html, start
    )
    return match.start() if match else len(html)


def _find_script_end(html: str, start: int) -> int:
    """Return the script's end offset, skipping nested script tag pairs inside ``<!-- -->``."""
    in_comment = in_nested_script = False
    for match in _SCRIPT_DELIMITERS.finditer(html, start):
        delimiter = match[0].lower()
        if delimiter == "</script" and not in_nested_script:
            return match.start()
        in_comment = delimiter == "<!" or in_comment and delimiter != "-->"
        in_nested_script = in_comment and (
            delimiter == "<script" or delimiter == "<!" and in_nested_script
        )
    return len(html)
