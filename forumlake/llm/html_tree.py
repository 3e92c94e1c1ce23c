"""Parse possibly malformed HTML into an element tree, inferring omitted tags as browsers do."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from forumlake.llm.html_tokens import Tag, tokenize_html


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p plaintext pre search section "
    "summary table xmp"
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = CELL_TAGS | _TABLE_SCOPE | tag_set("button caption object")
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS - tag_set("address div p")
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS
_FOREIGN_TAGS = tag_set("math svg")
_HTML_INTEGRATION_POINTS = tag_set("desc foreignobject mi mn mo ms mtext")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "dd": (tag_set("dd dt"), _LIST_ITEM_SCOPE),
    "dt": (tag_set("dd dt"), _LIST_ITEM_SCOPE),
    "li": (tag_set("li"), _LIST_ITEM_SCOPE),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    "option": (tag_set("option"), tag_set("select")),
    "rp": (tag_set("rp rt"), tag_set("ruby")),
    "rt": (tag_set("rp rt"), tag_set("ruby")),
}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class _OpenElementStack:
    """The stack of open elements, from the body at depth 0 to the ``current`` element.

    Depths are also indexed by tag, so lookups never need to scan the stack.
    """

    def __init__(self, body: Element) -> None:
        self.current = body
        self._path: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}

    def start(self, element: Element) -> None:
        self.current.children.append(element)
        if element.tag not in _VOID_TAGS:
            self._depths.setdefault(element.tag, []).append(len(self._path))
            self._path.append(element)
            self.current = element

    def depth_of(self, tags: Iterable[str], scope: Iterable[str] = ()) -> int:
        """Return the depth of the innermost element in ``tags``; 0 if none is within ``scope``."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def end(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        """Close the element found by :meth:`depth_of`, if any, along with its open descendants."""
        depth = self.depth_of(tags, scope)
        if depth:
            self.end_from(depth)
        return bool(depth)

    def end_current(self) -> None:
        self.end_from(len(self._path) - 1)

    def end_from(self, depth: int) -> None:
        while len(self._path) > depth or self._path[-1] is None:
            if popped := self._path.pop():
                self._unfile(popped.tag)
        self.current = self._path[-1]

    def end_alone(self, tag: str) -> None:
        """Close the innermost element with this tag, leaving its descendants open."""
        self._path[self._unfile(tag)] = None

    def _unfile(self, tag: str) -> int:
        depths = self._depths[tag]
        if len(depths) == 1:
            del self._depths[tag]
        return depths.pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )


class ParsedPage:
    """A parsed page with its ``root`` element, ``title`` and embedded CSS ``styles``.

    All content is placed under an implied body, including head content, which is never rendered.
    """

    def __init__(self, html: str) -> None:
        self._body = Element("body")
        self.root = Element("html", children=[self._body])
        self.title: str | None = None
        self.styles: list[str] = []
        self._open = _OpenElementStack(self._body)
        for token in tokenize_html(html, self._foreign_depth):
            if isinstance(token, str):
                self._add_text(token)
            elif token.is_end:
                self._end_tag(token.name)
            else:
                self._start_tag(token)

    def _start_tag(self, token: Tag) -> None:
        tag = token.name
        if tag in ("html", "body"):
            element = self.root if tag == "html" else self._body
            for name, value in token.attributes.items():
                element.attributes.setdefault(name, value)
            return
        if (
            tag == "head"
            or tag in _TABLE_PART_TAGS
            and not self._make_room_in_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._open.end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._open.end(_FOREIGN_TAGS, _HTML_INTEGRATION_POINTS)
            self._open.end(("p",), _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self._open.current.tag in HEADING_TAGS:
            self._open.end_current()
        self._open.start(Element(tag, token.attributes))
        if token.closes_itself and self._foreign_depth():
            self._open.end((tag,), _DEFAULT_SCOPE)

    def _end_tag(self, tag: str) -> None:
        if tag in ("body", "head", "html"):
            return
        if tag == self._open.current.tag:
            self._open.end_current()
        elif tag == "br":
            self._open.start(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._open.end((tag,), () if tag == "template" else _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE:
            if (
                not self._open.end(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), _DEFAULT_SCOPE
                )
                and tag == "p"
            ):
                self._open.current.children.append(Element("p"))
        elif not self._open.end((tag,), _INLINE_SCOPE) and self._open.depth_of(
            (tag,), _DEFAULT_SCOPE
        ):
            # Misnested tags: closing an inline element inside a block leaves the block open.
            self._open.end_alone(tag)

    def _add_text(self, text: str) -> None:
        if not text:
            return
        parent = self._open.current
        if parent.tag == "style" and not self._open.depth_of(("template",)):
            if parent.attributes.get("media", "all") in ("all", "screen"):
                self.styles.append(text)
        elif parent.tag == "title" and self.title is None and not self._foreign_depth():
            self.title = " ".join(text.split())
        parent.children.append(text)

    def _foreign_depth(self) -> int:
        return self._open.depth_of(_FOREIGN_TAGS, _HTML_INTEGRATION_POINTS)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements that cannot contain this table tag and insert its implied parents.

        Returns ``False`` if no table is open.
        """
        table_depth = self._open.depth_of(("table",), ("template",))
        if not table_depth:
            return False
        needs_group = tag in CELL_TAGS or tag == "tr"
        row_depth = tag in CELL_TAGS and self._open.depth_of(("tr",), _TABLE_SCOPE)
        group_depth = needs_group and self._open.depth_of(ROW_GROUP_TAGS, _TABLE_SCOPE)
        self._open.end_from((row_depth or group_depth or table_depth) + 1)
        if needs_group and not group_depth:
            self._open.start(Element("tbody"))
        if tag in CELL_TAGS and not row_depth:
            self._open.start(Element("tr"))
        return True
