"""Support for the subset of a page's own CSS that controls text visibility and layout.

Elements are matched by their *selector keys* (``marks``): the tag, ``#id``, each ``.class``, and
each ``[attribute]`` with and without its value. Compound selectors and the child and descendant
combinators are supported. Other selectors and conditional group rules like ``@media`` are ignored.

A selector is a chain of compound selectors, or *steps*. Each element passes the steps matched by it
and its ancestors down to its children, so matching never walks back up the tree, at any depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from forumlake.llm.html_tree import Element

_SUPPORTED_PROPERTIES = frozenset(
    "display list-style list-style-type text-align visibility white-space".split()
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR_PART = re.compile(
    r"(?P<tag>\*|[\w-]+)|(?P<id>#[\w-]+)|(?P<name>\.[\w-]+|\[[\w-]+(?:=[^][]*)?\])"
    r"|(?P<child>\s*>\s*)|(?P<descendant>\s+)|."
)


class _Declarations(NamedTuple):
    usual: dict[str, str]
    important: dict[str, str]


class SelectorMatchState(NamedTuple):
    """Ids of the steps matched by an element (``own``), and by it or any ancestor (``so_far``)."""

    own: frozenset[int] = frozenset()
    so_far: frozenset[int] = frozenset()


class _CompoundSelector(NamedTuple):
    """A step that requires ``marks`` on an element and step ``before`` on a parent or ancestor."""

    marks: frozenset[str]
    is_child: bool
    before: int | None = None

    def follows(self, parent_state: SelectorMatchState) -> bool:
        matched_ids = parent_state.own if self.is_child else parent_state.so_far
        return self.before is None or self.before in matched_ids


class _Rule(NamedTuple):
    """A selector and its declarations. Rules with higher ``precedence`` override lower ones."""

    precedence: tuple[int, ...]
    steps: list[_CompoundSelector]
    declared: _Declarations


class StyleSheet:
    """The CSS rules of a page, with each step indexed by one of its required selector keys."""

    def __init__(self, text: str) -> None:
        step_ids: dict[_CompoundSelector, int] = {}
        self._rules_ending: dict[int, list[_Rule]] = {}
        for rule in _rules(text):
            last_id = None
            for step in rule.steps:
                last_id = step_ids.setdefault(
                    step._replace(before=last_id), len(step_ids)
                )
            self._rules_ending.setdefault(last_id, []).append(rule)
        self._steps: dict[str, list[tuple[_CompoundSelector, int]]] = {}
        for step, step_id in step_ids.items():
            self._steps.setdefault(min(step.marks - {"*"}, default="*"), []).append(
                (step, step_id)
            )

    def advance(
        self, element: Element, parent_state: SelectorMatchState
    ) -> SelectorMatchState:
        """Compute an element's match state from that of its parent."""
        if not self._steps:
            return parent_state
        keys = _get_selector_keys(element)
        matched_ids = frozenset(
            step_id
            for key in keys
            for step, step_id in self._steps.get(key, ())
            if step.marks <= keys and step.follows(parent_state)
        )
        return SelectorMatchState(
            matched_ids,
            (
                parent_state.so_far
                if matched_ids <= parent_state.so_far
                else parent_state.so_far | matched_ids
            ),
        )

    def properties(
        self, state: SelectorMatchState, inline_style: str | None
    ) -> dict[str, str]:
        """Resolve an element's properties by cascading its matched rules and inline style."""
        if not state.own and not inline_style:
            return {}
        rules = [
            rule
            for step_id in state.own
            for rule in self._rules_ending.get(step_id, ())
        ]
        layers = [
            rule.declared for rule in sorted(rules, key=lambda rule: rule.precedence)
        ]
        if inline_style:
            layers.append(_parse_declarations(inline_style))
        properties: dict[str, str] = {}
        for declarations in [layer.usual for layer in layers] + [
            layer.important for layer in layers
        ]:
            properties.update(declarations)
        return properties


def _get_selector_keys(element: Element) -> set[str]:
    attributes = element.attributes
    keys = {"*", element.tag, f"#{attributes.get('id', '')}"}
    keys.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        keys.update((f"[{name}]", f"[{name}={value}]"))
    return keys


def _rules(css: str) -> Iterator[_Rule]:
    for position, (selectors, body) in enumerate(_iter_top_level_rules(css)):
        if any(declarations := _parse_declarations(body)):
            yield from filter(
                None,
                (
                    _parse_rule(selector, position, declarations)
                    for selector in selectors.split(",")
                ),
            )


def _iter_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each top-level rule."""
    tokens = re.split(r"([{}])", _COMMENT.sub("", css))
    selector_stack: list[str] = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            # Strip pseudo-class arguments so their commas are not treated as selector separators.
            selector_stack.append(re.sub(r"\([^()]*\)", "()", text.rpartition(";")[2]))
        elif (
            selector_stack
            and (selectors := selector_stack.pop())
            and not selector_stack
        ):
            yield selectors, text


def _parse_rule(
    selector: str, position: int, declarations: _Declarations
) -> _Rule | None:
    steps = [_CompoundSelector(frozenset(), False)]
    specificity = {"id": 0, "name": 0, "tag": 0}
    for part in _SELECTOR_PART.finditer(selector.strip()):
        kind = part.lastgroup
        key = part[0].replace('"', "").replace("'", "")
        if kind is None:
            return None
        if kind in specificity:
            keys = steps[-1].marks | {key.lower() if kind == "tag" else key}
            steps[-1] = steps[-1]._replace(marks=keys)
            specificity[kind] += key != "*"
        else:
            steps.append(_CompoundSelector(frozenset(), kind == "child"))
    is_valid = all(step.marks for step in steps)
    return (
        _Rule((*specificity.values(), position), steps, declarations)
        if is_valid
        else None
    )


def _parse_declarations(text: str) -> _Declarations:
    declarations = _Declarations({}, {})
    for part in _COMMENT.sub("", text).lower().split(";"):
        name, _, value = map(str.strip, part.partition(":"))
        value, is_important, _ = map(str.strip, value.partition("!"))
        if name in _SUPPORTED_PROPERTIES and value:
            layer = declarations.important if is_important else declarations.usual
            layer[name.removesuffix("-type")] = value
    return declarations
