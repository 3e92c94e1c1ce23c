"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
import re
from itertools import zip_longest

import pytest

from forumlake.llm import jobs
from forumlake.llm.html_tables import MAX_CELL_WIDTH, PAGE_WIDTH
from forumlake.llm.html_text import extract_text, render_page
from tests.llm.support import with_extra_columns
from tests.support import create_df, collect_sorted_rows

LAYOUT_CASES = {
    "<h1>Head</h1><p>One  <b>two</b>\n three<p>Four<br>five": "Head\n\nOne two three\n\nFour\nfive",
    "<div>a</div><div><div>b</div></div>c<i>d</i> <i> e</i>": "a\nb\ncd e",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng"
    ),
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z</ol></ol>": (
        "z. x\naa. y\n    MCMXCIV. z"
    ),
    "<ol reversed><li>a<li hidden>b<li>c</ol>": "2. a\n1. c",
    "<ol type=i start=0><li>a<li>b<li type=A>c</ol>": "0. a\ni. b\nB. c",
    "<style>ul{list-style: none inside}ol{list-style-type:upper-alpha}</style>"
    "<ul><li>a<ol><li>b</ol></ul>": "a\nA. b",
    "<style>.sum{text-align:right}</style><table><tr><td>total<tr><td class=sum>7</table>": (
        "total\n    7"
    ),
    "<table><thead><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": (
        "a  b\n   c\nd  e"
    ),
    "<dl><dt>term<dd>sense<dt>other</dl><blockquote>said</blockquote>": (
        "term\n  sense\nother\n\n  said"
    ),
    "<pre>\n  two\n\n   three</pre>x": "  two\n\n   three\n\nx",
    "<table><caption>Fruit<tr><th>Name<th>Count<tr><td>fig<td align=right>7</table>": (
        "Fruit\nName  Count\nfig       7"
    ),
    "<table><td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>long cell<td>d</table>": (
        "a  b   c\n   bb\n   long cell  d"
    ),
    "<table><tr><td>漢字<td>x<tr><td>abc<td>y</table>": "漢字  x\nabc   y",
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>d</table></table>": "stray\na  b  c\n   d",
    "<td>no<td> table": "no table",
    "<b>bold<p>still</b> on</p>": "bold\n\nstill on",
    "&lt;a&gt; &amp &copy;&nbsp;&nbsp;x &#65;&#0000000000066; 1 < 2": "<a> & ©  x AB 1 < 2",
    "<textarea>\nif a<b then c &amp; </d></TEXTAREA >e": "if a<b then c & </d>\ne",
    "<xmp><b>a</b>  &amp;</xmp><plaintext></plaintext><p>": "<b>a</b>  &amp;\n</plaintext><p>",
    "<svg><text><![CDATA[a<b>c]]></text><text>d</text></svg><![CDATA[no]]>": "a<b>c\nd",
    "<i style=display:table-cell>a</i> <i style=display:table-cell>b</i>c": "a  b\nc",
    "<style>p{display:table-row}i{display:table-cell}</style>"
    "<p><i>long</i><i>b</i><p><i>c</i><i>d</i>": "long  b\nc     d",
    "<p style=white-space:pre-line>a   b \n   c": "a b\nc",
    "<a title='1 > 0' href=x=y/>a</a><!-->b<!-- c --!>d<?e?><p class='cut": "abd",
    "<table><td colspan=500>a<td>b<tr><td colspan=499>c<td>d<td>e</table>": "a     b\nc  d  e",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p{}</style><meta>yes",
    '<script>let no = "</p>";</script>yes<!-- no --><![if no]><template><p>no</template>',
    "<p hidden>no<p>yes",
    '<div style="DISPLAY : none !important"><p>no</div>yes',
    '<div style="visibility:hidden">no<b style="visibility: visible">yes</b></div>',
    "<p class='a b'>no<p id=c>no<p class=d>yes<style>.b,#c{display:none}"
    "@media print{.d{display:none}}/* .d{display:none} */</style>",
    "<details><summary>yes</summary>no</details><dialog>no</dialog>",
    "<svg><title>no</title><defs/><text>yes</text></svg><noscript>no</noscript>",
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>",
    "<style>.tab.on{display:block}.tab{display:none}</style><p class=tab>no<p class='tab on'>yes",
    "<style>.a{display:none}.b{display:block}</style><p class='b a'>yes<p class=a>no",
    "<style>NAV b{display:none}</style><nav><i><b>no</b></i></nav><b>yes</b>",
    "<style>p > b, p>i u{display:none}</style><p><b>no</b><i><i><u>no</u><b>yes</b>",
    "<style>[data-state='shut'], *[inert]{display:none}</style>"
    "<p data-state=shut>no<p inert>no<p data-state=open>yes",
    "<style>b{display:none ! important}i{display:none}</style>"
    "<b style=display:inline>no</b><i style=display:inline>yes</i>",
    "<style>p:hover, p::after, b + p, > p, :is(a, p, b) i, {display:none}</style><p>yes",
    "<script><!-- write('<script>no</script>'); no --></script>yes<script><!-- no </script>",
    "<style>body > p, tbody td{display:none}</style><p>no<table><td>no</table><div><p>yes",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_page(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_only_visible_text_is_rendered(html):
    assert render_page(html)[1] == "yes"


@pytest.mark.parametrize("unclosed", [150, 5000])
def test_unclosed_inline_tags_do_not_affect_output(unclosed):
    for html in [
        *LAYOUT_CASES,
        *(case for case in HIDDEN_CONTENT_CASES if "body >" not in case),
    ]:
        assert render_page("<font>" * unclosed + html) == render_page(html)


@pytest.mark.parametrize(
    "html", ["<html hidden><p>no", "<p>no<body style=display:none>"]
)
def test_hidden_page_renders_empty_text(html):
    assert render_page(html)[1] == ""


def test_repeated_body_tags_only_add_attributes():
    body_tags = "".join(f"<body a{i} style=display:none>" for i in range(50_000))
    assert render_page(f"<body style=display:block>yes{body_tags}")[1] == "yes"


def generate_html(
    rng: random.Random, depth: int, in_list=False, inline=False
) -> tuple[str, list]:
    """Recursively generate random HTML and its expected fragments (strings and newline counts)."""
    html, fragments = "", []
    node_types = [
        "text",
        "b",
        "hidden",
        *([] if inline else ["p", "div", "ol", "blockquote", "table"]),
    ]

    def maybe_close(tag: str) -> str:
        return rng.choice([f"</{tag}>", ""])

    for node_type in rng.choices(
        node_types if depth else ["text"], k=rng.randint(1, 3)
    ):
        if node_type == "text":
            text = "".join(rng.choices(["a", "bc", "def", " ", "\n "], k=3))
            html = html + text
            fragments = [*fragments, text.replace("\n", " ")]
        elif node_type == "ol":
            items = [
                generate_html(rng, depth - 1, True) for _ in range(rng.randint(1, 3))
            ]
            html += f"<ol>{''.join('<li>' + item_html + maybe_close('li') for item_html, _ in items)}</ol>"
            lines = [
                line
                for i, item in enumerate(items, 1)
                for line in apply_hanging_indent(f"{i}. ", item[1])
            ]
            fragments += build_text_block(lines, 2 - in_list)
        elif node_type == "table":
            rows = [
                [generate_html(rng, depth - 1, in_list) for _ in range(2)]
                for _ in range(2)
            ]
            html_rows = [
                "".join(f"<td>{cell_html}{maybe_close('td')}" for cell_html, _ in row)
                for row in rows
            ]
            html += f"<table>{''.join('<tr>' + row_html + maybe_close('tr') for row_html in html_rows)}</table>"
            cells = [
                [render_lines(cell_fragments) for _, cell_fragments in row]
                for row in rows
            ]
            width = max(
                (len(line) + 2 for left, _ in cells for line in left), default=0
            )
            pairs = [pair for row in cells for pair in zip_longest(*row, fillvalue="")]
            fragments += build_text_block(
                [(left.ljust(width) + right).rstrip() for left, right in pairs], 2
            )
        else:
            inner_html, inner_fragments = generate_html(
                rng, depth - 1, in_list, inline or node_type == "p"
            )
            tag, attribute = (
                ("span", " hidden") if node_type == "hidden" else (node_type, "")
            )
            html += f"<{tag}{attribute}>{inner_html}</{tag}>"
            fragments += {
                "b": inner_fragments,
                "hidden": [],
                "p": [2, *inner_fragments, 2],
                "div": [1, *inner_fragments, 1],
                "blockquote": build_text_block(
                    apply_hanging_indent("  ", inner_fragments), 2
                ),
            }[node_type]
    return html, fragments


def apply_hanging_indent(marker: str, fragments: list) -> list[str]:
    lines = enumerate(render_lines(fragments))
    return [line and (" " * len(marker) if i else marker) + line for i, line in lines]


def build_text_block(lines: list[str], newlines: int) -> list:
    return [newlines, "\n".join(lines).replace(" ", "_"), newlines]


def render_lines(fragments: list) -> list[str]:
    text = re.sub(
        " +",
        " ",
        "".join(
            fragment if isinstance(fragment, str) else chr(fragment)
            for fragment in fragments
        ),
    )
    text = re.sub(
        " ?[\1\2][ \1\2]*",
        lambda match: "\n" * (1 + ("\2" in match[0])),
        text.strip(" \1\2"),
    )
    return text.replace("_", " ").splitlines()


def test_random_html_matches_reference_renderer():
    for seed in range(1500):
        html, fragments = generate_html(random.Random(seed), depth=seed % 5)
        assert render_page(html)[1] == "\n".join(render_lines(fragments)), html


@pytest.mark.parametrize(
    "wide", ["x" * 100, "x" * 500, "some words " * 300, "漢字" * 200]
)
def test_wide_cell_preserves_column_alignment(wide):
    lines = render_page(f"<table><tr><td>{wide}<td>1<tr><td>y<td>2<tr><td>y<td>{wide}")[
        1
    ].split("\n")
    first_row = lines[0].replace("漢字", "....")
    second_row = lines[-2]
    assert (
        first_row.index("1")
        == second_row.index("2")
        <= max(MAX_CELL_WIDTH, wide.count("x")) + 2
    )
    assert "".join("".join(lines[:-2]).replace("1", "").split()) == "".join(
        wide.split()
    )
    assert lines[-1].endswith(f" {wide.strip()}")


def test_wraps_table_wider_than_page():
    rows = ["".join(f"<td>{name}{i}" for i in range(900)) for name in ("top", "b")]
    sections = render_page(f"<table><tr>{rows[0]}<tr>{rows[1]}")[1].split("\n\n")
    column_indices = []
    for top, bottom in (section.split("\n") for section in sections):
        cells = [(match.start(), match[1]) for match in re.finditer(r"top(\d+)", top)]
        assert cells == [
            (match.start(), match[1]) for match in re.finditer(r"b(\d+)", bottom)
        ]
        assert cells[-1][0] <= PAGE_WIDTH
        column_indices += [int(index) for _, index in cells]
    assert column_indices == list(range(900))


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>x<td>", "<blockquote>"]
)
def test_deep_nesting_preserves_visibility_and_word_boundaries(opening):
    page = "<div hidden><p>no</div><template><p>no</template><table><td>alpha<td>beta</table>"
    words = render_page(opening * 5000 + page)[1].split()
    assert [word for word in words if word not in "*x"] == ["alpha", "beta"]


def test_tag_soup_renders_each_word_exactly_once():
    tag_names = "p div b a ul ol li dl dd table tr td th tbody caption pre h1 h2 br select option body"
    tags = [f"<{slash}{name}>" for name in tag_names.split() for slash in ("", "", "/")]
    rng = random.Random(0)
    for _ in range(300):
        words = [f"w{i}" for i in range(40)]
        html = "".join(f"{rng.choice(tags)} {word} " for word in words)
        assert sorted(
            token for token in render_page(html)[1].split() if token[0] == "w"
        ) == sorted(words)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_deep_nesting_does_not_drop_text(opening):
    assert render_page(f"{opening} x " * 3000)[1].count("x") == 3000


def test_long_selector_on_deeply_nested_page_does_not_backtrack():
    assert (
        render_page(f"<style>p {'div ' * 60}{{display:none}}</style>{'<div>' * 140}x")[
            1
        ]
        == "x"
    )


def test_replaces_oversized_numeric_character_reference():
    assert render_page(f"a&#{'9' * 5000};b")[1] == "a\ufffdb"


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    page = "<title> A\ntitle </title><p>text"
    rows = [
        (None, page),
        *[(1, page)] * 2,
        (2, None),
        (3, ""),
        (4, "<p>line" * 100_000),
    ]
    pages_df = with_extra_columns(
        create_df(spark, "page_id bigint, html string", rows), "text"
    )
    assert collect_sorted_rows(extract_text(pages_df), "page_id", "title", "text") == [
        (None, "A title", "text"),
        *[(1, "A title", "text")] * 2,
        (2, None, ""),
        (3, None, ""),
        (4, None, "\n\n".join(["line"] * 100_000)),
    ]
    assert extract_text(pages_df.limit(0)).count() == 0


def test_job_extracts_text_without_scripts_for_every_page(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_sorted_rows(
            jobs.html_extraction(spark, sample_dir), "text"
        )
    ]
    assert len(texts) == jobs.read_table(spark, sample_dir, "pages").count()
    assert all(text and "<script" not in text for text in texts)
