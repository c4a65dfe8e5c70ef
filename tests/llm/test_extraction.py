"""Tests for main text extraction. All pages here, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import math
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import queries
from pitchlake.llm.dom import Node
from pitchlake.llm.extraction import (
    composite_density,
    extract_main_text,
    main_text,
    score_nodes,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_pages_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import read_rows, collect_tuples

FIRST = random_text(1, 80)
SECOND = random_text(2, 60)
OTHER = random_text(3, 12)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(i, 3)}</a></li>' for i in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><b>Reader</b><p>{random_text(i, 90)}</p></article>" for i in range(9)
)
NON_SEMANTIC_COMMENTS_HTML = COMMENTS_HTML.replace("article", "div")
ANONYMOUS_COMMENTS_HTML = NON_SEMANTIC_COMMENTS_HTML.replace("<b>Reader</b>", "")
BODY = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
POST = ARTICLE_HTML.replace("h1", "h2")
HTML_FRAGMENTS = [
    *"<p> </p> </a> <div> </div> <td> <h1> <li> <nav> < <! <!-- & &# x".split(),
    "<a href=x>",
    "\n",
]

LAYOUTS = {
    "unmarked": f"<div>{LINK_LIST_HTML}</div><div>{OTHER}</div><div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div></div><p>{OTHER}",
    "unmarked comments": f"<div><div>{ARTICLE_HTML}</div><div>{NON_SEMANTIC_COMMENTS_HTML}</div></div>",
    "unmarked comments, small title": f"<div>{LINK_LIST_HTML}</div><div>{POST}</div><div>{NON_SEMANTIC_COMMENTS_HTML}</div>",
    "unmarked comments beside the text": f"<div>{POST}{NON_SEMANTIC_COMMENTS_HTML}</div>",
    "unmarked comments in the body": f"{POST}<div>{NON_SEMANTIC_COMMENTS_HTML}</div>",
    "unsigned comments": f"<div>{POST}</div><div><h3>Responses</h3>{ANONYMOUS_COMMENTS_HTML}</div>",
    "comments in the article": f"<article>{POST}<section>{COMMENTS_HTML}</section></article>",
    "one long comment": f'<div>{POST}</div><div id="comments"><h2>Comments</h2><p>{random_text(9, 900)}</p></div>',
    "topic class": f'<nav>{LINK_LIST_HTML}</nav><article class="post tag-social">{POST}</article><p>{OTHER}',
    "furniture class": f'<article class="post sponsored">{POST}</article><footer>{random_text(9, 900)}</footer>',
    "layout class": f'<header><h1>Site</h1></header><div class="layout with-sidebar"><article>{POST}</article></div>',
    "misnamed wrapper": f'<header><h1>Site</h1></header><div class="sidebar-left"><div>{POST}</div></div>',
    "page in a form": f"<form><div>{LINK_LIST_HTML}</div><div>{POST}</div><button>Send</button></form><p>{OTHER}",
    "state class": f'<h1>Title</h1><article class="post has-comments">{BODY}</article>',
    "anchors": f"""<article><h2 id="market-share">Title</h2><p>{FIRST}</p>
        <section id="related-work"><h3>Yes.</h3><p>{SECOND}</p></section></article>""",
    "own small header": f"<article><header><h2>Title</h2></header>{BODY}</article>",
    "header of a post": f'<nav>{LINK_LIST_HTML}</nav><div><div class="entry-header"><h2>Title</h2></div><div>{BODY}</div></div>',
    "logo": f'<div id="logo"><h1>Site</h1></div><article>{POST}</article>',
    "unmarked logo": f"<div><h1>Site</h1></div><div>{POST}</div>",
    "uneven parts": f"<div><h1>Title</h1><div><p>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div><p>{OTHER}",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>{OTHER}</table>",
    "marked": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{OTHER}</footer>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="readerComments">{COMMENTS_HTML}</section>',
    "furniture inside": f"""<article>{ARTICLE_HTML}<aside>{OTHER}</aside><div class="ad-slot">{OTHER}</div>
        <form><label>{OTHER}</label></form><p hidden>x</p><p style="display: none">x</p><div>{LINK_LIST_HTML}</div>
        <div role="dialog">{OTHER}</div><script>if (a < b) write("</p>x")</script><!-- <p>x</p> --></article>""",
    "wrapper": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{OTHER}</div></div></form>',
    "own header": f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>Yes.<p>{SECOND}</div></article>",
    "split": f"<div>{LINK_LIST_HTML}</div><h1>Title</h1><div><p>{FIRST}<p>Yes.</div><div>{LINK_LIST_HTML}</div><div><p>{SECOND}</div>",
    "line breaks": f"<div>{LINK_LIST_HTML}</div><div>Title<br><b>{FIRST}<br><br>Yes.<br/>{SECOND}",
    "bare": f"<html><head><title>Site</title><style>p {{}}</style><body>{ARTICLE_HTML}<p class='cut",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n{FIRST}\nYes.\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t b<i>c</i> <a href=x>d</a>&nbsp;</p><p> </p><p>e", "a bc d\ne"),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; &bogus; 1 < 2",
            "<p> &amp; ééé &bogus; 1 < 2",
        ),
        (
            "<p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table></span></div>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a<![if x]>b<![bogus[c]]>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;",
            "ab\ufffdA",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>bye</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<pre>a <span class=comment>b</span></pre>", "a b"),
    ],
    ids=[
        "white space",
        "references",
        "implied ends",
        "oddities",
        "only furniture",
        "deep",
        "code",
    ],
)
def test_converts_markup_to_plain_text(markup, text):
    assert main_text(markup) == text


def test_composite_density_matches_published_formula():
    node = Node("div", {}, None)
    node.chars, node.tags, node.link_chars, node.link_tags = 100, 4, 20, 2
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2) / math.log(base)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Title</h1><p>{FIRST}</p>{f'<section><h2>Part</h2><p>{SECOND}</p></section>' * 4}</div>",
        f"<div><h2>Title</h2><p>{OTHER}</p>{f'<section><h2>Part</h2><p>{FIRST}<p>{SECOND}</section>' * 2}</div>",
        f"<article>{ARTICLE_HTML}{NON_SEMANTIC_COMMENTS_HTML}</article>",
        f"<div>{ARTICLE_HTML}<div>{NON_SEMANTIC_COMMENTS_HTML}</div><p>{OTHER}</p></div>",
        f"<div>{ARTICLE_HTML}<ul>{f'<li><b>Term</b> {OTHER}</li>' * 5}</ul></div>",
        f"<div><h1>Title</h1>{NON_SEMANTIC_COMMENTS_HTML}</div>",
    ],
    ids=[
        "sections",
        "small titles",
        "questions",
        "steps inside",
        "closing list",
        "nothing but posts",
    ],
)
def test_repeated_content_blocks_are_not_treated_as_comments(page):
    assert main_text(page).split() == re.sub("<[^>]*>", " ", page).split()


def random_tree(rng: Random, depth: int) -> tuple[str, list]:
    """Generate a random DOM subtree without semantic markup, as a `(tag, children)` tuple."""
    tag = rng.choice(["p", "p", "ul"] + ["div"] * depth)
    if tag == "ul":
        return "ul", [
            ("li", [("a", [random_text(rng.random(), 2)])])
            for _ in range(rng.randint(1, 6))
        ]
    if tag == "p":
        return "p", [
            random_text(rng.random(), rng.randint(25, 120)),
            *[("a", ["link"])] * rng.randint(0, 1),
        ]
    return "div", [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]


def markup(node: tuple | str) -> str:
    return (
        node
        if isinstance(node, str)
        else f"<{node[0]} href=x>{''.join(map(markup, node[1]))}</{node[0]}>"
    )


class ReferenceNode:
    """Recursive reference implementation of the extractor, for pages without semantic tags or class/id hints."""

    def __init__(self, tree: tuple | str, ancestors: tuple = ()):
        self.tag, subtrees = ("", []) if isinstance(tree, str) else tree
        self.path = (self, *ancestors)
        self.children = [ReferenceNode(child, self.path) for child in subtrees]
        self.all = [self, *(node for child in self.children for node in child.all)]
        self.text = "".join(child.text for child in self.children) if self.tag else tree
        self.linked = sum(
            len(node.text)
            for node in self.all
            if not node.tag and node.path[1].tag == "a"
        )

    def density(self) -> float:
        chars = len(self.text)
        body = self.path[-1]
        tags = [node.tag for node in self.all[1:] if node.tag]
        link_chars = self.linked or 1
        n_tags = len(tags) or 1
        n_links = tags.count("a") or 1
        base = math.log(
            chars / (chars - self.linked or 1) * link_chars
            + body.linked / len(body.text) * chars
            + math.e
        )
        return chars / n_tags * math.log(chars / link_chars * n_tags / n_links, base)

    def density_sum(self) -> float:
        return sum(child.density() for child in self.children)

    def densest(self) -> ReferenceNode:
        return max(
            [*(child.densest() for child in self.children if child.tag), self],
            key=ReferenceNode.density_sum,
        )

    def part(self) -> ReferenceNode:
        return next(node for node in self.densest().path if node.tag in ("div", "body"))

    def lines(
        self, content_nodes: list, threshold: float, in_content: bool = False
    ) -> list[str]:
        is_link_list = (
            self.tag in ("div", "ul")
            and self.density() < threshold
            and 2 * self.linked > len(self.text)
        )
        in_content = self in content_nodes or in_content and not is_link_list
        if self.tag in ("p", "li"):
            return [self.text] * in_content
        return [
            line
            for child in self.children
            for line in child.lines(content_nodes, threshold, in_content)
        ]

    def main_text(self) -> str:
        best = self.part()
        threshold = min(node.density() for node in best.path)
        content_nodes = [best]
        for sibling in (
            child
            for ancestor in best.path[1:]
            for child in ancestor.children
            if child not in best.path
        ):
            if (
                sibling.density() >= threshold
                and 2 * sibling.densest().density_sum() > best.densest().density_sum()
            ):
                content_nodes.append(
                    sibling if sibling.part() in best.path else sibling.part()
                )
        return "\n".join(self.lines(content_nodes, threshold))


def test_generated_pages_match_recursive_reference():
    for rng in map(Random, range(300)):
        subtrees = [random_tree(rng, 3) for _ in range(3)]
        page, reference = "".join(map(markup, subtrees)), ReferenceNode(
            ("body", subtrees)
        )
        nodes = score_nodes(page)
        assert [node.density for node in nodes] == pytest.approx(
            [node.density() for node in reference.all]
        )
        assert [node.score for node in nodes] == pytest.approx(
            [node.density_sum() for node in reference.all]
        )
        assert main_text(page) == reference.main_text()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in main_text("".join(fragments)).splitlines()
    )


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def expected_article_text(page: str | None) -> str:
        inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = (
        (row["page_id"], row["url"], expected_article_text(row["html"]))
        for row in read_rows(corpus_dir, "pages")
    )
    assert collect_tuples(queries.main_texts(spark, corpus_dir), "*") == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_handles_edge_case_rows(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS text", "'' AS n_chars")
    result_df = extract_main_text(pages_df)
    expected = [(page_id, (text or "").strip()) for page_id, text in EDGE_CASE_ROWS]
    assert collect_tuples(result_df, "page_id", "text", "n_chars") == sort_rows(
        (*row, len(row[1])) for row in expected
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
