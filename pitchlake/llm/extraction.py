"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). Each visible node gets a
density: its characters per tag, penalized for links. The node with the largest sum of child densities is taken to
contain the article. The minimum density on its path to the body is the threshold used to find additional article
content and to drop link lists within it. Density alone cannot distinguish an article from other prose, so the sum is
weighted down where the markup suggests comments or other boilerplate, and weighted up under a title.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.dom import CONTAINER_TAGS, HEADING_RANKS, Node, parse_html
from pitchlake.llm.furniture import BoilerplateSignal, is_header, mark_boilerplate

# Elements whose content is not rendered as text.
_HIDDEN_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas video audio button select textarea".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Density sum multipliers for nodes inside <article>, <main> or a titled element, and inside suspected boilerplate.
_CONTENT_MARKUP_WEIGHT = 4
_BOILERPLATE_WEIGHTS = {
    BoilerplateSignal.NONE: 1,
    BoilerplateSignal.HINTED: 0.5,
    BoilerplateSignal.NAMED: 0.03,
    BoilerplateSignal.COMMENT: 0.03,
    BoilerplateSignal.DECLARED: 0.001,
}

# The fraction of the best score that another subtree must exceed to count as article content.
_EXTRA_CONTENT_RATIO = 0.5

# If suspected boilerplate has the best score, it is kept only if it has a heading or at least this many characters.
_MIN_ARTICLE_CHARS = 200


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from the full `html` and its length `n_chars`, overwriting existing columns.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is tolerated, and there is no
    limit on page length or nesting depth. Rows are processed independently without a shuffle, so duplicate rows and
    null ids pass through, and empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    return pages.withColumn("text", main_text_udf(sanitize_text("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line.

    Character references are decoded and whitespace is collapsed. Ties between subtrees go to the earliest one.
    """
    nodes = score_nodes(html)
    best_in_subtree = _find_best_in_subtrees(nodes)
    best_node = best_in_subtree[nodes[0]]
    container = _expand_to_container(best_node)
    best_path = set(_path(best_node))
    if _is_boilerplate_only(best_node, container):
        return ""
    threshold = min(node.density for node in _path(container))
    content_roots = {
        container,
        *_find_extra_content(nodes, container, best_in_subtree, threshold),
    }

    included: set[Node] = set()
    for node in nodes:
        if (
            node in content_roots
            or node.parent in included
            and (node in best_path or not _should_exclude(node, best_node, threshold))
        ):
            included.add(node)
    text_nodes = [node for node in nodes if node.text and node in included]
    blocks = groupby(
        [*_find_preceding_title(text_nodes, nodes, container), *text_nodes],
        lambda node: node.line,
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join("".join(node.text for node in block).split())
                for _, block in blocks
            ),
        )
    )


def score_nodes(html: str) -> list[Node]:
    """Return the visible nodes in document order, with `density`, `density_sum` and the weighted sum `score` set."""
    nodes = _filter_visible(parse_html(html))
    _compute_node_stats(nodes)
    mark_boilerplate(nodes)
    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, link_ratio)
        if parent := node.parent:
            parent.density_sum += (
                node.density if node.doubt < BoilerplateSignal.NAMED else 0
            )
            if node.tag:
                node.is_marked = (
                    parent.is_marked or node.in_article or node.title_rank > 0
                )
                node.worst_doubt = max(node.doubt, parent.worst_doubt)
    for node in nodes:
        if node.tag:
            node.score = (
                node.density_sum
                * _BOILERPLATE_WEIGHTS[node.worst_doubt]
                * _CONTENT_MARKUP_WEIGHT**node.is_marked
            )
    return nodes


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and zero for link-only content."""
    if not node.chars:
        return 0.0
    tags = node.tags or 1
    link_tags = node.link_tags or 1
    link_chars = node.link_chars or 1
    link_penalty = node.chars / (node.chars - node.link_chars or 1) * link_chars
    base = math.log(link_penalty + page_link_ratio * node.chars + math.e)
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _filter_visible(nodes: list[Node]) -> list[Node]:
    visible = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in visible and not (node.tag and _is_hidden(node)):
            visible[node] = None
    return list(visible)


def _is_hidden(node: Node) -> bool:
    style = node.attributes.get("style")
    return (
        node.tag in _HIDDEN_TAGS
        or "hidden" in node.attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def _compute_node_stats(nodes: list[Node]) -> None:
    """Aggregate character and tag counts, line ranges, heading ranks and paragraph counts bottom-up."""
    for node in nodes[:0:-1]:
        parent = node.parent
        if node.tag:
            rank = HEADING_RANKS.get(node.tag, 0) if node.chars else 0
            node.heading_rank, node.has_main = (
                max(node.heading_rank, rank),
                node.has_main or node.tag == "main",
            )
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.heading_rank, parent.first_tag = (
                max(parent.heading_rank, node.heading_rank),
                node.tag,
            )
            parent.has_main |= node.has_main
            if rank >= HEADING_RANKS["h2"] and parent.parent:
                parent.title_rank = max(parent.title_rank, rank)
            elif node.tag == "p" and node.chars:
                parent.paragraphs += 1
                parent.last_paragraph_line = max(
                    parent.last_paragraph_line, node.last_line
                )
        else:
            node.chars, node.first_line, node.last_line = (
                len(node.text.strip()),
                node.line,
                node.line,
            )
            node.link_chars = node.chars * node.in_link
        if node.chars:
            parent.first_line, parent.last_line = node.first_line, max(
                parent.last_line, node.last_line
            )
            parent.chars += node.chars
            parent.link_chars += node.link_chars


def _path(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_best_in_subtrees(nodes: list[Node]) -> dict[Node, Node]:
    """Map each element to the highest-scoring element in its subtree."""
    best_in_subtree = {node: node for node in nodes if node.tag}
    for node in nodes[:0:-1]:
        if (
            node.tag
            and best_in_subtree[node].score >= best_in_subtree[node.parent].score
        ):
            best_in_subtree[node.parent] = best_in_subtree[node]
    return best_in_subtree


def _expand_to_container(node: Node) -> Node:
    """Expand a dense paragraph, list or section to its enclosing content container, or a comment to its thread."""
    if node.worst_doubt == BoilerplateSignal.COMMENT:
        node = [
            ancestor
            for ancestor in _path(node)
            if ancestor.doubt == BoilerplateSignal.COMMENT
        ][-1].parent
    containers = [
        ancestor for ancestor in _path(node) if ancestor.tag in CONTAINER_TAGS
    ]
    return max(
        containers,
        key=lambda container: (
            container.tag == "article",
            container.title_rank,
            _is_titled_container(container),
        ),
    )


def _is_titled_container(node: Node) -> bool:
    return node.title_rank > 0 and node.tag != "section"


def _is_boilerplate_only(best_node: Node, container: Node) -> bool:
    if best_node.worst_doubt == BoilerplateSignal.DECLARED:
        return (
            container.tag != "article"
            or container.worst_doubt != BoilerplateSignal.DECLARED
        )
    boilerplate_ancestors = [
        ancestor
        for ancestor in _path(best_node)
        if ancestor.doubt >= BoilerplateSignal.NAMED
    ]
    if (
        not boilerplate_ancestors
        or container.tag == "article"
        and container.worst_doubt >= BoilerplateSignal.NAMED
    ):
        return False
    return not (
        boilerplate_ancestors[0].heading_rank
        or boilerplate_ancestors[0].chars >= _MIN_ARTICLE_CHARS
    )


def _find_extra_content(
    nodes: list[Node],
    container: Node,
    best_in_subtree: dict[Node, Node],
    threshold: float,
) -> Iterator[Node]:
    """Yield additional article content from subtrees that branch off the container's path to the body.

    A subtree must meet the density threshold, and either be a matching sibling section or have a comparable score.
    """
    ancestors = set(_path(container.parent))
    for node in nodes:
        if (
            node.tag
            and node.parent in ancestors
            and node not in ancestors
            and node.density >= threshold
        ):
            if best_in_subtree[node].worst_doubt > max(
                container.worst_doubt, BoilerplateSignal.HINTED
            ):
                continue
            if node.parent is container.parent and _are_matching_sections(
                node, container
            ):
                yield node
            elif (
                best_in_subtree[node].score
                > _EXTRA_CONTENT_RATIO * best_in_subtree[container].score
            ):
                extra_container = _expand_to_container(best_in_subtree[node])
                yield node if extra_container in ancestors else extra_container


def _are_matching_sections(node: Node, other: Node) -> bool:
    """Return whether both nodes look like sections of the same article, based on their tag and class."""
    signature = node.tag, node.attributes.get("class")
    is_section_like = node.tag == "section" or node.tag == "div" and all(signature)
    return is_section_like and signature == (other.tag, other.attributes.get("class"))


def _should_exclude(node: Node, best_node: Node, threshold: float) -> bool:
    """Return whether a node inside the article is lower-scoring boilerplate or a link list."""
    if node.doubt >= BoilerplateSignal.NAMED:
        return not node.doubt == best_node.worst_doubt == BoilerplateSignal.COMMENT
    is_list_like = (
        node.tag in CONTAINER_TAGS
        and node.tag != "td"
        or node.tag in ("ul", "ol", "table")
    )
    is_likely_boilerplate = node.doubt == BoilerplateSignal.HINTED and not (
        node.heading_rank or node.paragraphs
    )
    return (
        is_list_like
        and node.density < threshold
        and (is_likely_boilerplate or 2 * node.link_chars > node.chars)
    )


def _find_preceding_title(
    text_nodes: list[Node], nodes: list[Node], container: Node
) -> list[Node]:
    """Return the text nodes of the last h1 or h2 before the content.

    The result is empty if that heading is the site's title or the content already has its own.
    """
    if not (first_text := next((node for node in text_nodes if node.chars), None)):
        return []
    preceding = nodes[: nodes.index(first_text)]
    titles = [
        node
        for node in preceding
        if node.tag in ("h1", "h2") and node.chars and node.last_line < first_text.line
    ]
    if not titles:
        return []
    title = titles[-1]
    content_path = set(_path(first_text))
    wrappers = [
        ancestor for ancestor in _path(title.parent) if ancestor not in content_path
    ]
    is_adjacent = not any(
        node.chars for node in preceding if not node.tag and node.line > title.last_line
    )
    if content_heading_rank := max(
        HEADING_RANKS.get(ancestor.tag, 0) for ancestor in content_path
    ):
        is_in_scope = container.tag != "article" and (not wrappers or title.in_article)
        is_article_title = title.heading_rank > content_heading_rank and is_in_scope
    else:
        is_article_title = title.tag == "h1" or is_adjacent
    boilerplate_wrappers = (
        wrapper for wrapper in wrappers if wrapper.doubt >= BoilerplateSignal.NAMED
    )
    if is_article_title and all(
        is_adjacent and is_header(wrapper) and wrapper.parent.parent
        for wrapper in boilerplate_wrappers
    ):
        return [
            node
            for node in preceding
            if node.text and title.first_line <= node.line <= title.last_line
        ]
    return []
