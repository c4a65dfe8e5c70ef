"""Markup heuristics for detecting page boilerplate. Flagged elements score lower but can still be selected."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum

from pitchlake.llm.dom import HEADING_RANKS, Node

# Semantic elements and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split()
)

# Keywords in class names and ids. Strong keywords indicate boilerplate, weak ones could also be an article topic,
# layout keywords only describe position or presentation, and state keywords prefix a state or topic ("has-comments").
_STRONG_KEYWORDS = frozenset(
    """nav navbar navigation breadcrumb breadcrumbs pagination masthead topbar footer sidebar logo cookie popup
    newsletter signup ad ads advert adverts advertisement promo sponsored comment comments""".split()
)
_WEAK_KEYWORDS = frozenset(
    """menu header brand related share sharing social notice cookies consent modal subscribe banner sponsor
    reply replies""".split()
)
_LAYOUT_KEYWORDS = frozenset(
    """site page post posts article articles stories user reader main top bottom left right inner outer media
    area bar block box container section slot widget wrap wrapper list item items links buttons icons tools""".split()
)
_STATE_KEYWORDS = frozenset("has is no with without tag category topic".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Comment thread detection: candidate tags, minimum number of similarly structured siblings, and maximum byline length.
_COMMENT_TAGS = frozenset("div article section li".split())
_THREAD_LENGTH = 3
_BYLINE_CHARS = 60


class BoilerplateSignal(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    HINTED = 1
    NAMED = 2
    COMMENT = 3
    DECLARED = 4


def mark_boilerplate(nodes: list[Node]) -> None:
    """Set each element's boilerplate signal (`doubt`). Node statistics must already be computed."""
    body = nodes[0]
    content_chars = 0
    article_node = None
    sibling_groups = {}
    boilerplate_nodes, line_chars = set(), Counter()
    for node in nodes[1:]:
        parent = node.parent
        if not node.tag:
            line_chars[node.line] += node.chars
            content_chars += (
                0
                if parent in boilerplate_nodes or parent.tag in HEADING_RANKS
                else node.chars - node.link_chars
            )
            continue
        if (signal := _classify_node(node)) and not _is_article_header_or_wrapper(
            node, body, article_node
        ):
            node.doubt = signal
        if node.doubt >= BoilerplateSignal.NAMED or parent in boilerplate_nodes:
            boilerplate_nodes.add(node)
        elif not article_node and node.title_rank and node.paragraphs > 1:
            article_node = node
        if _may_be_comment(node):
            sibling_groups.setdefault(
                (parent, node.tag, node.first_tag), (content_chars, [])
            )[1].append(node)

    for (parent, *_), (preceding_chars, siblings) in sibling_groups.items():
        if (
            preceding_chars
            and len(siblings) >= _THREAD_LENGTH
            and _is_comment_thread(siblings, parent, article_node, line_chars)
        ):
            for sibling in siblings:
                sibling.doubt = max(sibling.doubt, BoilerplateSignal.COMMENT)


def _classify_node(node: Node) -> BoilerplateSignal:
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return BoilerplateSignal.DECLARED
    if node.tag == "form":
        return BoilerplateSignal.NAMED
    if not node.attributes or node.tag in HEADING_RANKS or node.in_code:
        return BoilerplateSignal.NONE
    return max(
        (_classify_name(tokens, node) for tokens in _tokenize_names(node)),
        default=BoilerplateSignal.NONE,
    )


def _tokenize_names(node: Node) -> list[list[str]]:
    names = f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}".split()
    return [
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    ]


def _classify_name(tokens: list[str], node: Node) -> BoilerplateSignal:
    """Classify a tokenized class name or id.

    Ambiguous matches are only hints, because ids are often generated from headings, as in "related-work".
    """
    other_tokens = set(tokens) - _STRONG_KEYWORDS - _WEAK_KEYWORDS
    if other_tokens == set(tokens) or tokens[0] in _STATE_KEYWORDS:
        return BoilerplateSignal.NONE
    is_unambiguous = (
        other_tokens <= _LAYOUT_KEYWORDS
        or not _STRONG_KEYWORDS.isdisjoint(tokens)
        and not node.heading_rank
    )
    return BoilerplateSignal.NAMED if is_unambiguous else BoilerplateSignal.HINTED


def is_header(node: Node) -> bool:
    return node.tag == "header" or any(
        "header" in tokens and "site" not in tokens for tokens in _tokenize_names(node)
    )


def _is_article_header_or_wrapper(
    node: Node, body: Node, article_node: Node | None
) -> bool:
    """Return whether suspected boilerplate is the article's header, or wraps the first article and most of the page."""
    if node.has_main or node.heading_rank and node.in_article and is_header(node):
        return True
    contains_most_text = (
        2 * (node.chars - node.link_chars) > body.chars - body.link_chars
    )
    may_be_wrapper = (
        node.tag == "form"
        or node.tag not in _BOILERPLATE_TAGS
        and node.heading_rank == body.heading_rank > 0
    )
    return (
        contains_most_text
        and may_be_wrapper
        and not article_node
        and node.last_line > node.first_line
    )


def _may_be_comment(node: Node) -> bool:
    """Return whether a node could be a reader comment.

    Headings from h1 to h3 indicate a section instead. Inside an <article>, only nested <article> elements qualify.
    """
    has_comment_tag = node.tag in _COMMENT_TAGS and (
        node.tag == "article" or not node.parent.in_own_article
    )
    return (
        has_comment_tag
        and bool(node.first_tag)
        and node.chars > node.link_chars
        and node.heading_rank <= HEADING_RANKS["h4"]
    )


def _is_comment_thread(
    siblings: list[Node], parent: Node, article_node: Node | None, line_chars: Counter
) -> bool:
    """Return whether similarly structured siblings form a comment thread.

    They must either be in a separate container after the article, or come at the end of the text and all have bylines.
    """
    if (
        article_node
        and article_node.last_line < parent.first_line
        and not parent.in_own_article
    ):
        return True
    if any(
        ancestor and ancestor.last_paragraph_line > siblings[-1].last_line
        for ancestor in (parent, parent.parent)
    ):
        return False
    line_ranges = ((sibling.first_line, sibling.last_line) for sibling in siblings)
    return all(
        first < last and min(line_chars[first], line_chars[last]) <= _BYLINE_CHARS
        for first, last in line_ranges
    )
