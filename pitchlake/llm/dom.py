"""A lenient, non-recursive HTML parser that represents the DOM as a flat list of nodes in document order."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

# Maps each heading tag to its rank, from 6 for h1 down to 1 for h6.
HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}

# Page layout containers, as opposed to elements that structure a single body of text.
CONTAINER_TAGS = frozenset(
    "body main article section div center td form header footer nav aside dialog".split()
)

_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_RANKS,
    "p pre blockquote address figure figcaption details summary fieldset legend hgroup menu".split(),
    "ul ol li dl dt dd table caption thead tbody tfoot tr th hr".split(),
)

# Tags that do not create a node: void elements, and the html/head/body elements implicit in every page.
_NODELESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)

# Maps a start tag to the open blocks it implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_RANKS, HEADING_RANKS),
}

# Inputs that make HTMLParser raise: marked sections, and numeric character references too long to convert.
_MARKED_SECTION, _LONG_REFERENCE = re.compile(r"<!\["), re.compile(r"&#([0-9]{9,})")


class Node:
    """An element, or a text node if `tag` is empty. Text nodes with the same `line` belong to the same text block."""

    text, line = "", 0
    in_link = in_code = in_article = in_own_article = False

    # Subtree statistics. `title_rank`, `paragraphs` and `first_tag` cover direct children only.
    chars = link_chars = tags = link_tags = first_line = last_line = 0
    heading_rank = title_rank = paragraphs = last_paragraph_line = 0
    has_main, first_tag = False, ""

    # Scoring fields. `doubt` is the node's boilerplate signal; `worst_doubt` is the maximum over it and its ancestors.
    density = density_sum = score = 0.0
    doubt = worst_doubt = 0
    is_marked = False

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Node | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        if parent:
            self.in_link = parent.in_link or tag == "a" and "href" in attributes
        if parent and tag:
            self.in_code = parent.in_code or tag in ("pre", "code")
            self.in_article = parent.in_article or tag in ("article", "main")
            self.in_own_article = parent.in_own_article or tag == "article"


def parse_html(html: str) -> list[Node]:
    """Parse HTML into a pre-order list of nodes, starting with the body. Tolerates missing and unmatched end tags."""
    builder = _TreeBuilder()
    html = _LONG_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}",
        _MARKED_SECTION.sub("<! [", html),
    )
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", {}, None)]
        self._open = self.nodes[:]
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block := self._open[self._block_depths[-1]].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._block_depths[-1])
        elif tag == "a":
            self.handle_endtag(tag)
        self._line += tag in _BLOCK_TAGS or tag == "br"
        if tag not in _NODELESS_TAGS:
            self._depths[tag].append(len(self._open))
            if tag in _BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(Node(tag, dict(attrs), self._open[-1]))
            self.nodes.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in _BLOCK_TAGS
        if depths := self._depths[tag]:
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        text_node = Node("", {}, self._open[-1])
        text_node.text, text_node.line = data, self._line
        self.nodes.append(text_node)

    def close(self) -> None:
        """Finish parsing, discarding an incomplete tag or comment at the end of a truncated page."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
            self._line += 1
