"""XML layout definitions, and a per-file Python fallback for cases that Spark's XML reader cannot handle.

Spark reads XML against a fixed schema. It cannot find an element under an unknown wrapper, matches
names case-insensitively, drops blank text, keeps only the last fragment of text split by a comment, and
validates neither the root tag nor trailing content. A file affected by none of these is *simple*.
Simple files go directly to Spark's reader, as do files whose only issue is wrappers, once these have
been flattened in the JVM. All other files are first normalized to simple XML.

This module uses only the standard library, because it is pickled by value for the executors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import count, islice
from xml.etree import ElementTree

# Synthetic attributes that exist only in rewritten files: an element's text and its wrapper depth.
TEXT_ATTRIBUTE = "_text"
DEPTH_ATTRIBUTE = "_depth"

_WHITESPACE_PATTERN = r"[ \t\r\n]"
_COMMENT_PATTERN = r"<!--(?:[^-]++|-(?!-))*+-->"
_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_.-]*+"
_DECLARATION_PATTERN = rf'<\?xml version="1\.0"(?: encoding="{_NAME_PATTERN}")?(?: standalone="(?:yes|no)")? ?\?>'
_SIMPLE_TEXT_PATTERN = rf"(?!{_WHITESPACE_PATTERN}++<)(?:[^<&]++|&[a-z]++;|<!\[CDATA\[(?!{_WHITESPACE_PATTERN}*+\])[^\]]*+\]\]>)*+"
_UNSAFE_IN_ATTRIBUTE = re.compile(r'[&<"\t\r\n]')


@dataclass(frozen=True)
class Element:
    """An XML element to read. `name` is the array field that holds it in its parent.

    `attributes` maps attribute names to field names. `has_text` adds the field `text`. `any_depth`
    matches the element at any depth below its parent and adds the field `n_wrappers`, which is null
    for a direct child. `childless` skips elements that have children.
    """

    tag: str
    name: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    children: tuple[Element, ...] = ()
    has_text: bool = False
    any_depth: bool = False
    childless: bool = False

    def tags(self) -> set[str]:
        return {self.tag}.union(*(child.tags() for child in self.children))

    def searched_tags(self) -> set[str]:
        """Return the tags of the elements that are matched at any depth."""
        return set([self.tag] * self.any_depth).union(
            *(child.searched_tags() for child in self.children)
        )

    def pruned(self, names: Collection[str]) -> Element:
        """Return a copy of the layout with only the fields and child lists in `names`."""
        return replace(
            self,
            attributes={
                xml_name: field_name
                for xml_name, field_name in self.attributes.items()
                if field_name in names
            },
            children=tuple(
                child.pruned(names) for child in self.children if child.name in names
            ),
        )


def identity_mapping(*names: str) -> dict[str, str]:
    """Map each attribute to a field of the same name."""
    return {name: name for name in names}


def build_simple_xml_pattern(root: Element, max_wrapper_depth: int = 0) -> str:
    """Build a non-backtracking Java regex that matches only simple files, allowing wrappers up to `max_wrapper_depth`."""
    unknown_tag = build_unknown_tag_pattern(root)
    attributes = _build_attributes_pattern(())
    ignored = rf"{_WHITESPACE_PATTERN}++|{_COMMENT_PATTERN}|<{unknown_tag}{attributes}(?:/>|>[^<]*+</{_NAME_PATTERN}>)"
    group_names = (f"w{index}" for index in count())

    def build_element_pattern(element: Element) -> str:
        children = "|".join([*map(build_element_pattern, element.children), ignored])
        content = _SIMPLE_TEXT_PATTERN if element.has_text else f"(?:{children})*+"
        if element.children and all(child.any_depth for child in element.children):
            for group in islice(group_names, max_wrapper_depth):
                content = rf"(?:{children}|<(?<{group}>{unknown_tag}){attributes}>{content}</\k<{group}>>)*+"
        return f"<{element.tag}{_build_attributes_pattern(tuple(element.attributes))}(?:/>|>{content}</{element.tag}>)"

    return rf"\A(?:{_DECLARATION_PATTERN})?+(?:{_WHITESPACE_PATTERN}++|{_COMMENT_PATTERN})*+{build_element_pattern(root)}{_WHITESPACE_PATTERN}*+\z"


def build_unknown_tag_pattern(root: Element) -> str:
    """Build a Java regex that matches any tag name not in the layout, compared case-insensitively."""
    return rf"(?!(?i:{'|'.join(sorted(root.tags()))})[^A-Za-z0-9_.-]){_NAME_PATTERN}"


def _build_attributes_pattern(known_names: tuple[str, ...]) -> str:
    unknown_name = f"(?!(?i:{'|'.join((*known_names, 'xmlns'))})=){_NAME_PATTERN}"
    return f'(?:{_WHITESPACE_PATTERN}++(?:{"|".join((*known_names, unknown_name))})="[^"<]*+")*+{_WHITESPACE_PATTERN}*+'


def _parse(text: str | None, root_tag: str) -> ElementTree.Element | None:
    """Parse `text`, keeping comments and processing instructions, which end an element's text and count as children."""
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    try:
        root = ElementTree.fromstring(text or "", ElementTree.XMLParser(target=builder))
    except (ElementTree.ParseError, ValueError):
        return None
    return root if root.tag == root_tag else None


def rewrite_plain(text: str, layout: Element) -> str:
    """Normalize `text` to simple XML with exactly the content that `layout` reads. Return '' if it is malformed."""

    def serialize(node: ElementTree.Element, element: Element, depth: int) -> None:
        fragments.append(f"<{element.tag}")
        for name, value in node.items():
            if name in element.attributes:
                fragments.append(_format_attribute(name, value))
        if element.has_text and node.text:
            fragments.append(_format_attribute(TEXT_ATTRIBUTE, node.text))
        fragments.append(f' {DEPTH_ATTRIBUTE}="{depth}">' if depth else ">")
        for child_layout in element.children:
            for child, wrapper_depth in _find_elements(node, child_layout):
                serialize(child, child_layout, wrapper_depth)
        fragments.append(f"</{element.tag}>")

    fragments: list[str] = []
    if (root := _parse(text, layout.tag)) is not None:
        serialize(root, layout, 0)
    return "".join(fragments)


def _format_attribute(name: str, value: str) -> str:
    escaped = _UNSAFE_IN_ATTRIBUTE.sub(lambda match: f"&#{ord(match[0])};", value)
    return f' {name}="{escaped}"'


def _find_elements(
    parent: ElementTree.Element, target: Element
) -> Iterator[tuple[ElementTree.Element, int]]:
    """Yield each element that matches `target` with its wrapper depth, in document order."""
    stack = [iter(parent)]
    while stack:
        for node in stack[-1]:
            if node.tag == target.tag and not (target.childless and len(node)):
                yield node, len(stack) - 1
            if target.any_depth and len(node):
                stack.append(iter(node))
                break
        else:
            stack.pop()


def count_paths(text: str | None, root_tag: str) -> list[tuple[str, int]]:
    """Count the occurrences of each element and attribute path. Return an empty list if `text` is malformed."""
    root = _parse(text, root_tag)
    counts: Counter[str] = Counter()
    # Process all elements with the same path together, so that each path string is built only once.
    pending = [] if root is None else [(root_tag, [root])]
    while pending:
        path, nodes = pending.pop()
        counts[path] += len(nodes)
        for name, n_occurrences in Counter(
            name for node in nodes for name in node.attrib
        ).items():
            counts[f"{path}/@{name}"] += n_occurrences
        children_by_tag: dict[str, list[ElementTree.Element]] = {}
        for node in nodes:
            for child in node:
                if isinstance(child.tag, str):
                    children_by_tag.setdefault(child.tag, []).append(child)
        pending.extend(
            (f"{path}/{tag}", children) for tag, children in children_by_tag.items()
        )
    return list(counts.items())
