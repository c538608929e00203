"""Parse a web page into an outline: a DOM tree of block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Text in elements nested deeper than this is assigned to their ancestor.
MAX_DEPTH = 120
# Above this count, siblings with the same label are treated as a list and aligned as one node.
MAX_SIMILAR_SIBLINGS = 8

PROSE_TAGS = frozenset("blockquote caption dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_CONTAINER_TAGS = frozenset(
    "address article center details div dl fieldset figcaption figure form header hgroup main ol"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = _INLINE_BOILERPLATE_TAGS | {
    "aside",
    "dialog",
    "footer",
    "menu",
    "nav",
}
_RAW_TEXT_TAGS = "iframe|noscript|script|style|textarea|title"
_TREE_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
# Prefixes of class names that describe an element's content or state rather than its purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
       | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
       | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text between block boundaries. ``prose`` is its length excluding link text (minimum 1)."""

    position: int
    text: str
    prose: int


class Node:
    """A block element. Its ``label`` combines its tag with the words in its class, id and role."""

    __slots__ = ("blocks", "children", "is_furniture", "label", "tag")

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[Block] = []

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def is_landmark(self) -> bool:
        """Return whether the markup identifies this element as the page's main content."""
        return self.label.partition(" ")[0] in ("article", "main")


def parse_outline(html: str) -> Node:
    """Parse possibly malformed HTML, dropping scripts, styles and elements marked as boilerplate.

    Sibling paragraphs with the same label are merged so that pages of different lengths align.
    """
    builder = _OutlineBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _prune_tree(builder.open[0])
    return builder.open[0]


class _OutlineBuilder:
    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self._pending: list[str] = []
        self._linked = self._blocks = 0
        self._in_link = False
        self._skipping: str | None = None

    def text(self, text: str) -> None:
        if not self._skipping:
            self._pending.append(text := unescape(text))
            self._linked += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _INLINE_BOILERPLATE_TAGS and self.open[-1].tag in PROSE_TAGS:
            self._skipping = self._skipping or (
                None if attributes.endswith("/") else tag
            )
        elif tag in _TREE_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.end_block()
            while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.open.pop()
            if len(self.open) < MAX_DEPTH:
                self.open[-1].children.append(node := _create_node(tag, attributes))
                self.open.append(node)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._skipping:
            self._skipping = None
        elif tag in _TREE_TAGS:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break

    def end_block(self) -> None:
        self._skipping = None
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                prose_length = max(len(text) - self._linked, 1)
                self.open[-1].blocks.append(Block(self._blocks, text, prose_length))
                self._blocks += 1
            self._pending, self._linked = [], 0


def _create_node(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = _WORD_PATTERN.findall(
        " ".join(name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    role = "main" if values.get("role") == "main" else tag
    return Node(tag, " ".join([role, *words]), is_boilerplate)


def _prune_tree(node: Node, in_landmark: bool = False) -> None:
    """Recursively remove boilerplate descendants and merge repeated children, in place."""
    children = [
        child for child in node.children if not _should_drop(child, in_landmark)
    ]
    label_counts = Counter(child.label for child in children)
    merged = {}
    for index, child in enumerate(children):
        should_merge = (
            child.tag in PROSE_TAGS or label_counts[child.label] > MAX_SIMILAR_SIBLINGS
        )
        if (
            first := merged.setdefault(child.label if should_merge else index, child)
        ) is not child:
            first.children += child.children
            first.blocks += child.blocks
    node.children = list(merged.values())
    for child in node.children:
        if child.children:
            _prune_tree(child, in_landmark or child.is_landmark())


def _should_drop(node: Node, in_landmark: bool) -> bool:
    """Return whether a node should be dropped as boilerplate.

    Names can be misleading, so a form or "sidebar-layout" that wraps the main content is kept.
    """
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and not in_landmark):
        return True
    if not (node.is_furniture or node.tag == "form"):
        return False
    tags = {descendant.tag for descendant in node.walk()}
    return not (
        "main" in tags or ("h1" in tags and not tags.isdisjoint(("article", "p")))
    )
