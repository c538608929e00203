"""Wrapper induction: separate a site's template (boilerplate) from its article content.

Page layouts are aligned into a single tree of *slots* using simple tree matching (Yang, 1991).
Text repeated in a slot on nearly every page of a site or layout family is treated as template.
Slots with varying text are content, and the article is the smallest subtree around the slot with
the most prose.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from casemill.llm.html_outline import PROSE_TAGS, Block, Node

# Without an <article> element, use the smallest subtree around the slot with the most prose that
# contains a varying headline or at least this fraction of all varying prose.
ARTICLE_SHARE = 0.6
# If less than this fraction of the prose varies, treat the pages as versions of one article.
_VERSION_SHARE = 0.1
_PASSAGE_CHARS = 80
_CONTENT_TAGS = PROSE_TAGS | {"figcaption", "td", "th"}
_MENU_TAGS = ("body", "div", "li", "td")
_MENU_PROSE_SHARE = 1 / 3


@dataclass(eq=False)
class Slot:
    """A node in a site's layout tree, with the fingerprints of its ``template`` texts."""

    label: str
    children: list[Slot] = field(default_factory=list)
    template: frozenset[int] = frozenset()
    is_article: bool = False

    @classmethod
    def layout_of(cls, node: Node) -> Slot:
        """Build a slot tree from a page outline, discarding its text."""
        return cls(node.label, [cls.layout_of(child) for child in node.children])

    @classmethod
    def from_json(cls, text: str) -> Slot:
        """Deserialize a tree produced by ``to_json``."""

        def build(
            label: str, children: list, template: list[int], is_article: bool
        ) -> Slot:
            return cls(
                label,
                [build(*child) for child in children],
                frozenset(template),
                is_article,
            )

        return build(*json.loads(text))

    def to_json(self) -> str:
        """Serialize the tree as nested JSON arrays."""

        def to_list(slot: Slot) -> list:
            return [slot.label, slot.children, sorted(slot.template), slot.is_article]

        return json.dumps(self, default=to_list, separators=(",", ":"))

    def paths(self, *ancestors: Slot) -> Iterator[tuple[Slot, ...]]:
        """Yield the path from the root to this slot and to each of its descendants."""
        yield (path := (*ancestors, self))
        for child in self.children:
            yield from child.paths(*path)

    def walk(self) -> list[Slot]:
        """List this subtree's slots in pre-order. A slot's number is its index in the root's list."""
        return [path[-1] for path in self.paths()]


class SlotUsage(NamedTuple):
    """Site-wide statistics for a slot: template fingerprints and total and varying prose lengths.

    ``family_template`` covers text that is constant across pages with the slot, or with one layout.
    """

    slot: int
    template: Collection[int]
    total: int
    varying: int
    family_template: Collection[int] = ()


Tree = TypeVar("Tree", Node, Slot)


def fingerprint(block: Block) -> int:
    """Return a fingerprint combining the length and CRC32 of the block's text."""
    return len(block.text) << 32 | zlib.crc32(block.text.encode())


def story_fingerprint(page: Node) -> int:
    """Hash the page's long passages and longest paragraph, ignoring the headline and dateline."""
    tagged_blocks = [
        (node.tag, block)
        for node in page.walk()
        if node.tag != "h1"
        for block in node.blocks
    ]
    paragraph_lengths = [block.prose for tag, block in tagged_blocks if tag == "p"]
    max_length = max(
        paragraph_lengths or [block.prose for _, block in tagged_blocks], default=0
    )
    texts = (
        block.text
        for _, block in tagged_blocks
        if block.prose >= min(max_length, _PASSAGE_CHARS)
    )
    return zlib.crc32("\n".join(texts).encode())


def match(slot: Slot, node: Tree) -> list[tuple[Tree, Slot]]:
    """Run simple tree matching: maximize same-label pairs, preserving ancestry and sibling order."""
    if slot.label != node.label:
        return []
    # Each dynamic programming cell stores the best score so far and a linked list of its matches.
    row = [(0, None)] * (len(node.children) + 1)
    for child_slot in slot.children:
        prev_row, row = row, row[:1]
        for column, child in enumerate(node.children):
            cell = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            if child_slot.label == child.label:
                pairs = match(child_slot, child)
                if prev_row[column][0] + len(pairs) > cell[0]:
                    cell = (
                        prev_row[column][0] + len(pairs),
                        (pairs, prev_row[column][1]),
                    )
            row.append(cell)
    matches, backpointer = [(node, slot)], row[-1][1]
    while backpointer:
        pairs, backpointer = backpointer
        matches += pairs
    return matches


def align_layouts(layouts: Iterable[Slot]) -> Slot:
    """Merge the layouts into a single tree with a slot for every node."""
    root = Slot("body")
    for layout in layouts:
        _insert_unmatched_nodes(layout, dict(match(root, layout)))
    return root


def slot_numbers(root: Slot, layout: Slot) -> list[int | None]:
    """Return the matching slot number for each layout node, or None if it is unmatched."""
    slot_by_node = dict(match(root, layout))
    index_by_slot = {slot: index for index, slot in enumerate(root.walk())}
    return [index_by_slot.get(slot_by_node.get(node)) for node in layout.walk()]


def annotate(root: Slot, usages: Iterable[SlotUsage]) -> Slot:
    """Turn a slot tree into a wrapper by marking its template text and article slots in place."""
    paths = list(root.paths())
    total = Counter()
    varying = Counter()
    usages = list(usages)
    for usage in usages:
        slot = paths[usage.slot][-1]
        slot.template = frozenset((*usage.template, *usage.family_template))
        total[slot], varying[slot] = usage.total, usage.varying
    if total.total():
        is_same_article = varying.total() < _VERSION_SHARE * total.total()
        _mark_article(root, total if is_same_article else varying, is_same_article)
    # A few articles may share a heading, quote or table cell, so ignore family templates for those.
    for usage in usages:
        *ancestors, slot = paths[usage.slot]
        in_article = any(
            ancestor.is_article or _tag(ancestor) == "article" for ancestor in ancestors
        )
        if (in_article and _tag(slot) in _CONTENT_TAGS) or (
            _tag(slot) == "p" and usage.varying
        ):
            slot.template &= frozenset(usage.template)
    return root


def main_text(wrapper: Slot, page: Node) -> str:
    """Extract the article's blocks in document order, one per line, with template text removed.

    Falls back to a single-page wrapper if the page has no text in the wrapper's article slot.
    """
    pairs = match(wrapper, page)
    for node, slot in pairs:
        if slot.template:
            node.blocks = [
                block
                for block in node.blocks
                if fingerprint(block) not in slot.template
            ]
    if not _select_article_blocks(
        (node, slot) for node, slot in pairs if node.tag != "h1"
    ):
        pairs = match(_build_single_page_wrapper(page), page)
    return "\n".join(block.text for block in sorted(_select_article_blocks(pairs)))


def _build_single_page_wrapper(page: Node) -> Slot:
    prose_lengths = (sum(block.prose for block in node.blocks) for node in page.walk())
    return annotate(
        Slot.layout_of(page),
        (SlotUsage(i, (), length, length) for i, length in enumerate(prose_lengths)),
    )


def _insert_unmatched_nodes(node: Slot, slot_by_node: dict[Slot, Slot]) -> None:
    """Insert a slot for each unmatched descendant of ``node``, after its previous sibling's slot."""
    siblings = slot_by_node[node].children
    position = 0
    for child in node.children:
        if child in slot_by_node:
            position = siblings.index(slot_by_node[child], position)
        else:
            slot_by_node[child] = Slot(child.label)
            siblings.insert(position, slot_by_node[child])
        position += 1
        _insert_unmatched_nodes(child, slot_by_node)


def _mark_article(
    root: Slot, prose_lengths: Counter[Slot], is_same_article: bool
) -> None:
    """Mark the article subtree, and also the headline if it is outside that subtree."""
    paths = list(root.paths())
    subtree_lengths = Counter()
    for path in paths:
        subtree_lengths.update(dict.fromkeys(path, prose_lengths[path[-1]]))
    prose_paths = [path for path in paths if prose_lengths[path[-1]]]
    for landmark in ("article", "main", "body"):
        if candidate_paths := [
            path for path in prose_paths if landmark in map(_tag, path)
        ]:
            break
    best_path = max(candidate_paths, key=lambda path: prose_lengths[path[-1]])
    article = next(slot for slot in reversed(best_path) if _tag(slot) == landmark)
    headline_paths = [path for path in prose_paths if _tag(path[-1]) == "h1"]
    slots_with_headline = {slot for path in headline_paths for slot in path}
    if landmark != "article":
        min_length = ARTICLE_SHARE * subtree_lengths[article]
        containers = filter(_is_container, reversed(best_path))
        article = next(
            slot
            for slot in containers
            if slot in slots_with_headline or subtree_lengths[slot] >= min_length
        )
    article.is_article = True
    if headline_paths and article not in slots_with_headline:
        nearest_path = max(
            headline_paths, key=lambda path: len(set(path) & set(best_path))
        )
        nearest_path[-1].is_article = True

    # Articles may share whole paragraphs, so never treat the body or headline as template.
    for slot in article.walk():
        if is_same_article or slot is best_path[-1] or slot.label in ("p", "h1"):
            slot.template = frozenset()


def _select_article_blocks(pairs: Iterable[tuple[Node, Slot]]) -> set[Block]:
    """Collect article blocks, dropping link-heavy menus unless the matched tag is ``article``."""
    return {
        block
        for node, slot in pairs
        if slot.is_article
        for descendant in node.walk()
        for block in descendant.blocks
        if node.tag == "article"
        or descendant.tag not in _MENU_TAGS
        or not _is_link_heavy(block)
    }


def _is_link_heavy(block: Block) -> bool:
    return block.prose <= _MENU_PROSE_SHARE * len(block.text)


def _is_container(slot: Slot) -> bool:
    return _tag(slot) not in PROSE_TAGS and _tag(slot) not in (
        "dl",
        "ol",
        "section",
        "ul",
    )


def _tag(slot: Slot) -> str:
    return slot.label.partition(" ")[0]
