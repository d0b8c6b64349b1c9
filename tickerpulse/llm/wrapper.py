"""Infer a site's template from its pages (wrapper induction) and use it to extract each page's article.

A wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang, 1991), and unmatched
nodes are inserted (Zhai and Liu, 2005), so one wrapper can represent several layouts. Siblings of the same shape,
such as an article's paragraphs, share a slot. Text that is constant in a slot is boilerplate; the slot that
contains the varying text is the main content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from tickerpulse.llm.dom import HEADINGS, Block, Node, Page

_BOILERPLATE_THRESHOLD = 0.8
_MAIN_CONTENT_RATIO = 2 / 3
_DECLARED_CONTENT_RATIO = 1 / 5
_MENU_LINK_DENSITY = 0.8
# Give constant text a small weight so that a main slot is still found when all pages are duplicates.
_BOILERPLATE_WEIGHT = 0.01
_MAX_LAYOUT_SIBLINGS = 32
_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}


class Shape(NamedTuple):
    tag: str
    label: str
    children: tuple["Shape", ...]


@dataclass(eq=False)
class Slot:
    tag: str
    label: str
    parent: "Slot | None"
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0

    def path(self) -> Iterator["Slot"]:
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    def is_constant(self, text: str, num_pages: int) -> bool:
        return self.texts[text] >= max(2, _BOILERPLATE_THRESHOLD * num_pages)


AlignedBlocks = list[tuple[Slot, Block]]


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Extract the article text from each page of one site. Pages with identical text count once in the template."""
    root = Slot("", ".#", None)
    alignment_cache: dict[Shape, dict] = {}
    aligned_pages = [_align_page(page, root, alignment_cache) for page in pages]
    distinct_pages = {
        tuple(block.text for _, block in page): page for page in aligned_pages
    }.values()
    for page in distinct_pages:
        for slot in {
            ancestor for slot in {slot for slot, _ in page} for ancestor in slot.path()
        }:
            slot.pages += 1
        for slot, text in {(slot, block.text) for slot, block in page}:
            slot.texts[text] += 1
    for slot, block in (entry for page in distinct_pages for entry in page):
        slot.chars += len(block.text)
        slot.link_chars += block.link_chars
        if not slot.is_constant(block.text, slot.pages):
            slot.varying_chars += len(block.text) - block.link_chars
    return ["\n".join(_extract_article(page, root)) for page in aligned_pages]


def match_trees(shape: Shape, slot: Slot) -> tuple[int, tuple]:
    """Find the largest node matching that preserves labels, parents and sibling order (simple tree matching).

    Returns the number of matched nodes, and the matched children as (shape child, slot child, nested matches).
    """
    if shape.label != slot.label:
        return 0, ()
    row = [(0, ())] * (len(slot.children) + 1)
    for child in shape.children:
        prev_row, row = row, row[:1]
        for i, child_slot in enumerate(slot.children):
            size, matches = match_trees(child, child_slot)
            candidates = [row[i], prev_row[i + 1]]
            if size:
                candidates.append(
                    (
                        prev_row[i][0] + size,
                        (*prev_row[i][1], (child, child_slot, matches)),
                    )
                )
            row.append(max(candidates, key=lambda candidate: candidate[0]))
    return row[-1][0] + 1, row[-1][1]


def _align_page(
    page: Page, root: Slot, alignment_cache: dict[Shape, dict]
) -> AlignedBlocks:
    """Align a page with the template and return (slot, block) pairs, skipping blocks marked up as boilerplate."""
    shapes = {}
    for node in reversed(page.nodes):
        shapes[node] = Shape(
            node.tag,
            _get_node_label(node),
            tuple(dict.fromkeys(shapes[child] for child in node.children)),
        )
    root_shape = shapes[page.nodes[0]]
    if root_shape not in alignment_cache:
        alignment_cache[root_shape] = _merge_into_template(
            root_shape, root, match_trees(root_shape, root)[1]
        )
    node_alignments = {page.nodes[0]: (root, alignment_cache[root_shape])}
    for node in page.nodes[1:]:
        node_alignments[node] = node_alignments[node.parent][1][shapes[node]]
    return [
        (node_alignments[block.node][0], block)
        for block in page.blocks
        if not block.node.is_furniture
    ]


def _get_node_label(node: Node) -> str:
    """Build a node's matching label. Ids on prose and in long lists identify items, not layout, so they are omitted."""
    is_layout = node.tag not in _PROSE_TAGS and (
        not node.parent or len(node.parent.children) <= _MAX_LAYOUT_SIBLINGS
    )
    return f"{node.tag}.{node.classes}#{node.anchor if is_layout else ''}"


def _merge_into_template(shape: Shape, slot: Slot, matches: tuple) -> dict:
    """Recursively map each child of `shape` to (slot, nested mapping), inserting slots for unmatched children."""
    match_by_child = {
        child: (child_slot, child_matches)
        for child, child_slot, child_matches in matches
    }
    alignment, position = {}, 0
    for child in shape.children:
        if child not in match_by_child:
            match_by_child[child] = Slot(child.tag, child.label, slot), ()
            slot.children.insert(position, match_by_child[child][0])
        child_slot, child_matches = match_by_child[child]
        position = slot.children.index(child_slot, position) + 1
        alignment[child] = child_slot, _merge_into_template(
            child, child_slot, child_matches
        )
    return alignment


def _extract_article(page: AlignedBlocks, root: Slot) -> list[str]:
    slots = dict.fromkeys(slot for slot, _ in page)
    main = _find_main_slot(list(slots), root)
    content_slots = {
        slot
        for slot in slots
        if main in slot.path() and (main.tag == "article" or not _is_menu(slot))
    }
    if not any(slot.tag == "h1" for slot in content_slots):
        content_slots |= {
            slot for slot in slots if slot.tag == "h1" and slot.varying_chars
        }
    blocks = [(slot, block.text) for slot, block in page if slot in content_slots]
    varying = [text for slot, text in blocks if not slot.is_constant(text, main.pages)]
    # Keep constant prose if it makes up most of the article, or if only two <article> elements share it.
    is_near_duplicate = sum(
        len(text) for slot, text in blocks if slot.tag in _PROSE_TAGS
    ) > 2 * sum(map(len, varying))
    if is_near_duplicate or (main.tag == "article" and main.pages <= 2):
        return [
            text
            for slot, text in blocks
            if slot.tag in _PROSE_TAGS or not slot.is_constant(text, main.pages)
        ]
    return varying


def _find_main_slot(slots: list[Slot], root: Slot) -> Slot:
    """Return the deepest slot that contains most of the site's varying text and has no varying prose siblings."""
    weights: dict[Slot, float] = defaultdict(float)
    for slot in slots:
        for ancestor in slot.path():
            weights[ancestor] += (
                slot.varying_chars + _BOILERPLATE_WEIGHT * slot.chars
            ) / slot.pages
    eligible = [
        slot
        for slot in list(weights)
        if weights[slot] >= _DECLARED_CONTENT_RATIO * weights[root]
    ]
    declared = [slot for slot in eligible if slot.tag == "article"] or [
        slot for slot in eligible if slot.tag == "main"
    ]
    main = max(declared, key=weights.get, default=root)
    while main.tag != "article" and (
        children := [child for child in main.children if child in weights]
    ):
        top_child = max(children, key=weights.get)
        has_prose = any(
            child.tag in _PROSE_TAGS and (child.varying_chars or child is top_child)
            for child in children
        )
        if has_prose or weights[top_child] < _MAIN_CONTENT_RATIO * weights[main]:
            break
        main = top_child
    return main


def _is_menu(slot: Slot) -> bool:
    return (
        slot.tag not in _PROSE_TAGS
        and slot.link_chars > _MENU_LINK_DENSITY * slot.chars
    )
