"""Wrapper induction: separate a site's page template from its article content.

Each page's DOM tree is incrementally aligned with a tree of slots using simple tree matching
(Yang, 1991). Text that is constant in a slot across pages is template; text that varies is content.
Ads, menus and comments also vary, so the article is the region containing most of the varying text,
excluding slots with high link density or boilerplate markup.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from tickwatch.llm.dom import HEADING_TAGS, TextBlock, Node

# Tags and class, id or role tokens that identify boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related search share sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Tags for page layout, prose, and list or table items.
_LAYOUT_TAGS = frozenset("article center div form main table tbody td tr".split())
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())

# Template text must appear on at least these fractions of the pages with its slot and of all pages.
_SLOT_RATIO_THRESHOLD = 0.9
_SITE_RATIO_THRESHOLD = 1 / 3
# Articles may share a paragraph or cell by chance, so these need more pages to count as template.
_MIN_PAGES = 2
_MIN_PAGES_FOR_PROSE = 5
_DOMINANT_SHARE = 2 / 3
_MAX_LINK_DENSITY = 0.5

# Longer lists of distinct children are matched in chunks to keep the running time linear.
_CHILDREN_PER_MATCH = 32


@dataclass(eq=False)
class Slot:
    """A position in the site template, tracking which pages contain it and each of its texts."""

    tag: str
    names: list[str]
    children: list["Slot"] = field(default_factory=list)
    pages: set[int] = field(default_factory=set)
    pages_by_text: dict[str, set[int]] = field(default_factory=lambda: defaultdict(set))
    constant: set[str] = field(default_factory=set)
    varying_chars: float = 0.0

    def settle(self, num_site_pages: int) -> None:
        """Compute `constant` texts and the mean varying text length. Call after adding all pages."""
        min_pages = (
            _MIN_PAGES_FOR_PROSE if self.tag in _PROSE_TAGS | _ITEM_TAGS else _MIN_PAGES
        )
        threshold = max(
            min_pages,
            _SLOT_RATIO_THRESHOLD * len(self.pages),
            _SITE_RATIO_THRESHOLD * num_site_pages,
        )
        for text, pages in self.pages_by_text.items():
            if len(pages) >= threshold:
                self.constant.add(text)
            else:
                self.varying_chars += len(text) * len(pages) / len(self.pages)


def simple_tree_matching(node: Node, slot: Slot) -> list[tuple[Node, Slot]]:
    """Return the maximum node-to-slot matching that preserves hierarchy and sibling order.

    Elements match on their tag and first name only, because later names often vary by article.
    """
    if node.tag != slot.tag or node.names[:1] != slot.names[:1]:
        return []
    matching = [(node, slot)]
    for start in range(0, len(node.children), _CHILDREN_PER_MATCH):
        chunk = slice(start, start + _CHILDREN_PER_MATCH)
        prev_row = [[]] * (len(slot.children[chunk]) + 1)
        for child in node.children[chunk]:
            row = [[]]
            for without_both, without_child, child_slot in zip(
                prev_row, prev_row[1:], slot.children[chunk]
            ):
                with_both = without_both + simple_tree_matching(child, child_slot)
                row.append(max(row[-1], without_child, with_both, key=len))
            prev_row = row
        matching += prev_row[-1]
    return matching


def _count_block_chars(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)


def _count_subtree_chars(node: Node) -> int:
    return sum(_count_block_chars(descendant.blocks) for descendant in node.nodes())


def _is_boilerplate(node: Node, in_article: bool, page_chars: int) -> bool:
    if node.tag in _BOILERPLATE_TAGS:
        return True
    is_page_header = not in_article and "header" in (node.tag, *node.names)
    if not (
        is_page_header
        or node.tag == "form"
        or _BOILERPLATE_NAMES.intersection(node.names)
    ):
        return False
    # Boilerplate-like markup can also wrap a whole page, e.g. <div class="with-sidebar">.
    tags = {descendant.tag for descendant in node.nodes()}
    contains_article = "main" in tags or {"article", "h1"} <= tags
    return not (
        contains_article
        or {"h1", "p"} <= tags
        and 2 * _count_subtree_chars(node) > page_chars
    )


def _iter_content_nodes(
    node: Node, in_article: bool, page_chars: int
) -> Iterator[Node]:
    if not _is_boilerplate(node, in_article, page_chars):
        yield node
        for child in node.children:
            yield from _iter_content_nodes(
                child, in_article or _has_main_content_markup(node), page_chars
            )


def _has_main_content_markup(node: Node) -> bool:
    """Return whether the node's tag marks it as the page's main content."""
    return node.tag in ("article", "main")


def _is_menu(node: Node) -> bool:
    link_chars = sum(block.link_chars for block in node.blocks)
    return node.tag != "h1" and link_chars > _MAX_LINK_DENSITY * _count_block_chars(
        node.blocks
    )


class Wrapper:
    """A template induced from pages of one site, with each page's nodes mapped to its slots."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self.template = Slot("body", [])
        self._slots: dict[Node, Slot] = {}
        self._eligible: set[Node] = set()
        # Duplicate pages share an ID so that their article is not mistaken for template text.
        page_ids: dict[tuple[str, ...], int] = {}
        for page in pages:
            eligible = list(
                _iter_content_nodes(page, False, _count_subtree_chars(page))
            )
            self._eligible.update(eligible)
            main_nodes = {
                descendant
                for node in filter(_has_main_content_markup, eligible)
                for descendant in node.nodes()
            }
            content_nodes = (
                node for node in eligible if node in main_nodes or not main_nodes
            )
            dedup_key = tuple(
                block.text for node in content_nodes for block in node.blocks
            )
            self._slots.update(simple_tree_matching(page, self.template))
            self._absorb(page, page_ids.setdefault(dedup_key, len(page_ids)))
        for slot in set(self._slots.values()):
            slot.settle(len(page_ids))

    def _absorb(self, page: Node, page_id: int) -> None:
        """Record a page's texts. Each unmatched node gets a new slot after its left sibling's."""
        for node in page.nodes():
            slot = self._slots[node]
            slot.pages.add(page_id)
            for block in node.blocks:
                slot.pages_by_text[block.text].add(page_id)
            positions = {
                child_slot: position
                for position, child_slot in enumerate(slot.children)
            }
            position = -1
            for child in node.children:
                if child not in self._slots:
                    self._slots[child] = Slot(child.tag, child.names)
                position = positions.setdefault(self._slots[child], position)
            slot.children = sorted(positions, key=positions.get)

    def _weights(self, page: Node) -> dict[Node, float]:
        """Weight each node by summing the mean varying text length of the slots in its subtree."""
        weights = defaultdict(float)
        for node in reversed(page.nodes()):
            if node in self._eligible:
                node_weight = 0 if _is_menu(node) else self._slots[node].varying_chars
                weights[node] = node_weight + sum(
                    weights[child] for child in node.children
                )
        return weights

    def _article(self, page: Node) -> Node:
        """Find the innermost layout element containing most of the content without losing prose."""
        weights = self._weights(page)
        main_nodes = [
            node
            for node in page.nodes()
            if _has_main_content_markup(node) and weights[node]
        ]
        node = max(main_nodes, key=weights.get, default=page)
        while node.tag != "article" and node.children:
            best_child = max(node.children, key=lambda child: weights[child])
            if (
                best_child.tag not in _LAYOUT_TAGS
                or weights[best_child] <= _DOMINANT_SHARE * weights[node]
                or any(
                    child.tag in _PROSE_TAGS and weights[child]
                    for child in node.children
                )
            ):
                break
            node = best_child
        return node

    def content(self, page: Node) -> list[TextBlock]:
        """Return the article's text blocks in document order for one of this wrapper's pages."""
        article = self._article(page)
        nodes = [
            node
            for node in article.nodes()
            if node in self._eligible and not _is_menu(node)
        ]
        block_slots = [
            (block, self._slots[node]) for node in nodes for block in node.blocks
        ]
        all_blocks = [block for block, _ in block_slots]
        varying_blocks = [
            block for block, slot in block_slots if block.text not in slot.constant
        ]
        # A mostly constant <article> indicates near-duplicate pages rather than template text.
        if article.tag == "article" and _count_block_chars(varying_blocks) < (
            1 - _DOMINANT_SHARE
        ) * _count_block_chars(all_blocks):
            return sorted(all_blocks)
        return sorted(varying_blocks)
