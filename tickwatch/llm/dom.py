"""Parse possibly malformed HTML into a tree of block elements and their text."""

import json
import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# Elements implicitly closed by each start tag. Any block also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Text in more deeply nested elements is attached to the ancestor at this depth, as in a browser.
_MAX_DEPTH = 100

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """Text between block tags, with its position in document order and link character count."""

    position: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Node:
    """A block element; `names` holds the tokens from its class, id and role attributes.

    Siblings with the same structure, such as an article's paragraphs, are merged into one node, so
    the tree represents the page layout and its node count does not grow with text length.
    """

    tag: str
    names: list[str] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)

    def nodes(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        result = [self]
        for node in result:
            result.extend(node.children)
        return result


def _collapse_repeated_siblings(node: Node, structure_ids: dict[tuple, int]) -> int:
    """Recursively merge structurally identical siblings and return the node's structure id."""
    first_by_structure: dict[int, Node] = {}
    for child in node.children:
        first = first_by_structure.setdefault(
            _collapse_repeated_siblings(child, structure_ids), child
        )
        if first is not child:
            for target, duplicate in zip(first.nodes(), child.nodes()):
                target.blocks.extend(duplicate.blocks)
    node.children = list(first_by_structure.values())
    return structure_ids.setdefault(
        (node.tag, *node.names, *first_by_structure), len(structure_ids)
    )


class _OpenElement(NamedTuple):
    """An open element and the node that receives its text, or None if the text is not rendered."""

    tag: str
    node: Node | None
    in_link: bool


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        self._open = [_OpenElement("", self.root, False)]
        self._text: list[str] = []
        self._link_chars = self._position = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            node = next(
                element.node for element in reversed(self._open) if element.node
            )
            node.blocks.append(TextBlock(self._position, text, self._link_chars))
            self._position += 1
        self._text, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        for element in self._open[:0:-1]:
            if (
                element.tag == "p"
                or element.tag in HEADING_TAGS
                or element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(element.tag)
            elif element.tag != "a":
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a" == self._open[-1].tag:
            self._open.pop()
        attributes, parent = dict(attrs), self._open[-1]
        if parent.node and (tag in _BLOCK_TAGS or tag == "hr"):
            self._end_block()

        within_depth_limit = len(self._open) < _MAX_DEPTH
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
        elif not parent.node or tag in _NON_TEXT_TAGS or _is_hidden(attributes):
            if parent.node or within_depth_limit:
                self._open.append(_OpenElement(tag, None, False))
        elif tag in _BLOCK_TAGS and within_depth_limit:
            names = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            )
            node = Node(
                tag, [token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)]
            )
            parent.node.children.append(node)
            self._open.append(_OpenElement(tag, node, parent.in_link))
        elif tag == "a" and within_depth_limit:
            self._open.append(_OpenElement(tag, parent.node, "href" in attributes))

    def handle_endtag(self, tag: str) -> None:
        depths = range(len(self._open) - 1, 0, -1)
        depth = next((depth for depth in depths if self._open[depth].tag == tag), None)
        if tag in _BLOCK_TAGS and self._open[depth or -1].node:
            self._end_block()
        if depth:
            del self._open[depth:]

    def handle_data(self, data: str) -> None:
        if self._open[-1].node:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![ ... >` as browsers do, since the standard parser may fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()


def parse(html: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Numeric references this long are invalid, and Python limits the digits `int()` will convert.
    builder.feed(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    _collapse_repeated_siblings(builder.root, {})
    return builder.root


def to_bytes(tree: Node) -> bytes:
    """Serialise a tree to compressed JSON for shuffling."""
    return zlib.compress(json.dumps(tree, default=vars, ensure_ascii=False).encode(), 1)


def from_bytes(data: bytes) -> Node:
    """Deserialise a tree from the output of `to_bytes`."""

    def decode_node(fields: dict) -> Node:
        return Node(
            **{**fields, "blocks": list(map(TextBlock._make, fields["blocks"]))}
        )

    return json.loads(zlib.decompress(data), object_hook=decode_node)
