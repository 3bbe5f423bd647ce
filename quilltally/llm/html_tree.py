"""Parse HTML into a flat list of nodes, each with a hash of its subtree.

Nodes are stored in document order, so a subtree is a slice and deep nesting needs no recursion.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML element categories
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
PROSE_TAGS = (
    HEADING_TAGS
    | TABLE_TAGS
    | frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div fieldset footer form head header hgroup
    hr html main menu nav section summary""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements it implicitly closes
IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element, or a text node if ``tag`` is empty. ``end`` is its subtree's exclusive end index."""

    tag: str
    parent: int
    attributes: dict[str, str | None]
    text: str = ""
    end: int = 0
    # Index of the nearest enclosing block element, which may be this node
    block: int = 0
    in_link: bool = False
    unread: bool = False
    # Hashes of the tag path from the root to this node, and of the subtree's tags and text
    path: int = 0
    subtree: int = 0
    # Visible character counts for the subtree: total and inside links
    chars: int = 0
    link_chars: int = 0
    has_unlinked_words: bool = False

    @property
    def key(self) -> int:
        """Combined hash of the subtree and its tag path, ignoring attributes and whitespace."""
        return (self.subtree ^ self.path) >> 1


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, root first, omitting non-visible text."""
    builder = _TreeBuilder()
    html = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
    # Drop an unterminated tag, as browsers do, or the parser would repeatedly scan for its end.
    unterminated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    builder.feed(html[: unterminated_tag.start()] if unterminated_tag else html)
    builder.close()
    nodes = builder.nodes
    for index in range(len(nodes) - 1, -1, -1):
        node = nodes[index]
        node.end = max(node.end, index + 1)
        compact_text = "".join(node.text.split())
        node.chars += len(compact_text)
        node.link_chars += len(compact_text) * node.in_link
        node.has_unlinked_words |= not node.in_link and any(
            map(str.isalnum, compact_text)
        )
        node.subtree = xxh3_64_intdigest(
            f"{node.tag}>{compact_text}".encode(), node.subtree
        )
        if index:
            parent = nodes[node.parent]
            parent.end = max(parent.end, node.end)
            if node.chars:
                parent.subtree = xxh3_64_intdigest(
                    node.subtree.to_bytes(8), parent.subtree
                )
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.has_unlinked_words |= node.has_unlinked_words
    return nodes


class _TreeBuilder(HTMLParser):
    """Builds the node list, inferring optional end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("html", 0, {})]
        self._current = 0
        self._open: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                self.nodes[block_index := self.nodes[self._current].block].tag
                in tags_to_close
            ):
                self._close(block_index)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self.nodes[self._current]
        attributes = dict(attrs)
        index = len(self.nodes)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        node = Node(tag, self._current, attributes)
        node.block = index if tag in BLOCK_TAGS else parent.block
        node.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        node.unread = parent.unread or tag in IGNORED_TAGS or bool(hidden)
        node.path = xxh3_64_intdigest(tag.encode(), parent.path)
        self.nodes.append(node)
        if tag not in VOID_TAGS:
            self._open[tag].append(index)
            self._current = index

    def handle_endtag(self, tag: str) -> None:
        open_indices = self._open[tag]
        # An inline end tag never closes a block element.
        can_close_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS
        if open_indices and (
            can_close_blocks or open_indices[-1] > self.nodes[self._current].block
        ):
            self._close(open_indices[-1])

    def handle_data(self, data: str) -> None:
        parent = self.nodes[self._current]
        if not parent.unread:
            text_node = Node(
                "", self._current, {}, data, block=parent.block, in_link=parent.in_link
            )
            self.nodes.append(text_node)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close(self, index: int) -> None:
        while self._current >= index:
            node = self.nodes[self._current]
            self._open[node.tag].pop()
            self._current = node.parent
