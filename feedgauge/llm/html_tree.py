"""Parse HTML into a tree of block elements, with each run of inline text as a leaf.

The parser accepts any string and recovers from unclosed and unmatched tags as browsers commonly do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT_TAG = "#text"
MAX_DEPTH = 100
"""Text nested beyond this depth is attached to the deepest allowed ancestor, as in browsers."""

# HTML tag names, grouped by how their content is handled.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
# The open elements that each start tag implicitly closes, in addition to `PARAGRAPH_TAGS`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"[0-9]+")
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")

Shape = tuple[str, tuple["Shape", ...]]
"""A node's label and its child shapes, deduplicated so that lists of any length compare equal."""


class Node:
    """A block element, or a `TEXT_TAG` leaf with its `text` and link character count (`linked`)."""

    def __init__(
        self, tag: str, names: str = "", text: str = "", link_chars: int = 0
    ) -> None:
        self.tag = tag
        self.text = text
        self.linked = link_chars
        self.names = names
        """The element's classes, id and role, with digits removed as they vary between pages."""
        self.children: list[Node] = []
        self.shape: Shape = (f"{tag} {names}", ())

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


def parse(html: str, exclude_pattern: re.Pattern[str]) -> Node:
    """Parse the visible text of a page into a tree.

    Inline elements whose class, id or role matches `exclude_pattern` are dropped.
    """
    builder = _TreeBuilder(exclude_pattern)
    position = 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if match[1]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS:
            end_tag = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(
                html, position
            )
            if not match[3].endswith("/"):
                position = end_tag.start() if end_tag else len(html)
        else:
            builder.open(tag, match[3])
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    """Builds a `Node` tree from a stream of tags and text."""

    def __init__(self, exclude_pattern: re.Pattern[str]) -> None:
        self._unwanted = exclude_pattern
        self._root = Node("body")
        # Stack of open elements, each with the node that receives its content (None if dropped).
        self._open: list[tuple[str, Node | None]] = [("body", self._root)]
        self._open_tags: Counter[str] = Counter()
        self._blocks = ["body"]
        self._run: list[str] = []
        self._linked = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and self._open[-1][1]:
            self._run.append(_decode_char_refs(raw_text))
            self._linked += len(self._run[-1]) if self._open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (attributes.endswith("/") and tag in NON_TEXT_TAGS):
            self.add_text(" " if tag == "br" else "")
            if tag == "hr":
                self._end_run()
            return
        is_inline = tag in INLINE_TAGS or tag in NON_TEXT_TAGS
        if not is_inline and self._open[-1][1]:
            while self._blocks[-1] in PARAGRAPH_TAGS or self._blocks[
                -1
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._blocks[-1])
            self._end_run()
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        container = self._open[-1][1]
        if (
            is_hidden
            or tag in NON_TEXT_TAGS
            or (is_inline and self._unwanted.search(names))
        ):
            container = None
        elif container and not is_inline and len(self._blocks) < MAX_DEPTH:
            container.children.append(Node(tag, names))
            container = container.children[-1]
        self._open.append((tag, container))
        self._open_tags[tag] += 1
        if not is_inline:
            self._blocks.append(tag)

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag not in INLINE_TAGS and closed_tag not in NON_TEXT_TAGS:
                self._end_run()
                self._blocks.pop()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def finish(self) -> Node:
        while len(self._open) > 1:
            self.close(self._open[-1][0])
        self._end_run()
        for node in reversed(list(self._root.walk())):
            node.children = [
                child for child in node.children if child.text or child.children
            ]
            child_shapes = dict.fromkeys(child.shape for child in node.children)
            node.shape = (node.shape[0], tuple(child_shapes))
        return self._root

    def _end_run(self) -> None:
        if container := self._open[-1][1]:
            if text := " ".join("".join(self._run).split()):
                container.children.append(
                    Node(TEXT_TAG, "", text, min(self._linked, len(text)))
                )
            self._run, self._linked = [], 0


def _decode_char_refs(raw_text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already beyond the Unicode range,
    because `int` rejects strings with thousands of digits.
    """
    return (
        unescape(_LONG_CHAR_REF.sub(r"&#\1", raw_text)) if "&" in raw_text else raw_text
    )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role with digits removed, and whether it is hidden."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    return _DIGITS.sub("", names), bool(is_hidden)
