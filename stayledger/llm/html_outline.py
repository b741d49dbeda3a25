"""A lenient, single-pass HTML parser that extracts a page's block element tree and text blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from stayledger.llm.html_roles import BLOCK_TAGS, PROSE_TAGS, Role, describe_element

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_MAY_HAVE_ROLE = re.compile("class|id|role|style|hidden", re.IGNORECASE)

# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


class Outline(NamedTuple):
    """The block structure and text of a parsed page.

    ``nodes`` holds (key, parent index, role, style) tuples, parents first. ``blocks`` holds (key, text, link text
    length) tuples.

    A key is a hash of the element's path, so it is stable across pages with the same template. Sibling paragraphs
    or list items share one node. A style is a hash of a node's child signatures; ``layout`` is a hash of all keys.
    """

    layout: int
    nodes: list[tuple[int, int, int, int]]
    blocks: list[tuple[int, str, int]]


def parse_outline(html: str) -> Outline:
    """Parse ``html`` into an outline. Unmatched end tags are ignored, and unclosed elements end with their parent."""
    builder = _OutlineBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    key: int
    children: dict[str, int]


class _Node(NamedTuple):
    position: int
    parent: int
    role: Role
    style: list[str]


class _OutlineBuilder:
    def __init__(self) -> None:
        self._nodes = {0: _Node(0, -1, Role.CONTAINER, [])}
        self._blocks: list[tuple[int, str, int]] = []
        self._stack = [_OpenElement("", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self._muting: list[str] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._muting.clear()
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(tag, *describe_element(tag, attributes))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a" and not _MAY_HAVE_ROLE.search(attributes):
            self._in_link = "href" in attributes
        else:
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._muting.clear()
            while self._open_tags[tag] and self._pop() != tag:
                pass
        elif self._muting and tag == self._muting[-1]:
            self._muting.pop()
        elif tag == "a":
            self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._muting:
            self._pieces.append(text := unescape(text))
            if self._in_link:
                self._linked += len(text.strip())

    def finish(self) -> Outline:
        self._end_block()
        nodes = [
            (key, node.parent, node.role, _hash("/".join(node.style)))
            for key, node in self._nodes.items()
        ]
        return Outline(_hash(str([*self._nodes])), nodes, self._blocks)

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open an inline element, skipping the text of boilerplate such as buttons without splitting the block.

        A class or id keyword alone does not mark boilerplate on links, or inside ``<pre>``, where "comment" is a
        syntax highlighting class.
        """
        if tag in (
            "img",
            "input",
            "link",
            "meta",
            "source",
            "wbr",
            "html",
            "body",
        ) or attributes.endswith("/"):
            return
        min_skip_role = (
            Role.FURNITURE if tag == "a" or self._open_tags["pre"] else Role.SUSPECT
        )
        if (
            tag in self._muting[:1]
            or not self._muting
            and describe_element(tag, attributes)[1] >= min_skip_role
        ):
            self._muting.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def _push(self, tag: str, signature: str, role: Role) -> None:
        parent = self._stack[-1]
        ordinal = parent.children[signature] = (
            0 if tag in PROSE_TAGS else parent.children.get(signature, 0) + 1
        )
        key = _hash(signature, parent.key + ordinal)
        if key not in self._nodes:
            parent_node = self._nodes[parent.key]
            parent_node.style.append(signature)
            self._nodes[key] = _Node(len(self._nodes), parent_node.position, role, [])
        self._stack.append(_OpenElement(tag, key, {}))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    (self._stack[-1].key, text, min(self._linked, len(text)))
                )
                self._in_link = False
            self._pieces, self._linked = [], 0


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
