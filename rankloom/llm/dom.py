"""Parse HTML into a tree of block elements and their text. Tolerates malformed markup and runs in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

from xxhash import xxh3_64_intdigest

# Text content elements, followed by layout-only containers.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd tr pre blockquote address caption figcaption summary".split()
)
FLOW_TAGS = PROSE_TAGS | frozenset(
    "ul ol dl table thead tbody tfoot td th figure details".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form center fieldset hgroup".split()
)
_BLOCK_TAGS = FLOW_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_CONTENT_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg object canvas audio video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role that indicate a header or other boilerplate.
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination search footer contentinfo copyright sidebar complementary widget related share
    social cookie cookies consent notice newsletter subscribe signup popup modal dialog comment comments reply
    replies""".split()
)
# Keywords that only describe an element's layout or position.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container entry form inline inner item items left link
    links list outer page panel post posts right section site slot top unit wrap wrapper""".split()
)
_ROLE_WORDS = _HEADER_WORDS | _BOILERPLATE_WORDS | _LAYOUT_WORDS

_TOKEN_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names that describe a state or a topic rather than the element's role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Node:
    """A DOM element. ``path`` is a hash that is stable across a host's pages; ``mark`` is its boilerplate category."""

    parent: Node | None
    tag: str
    label: str
    path: int
    mark: str | None
    children: list[Node] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0

    @property
    def is_flow(self) -> bool:
        """Whether this is a plain text-flow element within its container."""
        return self.label in FLOW_TAGS


class Page:
    """A parsed HTML page.

    ``nodes`` is in document order, root first. ``blocks`` holds a ``(node, text)`` pair for each run of text between
    block boundaries.
    """

    def __init__(self, host: str, markup: str):
        root = Node(None, "", "", stable_hash(host), None)
        self.nodes = [root]
        self.blocks: list[tuple[Node, str]] = []
        self._stack = [("", root)]
        self._n_open: Counter[str] = Counter()
        self._n_siblings: Counter[tuple[Node, str]] = Counter()
        self._pending: list[str] = []
        self._has_text = False
        offset = 0
        for token in _TOKEN_RE.finditer(markup):
            if token.start() > offset:
                self._text(markup[offset : token.start()])
            offset = token.end()
            _, closing_slash, tag, attributes = token.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._text(markup[offset:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        self._pending.append(html.unescape(raw_text))
        self._has_text |= not raw_text.isspace()
        if self._n_open["a"]:
            self._stack[-1][1].n_link_chars += len(" ".join(self._pending[-1].split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            node = self._stack[-1][1]
            node.n_chars += len(text)
            self.blocks.append((node, text))
        self._pending.clear()
        self._has_text = False

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        if is_block and self._n_open["p"]:
            self._close("p")
        while self._stack[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1][1].tag)
        node = self._stack[-1][1]
        label, mark = _classify_element(
            tag, attributes, in_article=self._n_open["article"] > 0
        )
        if (
            mark != "never"
            and not is_block
            and (node.tag in FLOW_TAGS or self._has_text)
        ):
            # Keep an inline element with the surrounding sentence, regardless of its class.
            mark = None
        if is_block or mark:
            node = self._add(node, tag, label, mark)
        self._stack.append((tag, node))
        self._n_open[tag] += 1

    def _add(self, parent: Node, tag: str, label: str, mark: str | None) -> Node:
        if self._pending:
            self._end_block()
        # Paragraphs and list items vary in number, so they share a path; containers are distinguished by sibling index.
        sibling_index = 0
        if tag not in PROSE_TAGS:
            sibling_index = self._n_siblings[parent, label] = (
                self._n_siblings[parent, label] + 1
            )
        node = Node(
            parent,
            tag,
            label,
            stable_hash(f"{parent.path} {label} {sibling_index}"),
            mark,
        )
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def _close(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in _BLOCK_TAGS:
                self._pending.append(" ")
            return
        while True:
            open_tag, node = self._stack[-1]
            if node is not self._stack[-2][1] and self._pending:
                self._end_block()
            self._stack.pop()
            self._n_open[open_tag] -= 1
            if open_tag == tag:
                return


def stable_hash(text: str) -> int:
    """Return a hash that fits in a ``bigint`` and is deterministic across processes."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, str | None]:
    """Return an element's ``(label, mark)``. The label omits numbers, which vary from page to page.

    The mark is "never" for hidden or non-content elements, and "header" or "furniture" for likely boilerplate.
    Inside an article, ids and classes often describe the topic (e.g. "binary-search"), so a name only counts as a hint
    there if it consists entirely of role keywords.
    """
    tokenized_names, is_hidden = [], False
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        raw_names = _MODIFIER_CLASS_RE.sub(
            "", " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
        )
        tokenized_names = [
            [word.lower() for word in _NAME_WORD_RE.findall(name)]
            for name in raw_names.split()
        ]
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_RE.search(attrs.get("style", "").lower())
        )
    label = " ".join([tag, *chain(*tokenized_names)])
    if is_hidden or tag in _NON_CONTENT_TAGS:
        return label, "never"
    if tag in _HEADING_TAGS:
        # A heading's id repeats its text (e.g. "related-work") and does not indicate its role.
        return tag, None
    hints = {
        word
        for words in tokenized_names
        if not in_article or _ROLE_WORDS.issuperset(words)
        for word in words
    }
    if tag == "form" or hints & _BOILERPLATE_WORDS:
        return label, "furniture"
    return label, "header" if tag == "header" or hints & _HEADER_WORDS else None
