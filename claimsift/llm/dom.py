"""Lenient HTML parsing into a tree of block elements, and simple tree matching."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements. Siblings with the same label are merged into one node, regardless of count.
PROSE_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd pre blockquote figure figcaption caption".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form menu dialog fieldset details summary"
    " address center hgroup table tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_NON_TEXT_TAGS = frozenset(
    "button select svg canvas template object audio video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Elements beyond the depth or same-label sibling limit reuse an existing node. Their text is kept.
_MAX_DEPTH = 64
_MAX_ALIKE = 8

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?
    | <[^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A DOM element. ``label`` combines its tag with the words in its id, class and role."""

    label: str
    children: list["Node"] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order, which defines node numbering."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def paths(self, prefix: str = "") -> Iterator[str]:
        """Yield the slash-separated label path of this node and each descendant."""
        path = f"{prefix}/{self.label}"
        yield path
        for child in self.children:
            yield from child.paths(path)

    def shape(self) -> str:
        """Serialize the tree to a string that ``from_shape`` can parse."""
        return f"{self.label}({''.join([child.shape() for child in self.children])})"


@dataclass
class TextBlock:
    """Text between block boundaries, with an approximate count of its link characters."""

    node: Node
    text: str
    link_chars: int


def from_shape(shape: str) -> Node:
    """Deserialize a tree from the output of ``Node.shape``."""
    stack = [Node("")]
    for label, bracket in re.findall(r"([^()]*)([()])", shape):
        if bracket == "(":
            stack[-1].children.append(Node(label))
            stack.append(stack[-1].children[-1])
        else:
            stack.pop()
    return stack[0].children[0]


def parse_html(html: str) -> tuple[Node, list[TextBlock]]:
    """Parse HTML into a tree and ordered text blocks, decoding entities and collapsing whitespace."""
    builder = _DomBuilder()
    tokens = _TOKEN_PATTERN.findall(html.removeprefix("\N{BYTE ORDER MARK}"))
    for text, _, slash, tag, attributes in tokens:
        if text:
            builder.add_text(text)
        elif slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    return builder.path[0], builder.blocks


class _DomBuilder:
    def __init__(self) -> None:
        self.path, self.blocks = [Node("body")], []
        self._tags = ["body"]
        self._pieces = []
        self._silenced = []
        self._link_chars = self._too_deep = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._silenced:
            self._pieces.append(unescape(text))
            self._link_chars += self._in_link and len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self.path[-1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS and not self._silenced:
            self.end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        if self._silenced:
            if len(self._silenced) < _MAX_DEPTH:
                self._silenced.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, _label(tag, attributes))
        elif tag in _NON_TEXT_TAGS or (
            tag == "span" and _label(tag, attributes).endswith(".hidden")
        ):
            self._silenced = [tag]

    def _start_block(self, tag: str, label: str) -> None:
        self.end_block()
        if self._tags[-1] == "p" or (
            self._tags[-1] in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._close({self._tags[-1]})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self.path) == _MAX_DEPTH:
            self._too_deep += tag in _LAYOUT_TAGS
            return
        siblings = self.path[-1].children
        matches = [node for node in siblings[-4 * _MAX_ALIKE :] if node.label == label]
        if len(matches) < (1 if tag in PROSE_TAGS else _MAX_ALIKE):
            matches.append(Node(label))
            siblings.append(matches[-1])
        self.path.append(matches[-1])
        self._tags.append(tag)

    def end(self, tag: str) -> None:
        if tag in self._silenced:
            while self._silenced.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._too_deep:
                self._too_deep -= tag in _LAYOUT_TAGS
            else:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in boundary_tags:
                return
            if self._tags[depth] in tags:
                del self.path[depth:], self._tags[depth:]
                self._silenced, self._in_link = [], False
                return


def _label(tag: str, attributes: str) -> str:
    """Build a node label, dropping digits because they are page-specific rather than structural."""
    if not attributes:
        return tag
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values.get(name, "") for name in ("id", "class", "role"))
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return ".".join(
        [tag, *re.findall("[a-z]+", names), *(["hidden"] if is_hidden else [])]
    )


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return a maximum matching of same-label nodes, preserving ancestry and order (Yang, 1991)."""
    if left.label != right.label:
        return []
    positions_by_label = {child.label: [] for child in left.children}
    for index, right_child in enumerate(right.children):
        if right_child.label in positions_by_label:
            positions_by_label[right_child.label].append(index)
    best = [[]] * (len(right.children) + 1)
    for child in left.children:
        row = best.copy()
        # Only matching labels can improve a row, so most comparisons are skipped for wide trees.
        for index in positions_by_label[child.label]:
            pairs = best[index] + match_trees(child, right.children[index])
            end = bisect_left(row, len(pairs), index + 1, key=len)
            row[index + 1 : end] = [pairs] * (end - index - 1)
        best = row
    return [(left, right), *best[-1]]


def merge_trees(trees: Iterable[Node]) -> Node:
    """Merge all trees into the first, in place, by inserting their unmatched nodes."""
    tree_iter = iter(trees)
    template = next(tree_iter)
    for tree in tree_iter:
        matches = dict(match_trees(tree, template))
        for node, template_node in matches.items():
            position = 0
            for child in node.children:
                if child in matches:
                    position = template_node.children.index(matches[child])
                else:
                    template_node.children.insert(position, child)
                position += 1
    return template
