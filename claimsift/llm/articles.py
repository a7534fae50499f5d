"""Separate a page's article from other page-specific text, such as comments, ads and teasers."""

from collections import Counter
from collections.abc import Mapping, Sequence

from claimsift.llm.dom import HEADING_TAGS, PROSE_TAGS, TextBlock, Node

# Tag names and id, class and role tokens that identify boilerplate elements.
_BOILERPLATE_MARKERS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright
    aside sidebar rail complementary widget related recommended share sharing social
    notice notification alert cookie cookies consent gdpr dialog modal popup
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    form newsletter subscribe signup login
    comment comments reply replies respond discussion
    hidden
    """.split())
_COMMENT_MARKERS = frozenset({"comment", "comments", "replies", "discussion"})
_ARTICLE_MARKERS = frozenset({"article", "entry", "post", "story"})

# An article's paragraphs share one container, while each comment or teaser has its own.
# All child containers except the highest-weighted one are therefore discounted by this factor.
_SCATTERED_WEIGHT = 0.4
_ARTICLE_SIGNAL_WEIGHT = 3


def find_boilerplate_nodes(root: Node, blocks: Sequence[TextBlock]) -> set[Node]:
    """Return nodes marked up as boilerplate, plus link-heavy nodes outside the article."""
    text_chars, link_chars = Counter(), Counter()
    for block in blocks:
        text_chars[block.node] += len(block.text)
        link_chars[block.node] += block.link_chars
    prose_chars = _sum_subtrees(root, text_chars - link_chars)
    boilerplate = set()

    def visit(node: Node, in_article: bool, in_main_content: bool) -> None:
        tokens = node.label.split(".")
        in_main_content = (
            in_main_content
            or tokens[0] == "main"
            or not _ARTICLE_MARKERS.isdisjoint(tokens)
        )
        # A header inside the main content holds the title, so it is not boilerplate.
        ignored_markers = (
            {"header"} if in_main_content or tokens[0] in HEADING_TAGS else set()
        )
        markers = _BOILERPLATE_MARKERS.intersection(tokens) - ignored_markers
        if markers and not _contains_article(
            node, markers, prose_chars[node] / max(prose_chars[root], 1)
        ):
            boilerplate.update(node.walk())
            return
        in_article = in_article or "article" in tokens
        if (
            not in_article
            and tokens[0] not in HEADING_TAGS
            and 3 * link_chars[node] > 2 * text_chars[node]
        ):
            boilerplate.add(node)
        for child in node.children:
            visit(child, in_article, in_main_content)

    visit(root, False, False)
    return boilerplate


def find_article_titles(root: Node) -> set[Node]:
    """Return the ``h1`` headings inside ``article`` elements."""
    articles = (node for node in root.walk() if node.tag == "article")
    return {node for article in articles for node in article.walk() if node.tag == "h1"}


def find_article_blocks(
    root: Node, blocks: Sequence[TextBlock], typical_chars: Mapping[Node, float]
) -> list[TextBlock]:
    """Return the article's text blocks by descending the DOM along the highest-scoring children.

    A node's weight combines its text on this page with its site-wide ``typical_chars``, so short
    articles are found in the same position as long ones. Unrelated siblings are excluded.
    """
    weights = _TextWeights(root, blocks, typical_chars)
    node, excluded = root, set()
    while node.children and node.tag != "article":
        best_child = max(node.children, key=weights.promise)
        siblings = [child for child in node.children if child is not best_child]
        if weights.is_whole_article(best_child, node):
            excluded.add(node)
            siblings = [
                child for child in siblings if not _is_continuation(best_child, child)
            ]
        elif weights.is_article_body(best_child, node):
            siblings = [
                child for child in siblings if not weights.completes(best_child, child)
            ]
        else:
            break
        excluded.update(descendant for child in siblings for descendant in child.walk())
        node = best_child
    return [block for block in blocks if block.node not in excluded]


def find_article_nodes(
    root: Node, blocks: Sequence[TextBlock], excluded: set[Node]
) -> set[Node]:
    """Return all nodes in the container of ``blocks``, and in the ``article`` element if unique.

    An article placed directly in the body spans its first through last element, extended to
    include adjacent prose and tables.
    """
    block_counts = _sum_subtrees(root, Counter(block.node for block in blocks))
    article_elements = [
        node for node in root.walk() if node.tag == "article" and node not in excluded
    ]
    ancestors = [
        node for node in root.walk() if blocks and block_counts[node] == len(blocks)
    ]
    marked_ancestors = [
        node
        for node in ancestors
        if not _ARTICLE_MARKERS.isdisjoint(node.label.split("."))
    ]
    containers = [
        node for node in ancestors if node.tag not in PROSE_TAGS and node.children
    ]
    article_roots = [node for node in ancestors if node.tag == "article"][-1:]
    article_roots = (
        article_roots
        or [node for node in marked_ancestors if node in containers][-1:]
        or containers[-1:]
    )
    article_nodes = set(article_roots)
    if article_roots == [root]:
        children = root.children
        content_indices = [
            i for i, child in enumerate(children) if block_counts[child]
        ] or [0, len(children)]
        start = content_indices[0]
        end = content_indices[-1] + 1
        while start and children[start - 1].tag in PROSE_TAGS | {"table"}:
            start -= 1
        while end < len(children) and children[end].tag in PROSE_TAGS | {"table"}:
            end += 1
        article_roots = children[start:end]
    if len(article_elements) == 1:
        article_roots += article_elements
    return article_nodes.union(*(article_root.walk() for article_root in article_roots))


class _TextWeights:
    """Per-subtree text weights and counts, used to score nodes as article candidates."""

    def __init__(
        self,
        root: Node,
        blocks: Sequence[TextBlock],
        typical_chars: Mapping[Node, float],
    ) -> None:
        self._own = Counter(typical_chars)
        for block in blocks:
            self._own[block.node] += len(block.text) - block.link_chars + 1
        self._weight = {}
        for node in reversed(list(root.walk())):
            container_weights = [
                self._weight[child]
                for child in node.children
                if child.tag not in PROSE_TAGS
            ]
            max_weight = max(container_weights, default=0)
            discounted_weight = _SCATTERED_WEIGHT * (
                sum(container_weights) - max_weight
            )
            self._weight[node] = self._loose(node) + max_weight + discounted_weight

        heading_tags = {block.node.tag for block in blocks} & {"h1", "h2"}
        first_heading = next(
            (b.node for b in blocks if b.node.tag == min(heading_tags, default=None)),
            None,
        )
        titles = [
            node for node in self._own if node is first_heading or node.tag == "h1"
        ]
        self._titles = _sum_subtrees(root, Counter(titles))
        self._texts = _sum_subtrees(
            root, Counter(b.node for b in blocks if b.node.tag not in HEADING_TAGS)
        )
        semantic_nodes = (
            node for node in root.walk() if node.tag in ("article", "main")
        )
        self._declared = _sum_subtrees(
            root, {node: self._weight[node] for node in semantic_nodes}
        )

    def _loose(self, node: Node) -> float:
        """Return the weight of a node's own text and prose children, excluding child containers."""
        prose_weights = [
            self._weight[child] for child in node.children if child.tag in PROSE_TAGS
        ]
        return self._own[node] + sum(prose_weights)

    def _has_title_and_text(self, node: Node) -> bool:
        return bool(self._titles[node] and self._texts[node])

    def promise(self, node: Node) -> float:
        """Score a node by its weight, boosted for each signal that it contains the article."""
        num_signals = bool(self._declared[node]) + (
            self._titles[node] > 0 and self._texts[node] > 1
        )
        return (
            self._weight[node]
            * _ARTICLE_SIGNAL_WEIGHT**num_signals
            * (1 + self._has_title_and_text(node))
        )

    def is_whole_article(self, candidate: Node, parent: Node) -> bool:
        """Return whether ``candidate`` has article markup, or a title and nearly all the prose."""
        is_self_contained = 4 * self._loose(parent) < self._weight[candidate]
        return bool(self._declared[candidate]) or (
            self._has_title_and_text(candidate) and is_self_contained
        )

    def is_article_body(self, candidate: Node, parent: Node) -> bool:
        """Return whether ``parent`` is a layout wrapper with most of its text in ``candidate``."""
        paragraph_weights = [
            self._weight[child] for child in parent.children if child.tag == "p"
        ]
        is_container = candidate.tag not in PROSE_TAGS and (
            bool(candidate.children) or self._texts[candidate] > 1
        )
        has_most_text = 2 * self._weight[candidate] > sum(
            [self._weight[child] for child in parent.children]
        )
        return (
            is_container
            and has_most_text
            and not self._own[parent]
            and not any(paragraph_weights)
        )

    def completes(self, body: Node, sibling: Node) -> bool:
        """Return whether a sibling of the article body holds its title, prose or a continuation."""
        is_similar = sibling.label == body.label or _is_continuation(body, sibling)
        return (
            is_similar
            or sibling.tag in PROSE_TAGS | {"table"}
            or bool(self._titles[sibling])
        )


def _is_continuation(node: Node, sibling: Node) -> bool:
    return (
        node.tag == sibling.tag == "section" or node.label == sibling.label == "article"
    )


def _sum_subtrees(root: Node, node_values: Mapping[Node, float]) -> dict[Node, float]:
    """Return the sum of ``node_values`` over each node and its descendants."""
    totals = {}
    for node in reversed(list(root.walk())):
        totals[node] = node_values.get(node, 0) + sum(
            [totals[child] for child in node.children]
        )
    return totals


def _contains_article(node: Node, markers: set[str], text_fraction: float) -> bool:
    """Detect article wrappers with boilerplate markers, e.g. a page-wide form or ``has-sidebar``."""
    if node.tag in ("nav", "aside", "footer", "header"):
        return False
    tags = {descendant.tag for descendant in node.walk()}
    if "main" in tags or {"article", "h1"} <= tags:
        return True
    looks_like_article = {"h1", "p"} <= tags or (
        "article" in tags and not markers & _COMMENT_MARKERS
    )
    return looks_like_article and text_fraction > 0.5
