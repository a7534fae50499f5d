"""Extract the main text of web pages using per-host wrapper induction.

Layouts that together cover a host's recurring elements are merged into a template tree. The host's
pages are aligned with that tree by simple tree matching, and Spark counts text frequencies per
slot. Constant text is treated as template, as is low-cardinality (rotating) text outside the
article. Each page is joined only to the parts of the wrapper it contains, so the work for one host
is distributed across the cluster.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsift.llm.articles import (
    find_article_nodes,
    find_article_titles,
    find_boilerplate_nodes,
    find_article_blocks,
)
from claimsift.llm.batches import flat_map, flat_map_consecutive_groups
from claimsift.llm.documents import text_or_empty
from claimsift.llm.dom import (
    HEADING_TAGS,
    TextBlock,
    Node,
    from_shape,
    match_trees,
    merge_trees,
    parse_html,
)
from claimsift.llm.plumbing import stored
from claimsift.llm.url_filter import extract_host
from claimsift.operators.joins import join_lookup

# A text is constant if it appears in its slot on at least this fraction of pages using the slot.
_CONSTANT_TEXT_RATIO = 0.8
# A slot is rotating if its distinct text ratio is below this fraction of the host's main slot's.
_ROTATING_DISTINCT_RATIO = 0.25

_BLOCK_SCHEMA = "digest long, chars int, prose int"
_OUTLINE_SCHEMA = (
    "host string, prose_digest long, shape string,"
    f" blocks array<struct<node: int, block: struct<{_BLOCK_SCHEMA}>>>"
)
_TEMPLATE_SCHEMA = "host string, path long, nodes array<struct<slot: long, parent: long, label: string>>"
_NO_PARENT = -1

_PAGE_KEY = ["host", "page"]
_LAYOUT_KEY = ["host", "layout"]
_SLOT_KEY = ["host", "slot"]


@dataclass(frozen=True)
class Wrappers:
    """The induced wrapper tables, keyed by ``host``.

    ``templates`` holds the template ``nodes`` by label ``path``. ``slots`` holds ``usual_chars``,
    the average length of distinct prose per page in each ``slot``. ``texts`` holds the ``digest``
    of each slot's constant and rotating texts, distinguished by ``is_constant``.
    """

    templates: DataFrame
    slots: DataFrame
    texts: DataFrame


def induce_wrappers(pages: DataFrame) -> Wrappers:
    """Induce a wrapper for every host in ``pages`` (``url``, ``html``).

    Pages are deduplicated by their prose, which would otherwise look constant. Every element gets
    a slot and has its texts counted, regardless of the number and size of its host's layouts.
    """
    valid_df = pages.select(
        extract_host(text_or_empty("url")).alias("host"), _valid_utf8_html()
    ).filter("host != ''")
    grouped_by_prose = flat_map(valid_df, _build_page_outline, _OUTLINE_SCHEMA).groupBy(
        "host", "prose_digest"
    )
    deduplicated_df = grouped_by_prose.agg(
        F.min(struct("shape", "blocks")).alias("page")
    )
    outlines_df = stored(
        deduplicated_df.select("host", "page.*").withColumn("layout", xxhash64("shape"))
    )
    layouts_df = _count_pages_by_layout(outlines_df)
    templates_df = stored(_build_templates(layouts_df))
    slot_texts_df = flat_map(
        join_lookup(
            outlines_df, _align_layouts(layouts_df, templates_df), _LAYOUT_KEY
        ).select("host", "blocks", "slots"),
        _extract_slot_texts,
        f"host string, slot long, opens_slot boolean, {_BLOCK_SCHEMA}",
    )
    return Wrappers(templates_df, *_aggregate_slot_texts(slot_texts_df))


def extract_text(pages: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each page.

    Template blocks are removed first. Menus, comments and similar boilerplate are then filtered out
    by markup and position. The remaining text is decoded and joined with one line per block.
    ``n_template_blocks`` is the number of blocks removed by the wrapper.

    Pages without a host or a wrapper use single-page heuristics only, as do pages with duplicate
    content, whose article would be mistaken for template. Null HTML yields empty text. Null ids and
    duplicate rows are preserved, empty input gives an empty result, and extra columns are ignored.
    """
    keyed_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        _valid_utf8_html(),
        extract_host(text_or_empty("url")).alias("host"),
    ).withColumn("page", xxhash64("html"))
    # Avoid a broadcast: this table has one row per page, so it grows with the input.
    annotations_df = _apply_wrappers(wrappers, keyed_df.filter("host != ''")).hint(
        "shuffle_hash"
    )
    joined_df = join_lookup(keyed_df, annotations_df, _PAGE_KEY, "left")
    return flat_map(
        joined_df.select(
            "page_id", "url", "html", "usual_chars", "constant", "rotating"
        ),
        _extract_article,
        "page_id long, url string, text string, n_chars long, n_template_blocks long",
    )


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html")).alias("html")


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _build_page_outline(host: str, html: str) -> Iterator[tuple]:
    """Yield a page's outline: its tree shape and each block's digest and size, without the text."""
    root, blocks = parse_html(html)
    node_indices = {node: i for i, node in enumerate(root.walk())}
    boilerplate = find_boilerplate_nodes(root, blocks)
    outline = []
    for block in blocks:
        prose_chars = (
            0 if block.node in boilerplate else len(block.text) - block.link_chars
        )
        outline.append(
            (
                node_indices[block.node],
                (_hash_text(block.text), len(block.text), prose_chars),
            )
        )
    prose_digest = _hash_text(
        str([digest for _, (digest, _, prose_chars) in outline if prose_chars])
    )
    yield host, prose_digest, root.shape(), outline


def _count_pages_by_layout(outlines: DataFrame) -> DataFrame:
    return stored(
        outlines.groupBy(*_LAYOUT_KEY, "shape").agg(count("*").alias("pages"))
    )


def _build_templates(layouts: DataFrame) -> DataFrame:
    """Merge each host's representative layouts, in descending order of pages represented.

    Each recurring node position is represented by the most common layout that contains it. A
    template therefore grows with a site's distinct elements, not with their combinations.
    """
    representatives_df = (
        flat_map(
            layouts,
            _hash_node_positions,
            "host string, place long, pages long, places int, layout long",
        )
        .groupBy("host", "place")
        .agg(
            F.sum("pages").alias("pages"),
            F.max(struct("pages", "places", "layout")).layout.alias("layout"),
        )
        .filter(col("pages") > 1)
        .groupBy(*_LAYOUT_KEY)
        .agg(F.max("pages").alias("stands_for"))
    )
    sorted_df = (
        layouts.join(representatives_df, _LAYOUT_KEY)
        .repartition("host")
        .sortWithinPartitions("host", desc("stands_for"), desc("pages"), "shape")
    )
    return flat_map_consecutive_groups(
        sorted_df.select("host", "shape"), _merge_layouts, _TEMPLATE_SCHEMA
    )


def _hash_node_positions(
    host: str, layout: int, shape: str, pages: int
) -> Iterator[tuple]:
    """Yield a hash of each node's position, distinguishing siblings that share a label."""
    root = from_shape(shape)
    position_hashes = _assign_slot_ids(root, {root: 0})
    for position_hash in position_hashes.values():
        yield host, position_hash, pages, len(position_hashes), layout


def _assign_slot_ids(root: Node, known_ids: Mapping[Node, int]) -> dict[Node, int]:
    """Extend ``known_ids`` with a hash of each other node's position relative to known nodes."""
    slot_ids = dict(known_ids)
    for node in root.walk():
        prev_known_id, occurrences = None, Counter()
        for child in node.children:
            if child in known_ids:
                prev_known_id = known_ids[child]
            else:
                position_key = f"{slot_ids[node]}/{prev_known_id}/{child.label}"
                occurrences[position_key] += 1
                slot_ids[child] = _hash_text(
                    f"{position_key}/{occurrences[position_key]}"
                )
    return slot_ids


def _merge_layouts(host: str, shapes: Iterable[str]) -> Iterator[tuple]:
    template = merge_trees(map(from_shape, shapes))
    parent_slots = {template: _NO_PARENT}
    nodes_by_path = defaultdict(list)
    for slot, (node, path) in enumerate(zip(template.walk(), template.paths())):
        parent_slots.update(dict.fromkeys(node.children, slot))
        nodes_by_path[_hash_text(path)].append(
            (slot, parent_slots.pop(node), node.label)
        )
    for path, nodes in nodes_by_path.items():
        yield host, path, nodes


def _align_layouts(layouts: DataFrame, templates: DataFrame) -> DataFrame:
    """Align each layout with its host's template and return the ``slots`` of its nodes.

    Only nodes with the same label path can match, so a layout is joined to those nodes only.
    """
    shapes_df = layouts.select(*_LAYOUT_KEY, "shape")
    paths_df = flat_map(
        shapes_df, _hash_label_paths, "host string, layout long, path long"
    )
    template_nodes_df = (
        join_lookup(paths_df, templates, ["host", "path"])
        .groupBy(*_LAYOUT_KEY)
        .agg(sort_array(flatten(collect_list("nodes"))).alias("nodes"))
    )
    joined_df = shapes_df.join(template_nodes_df, _LAYOUT_KEY, "left")
    return stored(
        flat_map(
            joined_df, _align_layout, "host string, layout long, slots array<long>"
        )
    )


def _hash_label_paths(host: str, layout: int, shape: str) -> Iterator[tuple]:
    for path in set(from_shape(shape).paths()):
        yield host, layout, _hash_text(path)


def _align_layout(
    host: str, layout: int, shape: str, nodes: Sequence[dict] | None
) -> Iterator[tuple]:
    """Map nodes to template slots. Unmatched nodes (e.g. out of order) get position-based ids."""
    nodes_by_slot = {_NO_PARENT: Node("")}
    for entry in nodes or []:
        nodes_by_slot[entry["slot"]] = Node(entry["label"])
        nodes_by_slot[entry["parent"]].children.append(nodes_by_slot[entry["slot"]])
    slots_by_node = {node: slot for slot, node in nodes_by_slot.items()}
    page = from_shape(shape)
    dummy_root = Node("", [page])
    slots = _assign_slot_ids(
        dummy_root,
        {
            node: slots_by_node[template_node]
            for node, template_node in match_trees(
                dummy_root, nodes_by_slot[_NO_PARENT]
            )
        },
    )
    yield host, layout, [slots[node] for node in page.walk()]


def _extract_slot_texts(
    host: str, blocks: Sequence[dict], slots: Sequence[int]
) -> Iterator[tuple]:
    """Yield a page's distinct texts per slot, flagging the first so the page is counted once."""
    seen_slots = set()
    for slot, *block in {
        (slots[entry["node"]], *entry["block"].values()) for entry in blocks
    }:
        yield host, slot, slot not in seen_slots, *block
        seen_slots.add(slot)


def _aggregate_slot_texts(slot_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    text_stats_df = stored(
        slot_texts.groupBy("host", "slot", "digest").agg(
            count("*").alias("pages"),
            count_if("opens_slot").alias("opened"),
            F.max("chars").alias("chars"),
            F.max("prose").alias("prose"),
        )
    )
    slot_stats_df = text_stats_df.groupBy("host", "slot").agg(
        F.sum("opened").alias("slot_pages"),
        F.min("pages").alias("rarest"),
        F.sum("prose").alias("new_prose"),
        (F.sum("chars") / F.sum(col("chars") * col("pages"))).alias("variety"),
    )
    slot_stats_df = stored(slot_stats_df)
    host_stats_df = slot_stats_df.groupBy("host").agg(
        F.max(struct("new_prose", "variety")).variety.alias("main_variety"),
        F.max("slot_pages").alias("host_pages"),
    )
    slot_stats_df = join_lookup(slot_stats_df, host_stats_df, ["host"])
    page_count = col("pages")
    # Two pages may share a paragraph by chance, so with only two the whole slot must match.
    is_constant = (page_count >= _CONSTANT_TEXT_RATIO * col("slot_pages")) & (
        (page_count > 2) | (col("rarest") == 2)
    )
    is_rotating = col("variety") < _ROTATING_DISTINCT_RATIO * col("main_variety")
    recurring_df = (
        join_lookup(text_stats_df.filter(page_count > 1), slot_stats_df, _SLOT_KEY)
        .filter(is_constant | is_rotating)
        .select(*_SLOT_KEY, "digest", is_constant.alias("is_constant"))
    )
    usual_chars = (col("new_prose") / col("host_pages")).alias("usual_chars")
    return slot_stats_df.select(*_SLOT_KEY, usual_chars), stored(recurring_df)


def _apply_wrappers(wrappers: Wrappers, pages: DataFrame) -> DataFrame:
    """Return ``usual_chars`` by node and constant and rotating block indices per distinct page."""
    schema = (
        "host string, page long, shape string, nodes array<int>, digests array<long>"
    )
    outlines_df = flat_map(
        pages.select(*_PAGE_KEY, "html"), _hash_page_blocks, schema
    ).distinct()
    outlines_df = stored(outlines_df.withColumn("layout", xxhash64("shape")))
    aligned_df = _align_layouts(_count_pages_by_layout(outlines_df), wrappers.templates)

    nodes_df = aligned_df.select(
        *_LAYOUT_KEY, posexplode("slots").alias("node", "slot")
    )
    chars_by_node = sort_array(collect_list(struct("node", "usual_chars"))).usual_chars
    layout_chars_df = (
        join_lookup(nodes_df, wrappers.slots, _SLOT_KEY, "left")
        .groupBy(*_LAYOUT_KEY)
        .agg(chars_by_node.alias("usual_chars"))
    )
    slots = transform("nodes", lambda node: col("slots")[node]).alias("slot")
    blocks_df = (
        join_lookup(outlines_df, aligned_df, _LAYOUT_KEY)
        .select(*_PAGE_KEY, slots, col("digests").alias("digest"))
        .select(
            *_PAGE_KEY, posexplode(arrays_zip("slot", "digest")).alias("at", "block")
        )
        .select(*_PAGE_KEY, "at", "block.*")
    )
    is_constant = col("is_constant")
    block_idx = col("at")
    matches_df = (
        join_lookup(blocks_df, wrappers.texts, [*_SLOT_KEY, "digest"])
        .groupBy(*_PAGE_KEY)
        .agg(
            collect_list(when(is_constant, block_idx)).alias("constant"),
            collect_list(when(~is_constant, block_idx)).alias("rotating"),
        )
    )
    page_chars_df = join_lookup(
        outlines_df.select(*_PAGE_KEY, "layout"), layout_chars_df, _LAYOUT_KEY
    ).drop("layout")
    return stored(page_chars_df.join(matches_df, _PAGE_KEY, "left"))


def _hash_page_blocks(host: str, page: int, html: str) -> Iterator[tuple]:
    root, blocks = parse_html(html)
    node_indices = {node: i for i, node in enumerate(root.walk())}
    nodes = [node_indices[block.node] for block in blocks]
    yield host, page, root.shape(), nodes, [_hash_text(block.text) for block in blocks]


def _extract_article(
    page_id: int | None,
    url: str | None,
    html: str,
    usual_chars: Sequence[float | None] | None,
    constant: Sequence[int] | None,
    rotating: Sequence[int] | None,
) -> Iterator[tuple]:
    root, blocks = parse_html(html)
    titles = find_article_titles(root)
    boilerplate = find_boilerplate_nodes(root, blocks)
    chars_by_node = {
        node: chars
        for node, chars in zip(root.walk(), usual_chars or [])
        if chars is not None and node not in titles and node not in boilerplate
    }
    # A series of articles may legitimately share a title or reuse a small set of subheadings.
    constant = {i for i in constant or [] if blocks[i].node not in titles}
    rotating = {i for i in rotating or [] if blocks[i].node.tag not in HEADING_TAGS}

    def exclude_blocks(indices: set[int]) -> list[TextBlock]:
        return [block for i, block in enumerate(blocks) if i not in indices]

    def select_article_blocks(remaining_blocks: Sequence[TextBlock]) -> list[TextBlock]:
        content = [block for block in remaining_blocks if block.node not in boilerplate]
        return find_article_blocks(
            root, content, {b.node: chars_by_node.get(b.node, 0) for b in content}
        )

    template_indices = constant | rotating
    if _is_duplicate_content(blocks, exclude_blocks(template_indices), chars_by_node):
        template_indices = set()
    recurring_indices = rotating | _find_repeated_entries(blocks)
    if ambiguous_indices := {
        i
        for i in template_indices & recurring_indices
        if blocks[i].node not in boilerplate
    }:
        article_nodes = find_article_nodes(
            root, select_article_blocks(exclude_blocks(template_indices)), boilerplate
        )
        template_indices -= {
            i for i in ambiguous_indices if blocks[i].node in article_nodes
        }
    text = "\n".join(
        [
            block.text
            for block in select_article_blocks(exclude_blocks(template_indices))
        ]
    )
    yield page_id, url, text, len(text), len(template_indices)


def _find_repeated_entries(blocks: Sequence[TextBlock]) -> set[int]:
    """Return the block indices of lists and table columns that repeat a value, such as "yes".

    Entries share a slot, so if there are many, nearly every page has each value somewhere in it.
    """
    counts = Counter((block.node, block.text) for block in blocks)
    nodes = {
        node
        for (node, _), n in counts.items()
        if n > 1 and node.tag in ("td", "li", "dd")
    }
    return {i for i, block in enumerate(blocks) if block.node in nodes}


def _is_duplicate_content(
    blocks: Sequence[TextBlock],
    remaining_blocks: Sequence[TextBlock],
    usual_chars: Mapping[Node, float],
) -> bool:
    """Check whether most of the page's text in the host's main slot would count as template."""
    main_node = max(usual_chars, key=usual_chars.get, default=None)
    total_chars, remaining_chars = (
        sum(len(b.text) for b in group if b.node is main_node)
        for group in (blocks, remaining_blocks)
    )
    return 2 * remaining_chars < total_chars
