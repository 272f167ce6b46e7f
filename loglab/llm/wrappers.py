"""Extract the main text of web pages using wrappers induced from pages on the same host.

Each distinct DOM tree (layout) of a host is aligned with its most common one (the pivot) by simple tree
matching, and aligned nodes form a slot. Counts across pages identify each slot's constant texts, which
are treated as template, while varying slots are treated as content. Ads and comments also vary, so
content is restricted to the region with the most varying text, excluding elements marked as boilerplate.

Pages are parsed once. Wrapper induction shuffles only trees and block hashes, and the largest group
collected in one task is a single layout's nodes, regardless of how many pages the host has.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglab.llm.corpus import (
    map_arrays,
    map_texts,
    pack_row,
    eager_shuffle_cleanup,
    unpack_row,
    valid_utf8,
)
from loglab.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    Block,
    Tree,
    match_trees,
    parse_page,
)
from loglab.llm.quality_model import url_host
from loglab.operators.joins import lookup_join
from loglab.session import spool

INT_LIST_TYPE = pa.list_(pa.int32())
PARSED_ARROW_TYPE = pa.struct(
    {
        "tree": pa.struct(
            {
                "parents": INT_LIST_TYPE,
                "labels": pa.list_(pa.string()),
                "kinds": INT_LIST_TYPE,
            }
        ),
        "blocks": pa.list_(
            pa.struct({"node": pa.int32(), "text": pa.string(), "linked": pa.int32()})
        ),
        "edition": pa.int64(),
    }
)
PARSED_SCHEMA = (
    "tree struct<parents: array<int>, labels: array<string>, kinds: array<int>>, "
    "blocks array<struct<node: int, text: string, linked: int>>, edition bigint"
)
# Node roles: varying text is dropped, kept, or kept as part of a marked-up article.
DROPPED, CONTENT, ARTICLE_CONTENT = 0, 1, 2


@dataclass(frozen=True)
class WrapperRules:
    """Thresholds for classifying a slot's text as template.

    A text is constant if it appears in a slot on at least two pages and on at least `constant_share` of
    the pages with that slot. Inside a marked-up article, the slot also needs `article_pages` pages. A slot
    is rotating boilerplate if at most `rotating_share` of its characters remain after deduplication, and
    a menu if more than `link_share` of them are in links.
    """

    constant_share: float = 0.8
    article_pages: int = 3
    rotating_share: float = 0.2
    link_share: float = 0.6


@dataclass(frozen=True)
class Templates:
    """Host templates learned from a crawl: `pivots` for layout alignment and per-slot statistics in `slots`."""

    pivots: DataFrame
    slots: DataFrame

    def save(self, folder: str) -> None:
        """Write both tables as Parquet under `folder`. They must not already exist."""
        self.pivots.write.parquet(f"{folder}/pivots")
        self.slots.write.parquet(f"{folder}/slots")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Templates:
        return cls(
            spark.read.parquet(f"{folder}/pivots"),
            spark.read.parquet(f"{folder}/slots"),
        )


def induce_templates(
    pages: DataFrame, rules: WrapperRules = WrapperRules()
) -> Templates:
    """Learn host templates for reuse in later crawls, which may have too few pages per host to infer them.

    Templates store trees, hashes and counts, but no text. Pages with a null or malformed URL are excluded
    and duplicates count once. An empty input yields templates that have no effect on extraction.
    """
    parsed = spool(
        _with_parsed_html(pages).drop("row", "texts").filter("host IS NOT NULL")
    )
    layouts, pivots = _align_layouts(parsed)
    return Templates(pivots, spool(_compute_slot_stats(parsed, layouts, rules)))


def extract_main_text(
    pages: DataFrame,
    rules: WrapperRules = WrapperRules(),
    known: Templates | None = None,
) -> DataFrame:
    """Return every row of `pages` with `html` replaced by its main `text`. Requires `url` and `html` columns.

    The text consists of all content blocks in document order, joined by a single space, with character
    references decoded and whitespace collapsed. Null or empty HTML yields an empty string. Pages on a
    host that share an article, including duplicate rows, count as one page. A page that is the only one
    on its host, or has a null or malformed URL, has no constant text and is classified by its markup
    and links alone. Other columns pass through, except that an existing `text` column is overwritten.

    If `known` templates from an earlier crawl are given, each slot uses the statistics of the crawl with
    more pages for that slot, preferring `pages` on ties. New hosts and slots use `pages` only.
    """
    parsed = spool(_with_parsed_html(pages), compression="zstd")
    with eager_shuffle_cleanup(pages.sparkSession):
        layouts, _ = _align_layouts(parsed, known)
        slot_stats = _compute_slot_stats(parsed, layouts, rules)
        if known is not None:
            slot_stats = _merge_slot_stats(slot_stats, known.slots, layouts)
        wrappers = spool(_build_wrappers(layouts, slot_stats, rules))
    with_wrappers = lookup_join(parsed, wrappers, ["layout"], counts=layouts)
    content = with_wrappers.select("row", _content_blocks(rules).alias("content"))
    # If most blocks of a marked-up article are constant, the host's pages are mostly versions of that article.
    constant_margin = "aggregate(content, 0, (n, block) -> n + if(block.in_article, if(block.is_constant, 1, -1), 0))"
    classified = content.selectExpr(
        "*", f"explode(array({constant_margin} > 0)) AS is_version"
    )
    main_texts = F.expr(
        "filter(content, block -> NOT block.is_constant OR block.in_article AND is_version).text"
    )
    return unpack_row(classified, text=F.array_join(main_texts, " "))


def describe_templates(
    pages: DataFrame, rules: WrapperRules = WrapperRules()
) -> DataFrame:
    """Summarize the templates `extract_main_text` learns, with one row per `host` and slot containing text.

    Each row has the slot's `path`, `n_pages` (pages with text in the slot), `n_constant_texts`,
    `varying_chars` and `is_content` (whether any layout keeps varying text from the slot).
    """
    parsed = spool(_with_parsed_html(pages).drop("row", "texts"))
    layouts, _ = _align_layouts(parsed)
    slot_stats = spool(_compute_slot_stats(parsed, layouts, rules))
    paths_sql = (
        "aggregate(arrays_zip(tree.parents, tree.labels), CAST(array() AS array<string>), "
        "(paths, node) -> array_append(paths, concat_ws('/', get(paths, node.parents), node.labels)))"
    )
    joined = layouts.join(
        _build_wrappers(layouts, slot_stats, rules), "layout"
    ).withColumn("paths", F.expr(paths_sql))
    nodes = joined.selectExpr(
        "host", "inline(arrays_zip(slots, paths, roles)) AS (slot, path, role)"
    )
    slot_paths = nodes.groupBy("host", "slot").agg(
        F.min("path").alias("path"), F.max("role").alias("role")
    )
    return slot_paths.join(slot_stats, "slot").selectExpr(
        "host",
        "path",
        "n_pages",
        "size(constants) AS n_constant_texts",
        "varying_chars",
        f"role <> {DROPPED} AND varying_chars > 0 AS is_content",
    )


def slots_of(tree: Tree, pivot: Tree, site: int) -> list[int]:
    """Return each node's slot ID, which is consistent across all layouts of a site.

    A node matched to a pivot node takes that node's slot. Unmatched nodes share a slot if they have the
    same parent slot and label, so subtrees missing from the pivot are also compared across pages.
    """
    matches = (
        {node: node for node in range(len(tree.parents))}
        if tree == pivot
        else match_trees(tree, pivot)
    )
    slots, used_slots = [], set()
    for node, (parent, label) in enumerate(zip(tree.parents, tree.labels)):
        slot = _hash_text(
            f"{site} {matches[node]}" if node in matches else f"{slots[parent]}/{label}"
        )
        while slot in used_slots:
            slot = _hash_text(str(slot))
        used_slots.add(slot)
        slots.append(slot)
    return slots


def assign_node_roles(
    tree: Tree, varying_chars: dict[int, int], template_nodes: set[int]
) -> list[int]:
    """Return each node's role, given its varying character count and the set of nodes in template slots.

    The content region is the marked-up article enclosing the node with the most varying text. If there is
    none, it is the smallest subtree containing that node and a varying title, or else the whole page.
    """
    nodes = range(len(tree.parents))
    is_boilerplate = _flag_boilerplate_nodes(tree, varying_chars)
    in_article = _propagate_flags(tree, [kind == ARTICLE for kind in tree.kinds])
    candidates = [
        node for node in nodes if varying_chars.get(node) and not is_boilerplate[node]
    ]
    body = max(
        candidates,
        key=lambda node: (node not in template_nodes, varying_chars[node]),
        default=0,
    )
    if article_titles := [
        node for node in candidates if in_article[node] and tree.tag(node) == "h1"
    ]:
        body = body if in_article[body] else article_titles[0]
    titles = [node for node in candidates if tree.tag(node) == "h1"]

    title_ancestors = {
        node for title in titles if title != body for node in tree.lineage(title)
    }
    lineage = list(tree.lineage(body))
    regions = [node for node in lineage if tree.kinds[node] == ARTICLE] or [
        n for n in lineage if n in title_ancestors
    ]
    region = regions[0] if regions else 0
    # A page may contain several sibling articles.
    is_peer = [
        (tree.parents[node], tree.labels[node])
        == (tree.parents[region], tree.labels[region])
        for node in nodes
    ]
    in_region = _propagate_flags(
        tree,
        (
            is_peer
            if tree.kinds[region] == ARTICLE
            else [node == region for node in nodes]
        ),
    )
    is_content = [
        (in_region[node] or node in titles)
        and not is_boilerplate[node]
        and node not in template_nodes
        for node in nodes
    ]
    return [
        (
            (ARTICLE_CONTENT if in_article[node] else CONTENT)
            if is_content[node]
            else DROPPED
        )
        for node in nodes
    ]


def _with_parsed_html(pages: DataFrame) -> DataFrame:
    """Return each `row` with its `tree`, its `site`, `layout` and `edition` keys, block metadata and `texts`."""
    page = map_texts(_parse_pages, PARSED_SCHEMA, valid_utf8("html")).alias("page")
    parsed = pages.select(
        pack_row().dropFields("html").alias("row"), url_host("url").alias("host"), page
    )
    site = F.xxhash64("host", F.when(F.isnull("host"), F.col("page.edition")))
    block_metadata = "struct(block.node, xxhash64(block.text) AS hash, length(block.text) AS chars, block.linked)"
    return parsed.select(
        "row",
        "host",
        site.alias("site"),
        F.xxhash64(site, "page.tree").alias("layout"),
        "page.edition",
        "page.tree",
        F.expr(f"transform(page.blocks, block -> {block_metadata}) AS blocks"),
        F.col("page.blocks.text").alias("texts"),
    )


def _align_layouts(
    parsed: DataFrame, known: Templates | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return two tables: each `layout` with its `tree`, node `slots` and `n_rows`, and each `site` with its `pivot`."""

    def align_batch(trees: pa.Array, pivots: pa.Array, sites: pa.Array) -> pa.Array:
        return pa.array(
            map(
                slots_of,
                _trees_from_arrow(trees),
                _trees_from_arrow(pivots),
                sites.to_pylist(),
            ),
            pa.list_(pa.int64()),
        )

    layouts = spool(
        parsed.groupBy("host", "site", "layout", "tree").agg(
            F.count("*").alias("n_rows")
        )
    )
    pivot = F.max_by(
        "tree", F.struct("n_rows", F.size("tree.parents"), "layout")
    ).alias("pivot")
    pivots = layouts.groupBy("site").agg(pivot)
    if known is not None:
        # Slot IDs derive from the pivot's nodes, so a known site must reuse its existing pivot.
        joined = pivots.join(
            known.pivots.withColumnRenamed("pivot", "earlier"), "site", "left"
        )
        pivots = joined.select("site", F.coalesce("earlier", "pivot").alias("pivot"))
    pivots = spool(pivots)
    slots = map_arrays(align_batch, "array<bigint>", "tree", "pivot", "site").alias(
        "slots"
    )
    return (
        spool(
            lookup_join(layouts, pivots, ["site"]).select(
                "host", "layout", "tree", "n_rows", slots
            )
        ),
        pivots,
    )


def _compute_slot_stats(
    parsed: DataFrame, layouts: DataFrame, rules: WrapperRules
) -> DataFrame:
    """Return each non-empty `slot` with its constant text hashes (`constants`) and varying character counts."""
    editions = parsed.groupBy("site", "edition").agg(
        F.min(F.struct("layout", "blocks")).alias("page")
    )
    pages = lookup_join(
        spool(editions.select("page.*")), layouts.select("layout", "slots"), ["layout"]
    )
    slot_blocks = "transform(blocks, block -> struct(slots[block.node] AS slot, block.hash, block.chars, block.linked))"
    texts = pages.selectExpr(f"inline(array_distinct({slot_blocks}))").groupBy(
        "slot", "hash", "chars"
    )
    texts = spool(texts.agg(F.count("*").alias("n"), F.max("linked").alias("linked")))
    page_slots = pages.selectExpr(
        "explode(array_distinct(transform(blocks, block -> slots[block.node]))) AS slot"
    )
    text_stats = lookup_join(
        texts,
        spool(page_slots.groupBy("slot").agg(F.count("*").alias("n_pages"))),
        ["slot"],
    )

    is_constant = (F.col("n") >= 2) & (
        F.col("n") >= rules.constant_share * F.col("n_pages")
    )

    def sum_varying(n_chars: Column) -> Column:
        return F.sum(F.when(is_constant, 0).otherwise(n_chars))

    # Constants appear on most pages, so each collected list is roughly bounded by one page's block count.
    return text_stats.groupBy("slot", "n_pages").agg(
        F.collect_list(F.when(is_constant, F.col("hash"))).alias("constants"),
        sum_varying(F.col("chars")).alias("varying_chars"),
        sum_varying(F.col("linked")).alias("linked_chars"),
        sum_varying(F.col("chars") * F.col("n")).alias("shown_chars"),
    )


def _merge_slot_stats(
    new_stats: DataFrame, known_stats: DataFrame, layouts: DataFrame
) -> DataFrame:
    """For each slot in `layouts`, keep the row from `new_stats` or `known_stats` that is based on more pages."""
    matched = known_stats.join(
        layouts.select(F.explode("slots").alias("slot")).distinct(), "slot", "left_semi"
    )
    combined = new_stats.withColumn("is_new", F.lit(True)).unionByName(
        matched.withColumn("is_new", F.lit(False))
    )
    best = F.max_by(
        F.struct(*new_stats.drop("slot").columns), F.struct("n_pages", "is_new")
    ).alias("best")
    return combined.groupBy("slot").agg(best).select("slot", "best.*")


def _build_wrappers(
    layouts: DataFrame, slot_stats: DataFrame, rules: WrapperRules
) -> DataFrame:
    """Return each `layout` with per-node arrays of `roles`, slot `constants` and slot page counts (`n_pages`)."""

    def choose_batch_roles(trees: pa.Array, *char_counts: pa.Array) -> pa.Array:
        layout_stats = zip(
            _trees_from_arrow(trees), *(column.to_pylist() for column in char_counts)
        )
        return pa.array(
            [_choose_roles(*layout, rules) for layout in layout_stats], INT_LIST_TYPE
        )

    nodes = layouts.select("layout", F.posexplode("slots").alias("node", "slot"))
    node_stats = lookup_join(nodes, spool(slot_stats), ["slot"], "left").drop("slot")
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct(*node_stats.drop("layout").columns))
    ).alias("nodes")
    layout_nodes = (
        node_stats.groupBy("layout").agg(sorted_nodes).join(layouts, "layout")
    )
    char_counts = (
        F.col(f"nodes.{name}_chars") for name in ("varying", "linked", "shown")
    )
    roles = map_arrays(choose_batch_roles, "array<int>", "tree", *char_counts).alias(
        "roles"
    )
    return layout_nodes.select("layout", roles, "nodes.constants", "nodes.n_pages")


def _content_blocks(rules: WrapperRules) -> Column:
    """Build an array of a page's blocks in content nodes, each with `text`, `in_article` and `is_constant`."""

    def classify_block(block: Column, text: Column) -> Column:
        role, constants, n_pages = (
            F.get(name, block.node) for name in ("roles", "constants", "n_pages")
        )
        in_article = role == ARTICLE_CONTENT
        is_constant = F.array_contains(constants, block.hash) & (
            ~in_article | (n_pages >= rules.article_pages)
        )
        classified = F.struct(
            text.alias("text"),
            in_article.alias("in_article"),
            is_constant.alias("is_constant"),
        )
        return F.when(role != DROPPED, classified)

    return F.array_compact(F.zip_with("blocks", "texts", classify_block))


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = (parse_page(html.decode()) for html in pages.to_pylist())
    return pa.array(
        [(tree, blocks, _hash_article_text(tree, blocks)) for tree, blocks in parsed],
        PARSED_ARROW_TYPE,
    )


def _hash_article_text(tree: Tree, blocks: list[Block]) -> int:
    """Hash a page's candidate article text, so duplicates match regardless of surrounding boilerplate."""
    char_counts = dict.fromkeys(range(len(tree.parents)), 0)
    for node, text, linked_chars in blocks:
        char_counts[node] += len(text) - linked_chars + 1
    roles = assign_node_roles(tree, char_counts, set())
    if ARTICLE_CONTENT not in roles:
        roles = [not flag for flag in _flag_boilerplate_nodes(tree, char_counts)]
    return _hash_text("\n".join(text for node, text, _ in blocks if roles[node]))


def _choose_roles(
    tree: Tree,
    unique_chars: list,
    link_chars: list,
    total_chars: list,
    rules: WrapperRules,
) -> list[int]:
    """Assign a layout's node roles from each slot's varying character counts: deduplicated, in links and total."""
    varying_chars = {
        node: n_chars - link_chars[node] + 1
        for node, n_chars in enumerate(unique_chars)
        if n_chars
    }
    in_article = _propagate_flags(tree, [kind == ARTICLE for kind in tree.kinds])
    max_chars = max(varying_chars.values(), default=0)
    menus = {
        node
        for node in varying_chars
        if link_chars[node] > rules.link_share * unique_chars[node]
    }
    rotating = {
        node
        for node in varying_chars
        if unique_chars[node] <= rules.rotating_share * total_chars[node]
    }
    # Linked titles and article paragraphs are not menus, and the slot with the most text never counts as rotating.
    template_nodes = {
        node
        for node in menus
        if tree.tag(node) not in (HEADINGS | {"p"} if in_article[node] else {"h1"})
    }
    template_nodes |= {
        node
        for node in rotating
        if not in_article[node] and varying_chars[node] < max_chars
    }
    return assign_node_roles(tree, varying_chars, template_nodes)


def _flag_boilerplate_nodes(tree: Tree, char_counts: dict[int, int]) -> list[bool]:
    """Flag nodes within boilerplate elements, exempting containers that enclose the title and most of the text."""
    subtree_chars = [char_counts.get(node, 0) for node in range(len(tree.parents))]
    has_title = [tree.tag(node) in ("h1", "main") for node in range(len(tree.parents))]
    for node in range(len(subtree_chars) - 1, 0, -1):
        subtree_chars[tree.parents[node]] += subtree_chars[node]
        has_title[tree.parents[node]] |= has_title[node]
    is_container = [
        titled and 2 * n_chars > subtree_chars[0]
        for titled, n_chars in zip(has_title, subtree_chars)
    ]
    return _propagate_flags(
        tree,
        [
            kind == FURNITURE and not exempt
            for kind, exempt in zip(tree.kinds, is_container)
        ],
    )


def _propagate_flags(tree: Tree, flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for node in range(1, len(flags)):
        flags[node] = flags[node] or flags[tree.parents[node]]
    return flags


def _trees_from_arrow(column: pa.Array) -> list[Tree]:
    return [Tree(**fields) for fields in column.to_pylist()]


def _hash_text(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1
