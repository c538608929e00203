"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed map-side. Only their layouts and text fingerprints are shuffled and counted, so
even the largest host is distributed across all tasks.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.llm import wrappers
from casemill.llm.frames import pack_rows, broadcast_or_salted_join, unpack_rows
from casemill.llm.html_outline import Node, parse_outline
from casemill.llm.urls import url_host
from casemill.llm.wrappers import Slot

# Text is template text if it appears in the same slot on at least this fraction of a group's pages
# (minimum two). A group is all of a host's pages, those with the slot, or those with one layout.
CONSTANT_TEXT_THRESHOLD = 0.8

_TREES_PER_MERGE = 32
_TREE_CACHE_SIZE = 256
_PAGE_SUMMARY_SCHEMA = "layout string, story bigint, blocks array<struct<node: bigint, text: bigint, prose: bigint>>"
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("node", "text", "prose"), pa.int64()))
)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` as JSON. Duplicate pages are counted once."""
    summaries = pages.select(
        _host_column(),
        F.arrow_udf(_summarize_pages, _PAGE_SUMMARY_SCHEMA)(_html_bytes()).alias(
            "page"
        ),
    )
    outlines = materialize(summaries.select("host", "page.*").distinct(), "outlines")
    outlines = outlines.filter(F.size("blocks") > 0)
    layouts = outlines.groupBy("host", "layout").agg(F.count("*").alias("layout_pages"))
    layouts = materialize(layouts, "layouts")
    trees = _build_slot_trees(layouts)
    usages = _compute_slot_usage(outlines, _map_layouts_to_slots(layouts, trees))
    wrapper = F.arrow_udf(_annotate_trees, "string")("tree", "usages").alias("wrapper")
    return usages.join(trees, "host").select("host", wrapper)


def extract_main_text(pages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``text``: the article in ``html``, with boilerplate and host template text removed.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines; ``<br>`` ends a block. Wrappers are induced from ``pages`` unless they
    are provided in ``known``.

    The text is empty if the HTML is null or has no article. URLs without a host, including nulls,
    share one wrapper. Pages with an unknown host or layout fall back to single-page extraction.
    Duplicate rows get the same text, pages are never truncated, and empty input returns no rows.
    """
    known = induce_wrappers(pages) if known is None else known
    packed = pack_rows(pages, _host_column(), _html_bytes())
    with_wrappers = broadcast_or_salted_join(
        packed, known, ["host"], _estimate_row_bytes("wrapper"), "left"
    )
    text = F.arrow_udf(_extract_main_text_batch, "string")("wrapper", "html")
    return unpack_rows(with_wrappers.withColumn("text", text), "text")


def _build_slot_trees(layouts: DataFrame) -> DataFrame:
    """Return each host's ``pages`` count and a ``tree`` with a slot for every node of every layout.

    Trees are merged in small groups, most frequent first, until one remains per host.
    """
    layout_counts = layouts.groupBy("host").agg(F.count("*").alias("groups"))
    trees = broadcast_or_salted_join(
        layouts, layout_counts, ["host"], F.octet_length("host") + 32
    )
    trees = trees.withColumnsRenamed({"layout": "tree", "layout_pages": "pages"})
    sorted_trees = F.sort_array(F.collect_list(F.struct(-F.col("pages"), "tree")))[
        "tree"
    ]
    tree = F.arrow_udf(_align_trees, "string")("trees").alias("tree")
    while True:
        trees = trees.withColumn("groups", F.ceil(F.col("groups") / _TREES_PER_MERGE))
        grouped = trees.groupBy("host", "groups", F.pmod(F.xxhash64("tree"), "groups"))
        tree_lists = grouped.agg(
            F.sum("pages").alias("pages"), sorted_trees.alias("trees")
        )
        merged = tree_lists.select("host", "groups", "pages", tree)
        trees, num_partial = materialize_counted(
            merged, "slot-trees", F.count_if(F.col("groups") > 1)
        )
        if not num_partial:
            return trees.drop("groups")


def _map_layouts_to_slots(layouts: DataFrame, trees: DataFrame) -> DataFrame:
    """Map each layout's nodes to ``slots``, keeping ``layout_pages`` and the host's ``pages``."""
    slots = F.arrow_udf(_assign_slot_ids, "array<bigint>")("tree", "layout").alias(
        "slots"
    )
    joined = broadcast_or_salted_join(
        layouts, trees, ["host"], _estimate_row_bytes("tree")
    )
    layout_slots = joined.select("host", _layout_hash(), "layout_pages", "pages", slots)
    return materialize(layout_slots, "placed-layouts")


def _count_slot_texts(outlines: DataFrame, layout_slots: DataFrame) -> DataFrame:
    """Count pages per slot and text (``count``) and per slot (``slot_pages``)."""
    blocks = outlines.select("host", _layout_hash(), "story", F.inline("blocks"))
    layout_text_counts = blocks.groupBy("host", "layout", "node", "text", "prose").agg(
        F.count("*").alias("count"),
        F.min("story").alias("least"),
        F.max("story").alias("greatest"),
    )
    row_bytes = F.octet_length("host") + 48
    layout_text_counts = broadcast_or_salted_join(
        layout_text_counts,
        layout_slots,
        ["host", "layout"],
        row_bytes + 8 * F.size("slots"),
    )
    slot = F.get("slots", F.col("node").cast("int")).alias("slot")
    slot_text_counts = layout_text_counts.groupBy(
        "host", "pages", slot, "text", "prose"
    ).agg(
        F.sum("count").alias("count"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.bool_or(_is_template_text("layout_pages")).alias("frames_layout"),
    )
    layouts_by_slot = layout_slots.withColumn("slot", F.explode("slots")).groupBy(
        "host", "slot"
    )
    slot_page_counts = layouts_by_slot.agg(F.sum("layout_pages").alias("slot_pages"))
    return broadcast_or_salted_join(
        slot_text_counts, slot_page_counts, ["host", "slot"], row_bytes
    )


def _compute_slot_usage(outlines: DataFrame, layout_slots: DataFrame) -> DataFrame:
    """Aggregate the page counts per slot and text into each host's ``usages``."""
    is_host_template = _is_constant("pages")
    is_family_template = F.col("frames_layout") | _is_template_text("slot_pages")
    prose_length = F.col("prose") * F.col("count")
    counts = _count_slot_texts(outlines, layout_slots)
    per_slot = counts.groupBy("host", "slot").agg(
        F.collect_list(F.when(is_host_template, F.col("text"))).alias("template"),
        F.sum(prose_length).alias("total"),
        F.sum(
            F.when(is_host_template | is_family_template, 0).otherwise(prose_length)
        ).alias("varying"),
        F.collect_list(F.when(is_family_template, F.col("text"))).alias(
            "family_template"
        ),
    )
    usage = F.struct(*wrappers.SlotUsage._fields)
    return per_slot.groupBy("host").agg(F.collect_list(usage).alias("usages"))


def _is_constant(pages: str) -> Column:
    return F.col("count") >= F.greatest(
        F.col(pages) * CONSTANT_TEXT_THRESHOLD, F.lit(2)
    )


def _is_template_text(pages: str) -> Column:
    """Check that a text is constant and appears in more than one story.

    A small group of pages may all be versions of one story, whose shared text is not a template.
    """
    return _is_constant(pages) & (F.col("least") != F.col("greatest"))


def _layout_hash() -> Column:
    return F.xxhash64("layout").alias("layout")


def _host_column() -> Column:
    return url_host(F.col("url")).alias("host")


def _html_bytes() -> Column:
    return F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")


def _estimate_row_bytes(tree_col: str) -> Column:
    return F.octet_length("host") + F.octet_length(tree_col) + 32


def _summarize_pages(pages: pa.Array) -> pa.Array:
    """Return each page's layout, story fingerprint and distinct text fingerprints per node."""
    layouts, story_fingerprints, blocks = [], [], []
    for page in map(_parse_page, pages):
        node_blocks = (
            (i, block) for i, node in enumerate(page.walk()) for block in node.blocks
        )
        blocks.append(
            sorted(
                {
                    (i, wrappers.fingerprint(block), block.prose)
                    for i, block in node_blocks
                }
            )
        )
        layouts.append(Slot.layout_of(page).to_json())
        story_fingerprints.append(wrappers.story_fingerprint(page))
    columns = map(
        pa.array,
        (layouts, story_fingerprints, blocks),
        (pa.string(), pa.int64(), _BLOCKS_ARROW_TYPE),
    )
    return pa.StructArray.from_arrays(list(columns), ["layout", "story", "blocks"])


def _align_trees(hosts: pa.Array) -> pa.Array:
    trees = (
        wrappers.align_layouts(map(Slot.from_json, layouts.as_py()))
        for layouts in hosts
    )
    return pa.array([tree.to_json() for tree in trees], pa.string())


def _assign_slot_ids(trees: pa.Array, layouts: pa.Array) -> pa.Array:
    parse_tree = lru_cache(_TREE_CACHE_SIZE)(Slot.from_json)

    def get_slot_ids(tree: str, layout: str) -> list[int | None]:
        return wrappers.slot_numbers(parse_tree(tree), Slot.from_json(layout))

    pairs = zip(trees, layouts, strict=True)
    return pa.array(
        [get_slot_ids(tree.as_py(), layout.as_py()) for tree, layout in pairs],
        pa.list_(pa.int64()),
    )


def _annotate_trees(trees: pa.Array, hosts: pa.Array) -> pa.Array:
    annotated = (
        wrappers.annotate(
            Slot.from_json(tree), (wrappers.SlotUsage(**usage) for usage in usages)
        )
        for tree, usages in zip(trees.to_pylist(), hosts.to_pylist(), strict=True)
    )
    return pa.array([wrapper.to_json() for wrapper in annotated], pa.string())


def _extract_main_text_batch(known: pa.Array, pages: pa.Array) -> pa.Array:
    @lru_cache(_TREE_CACHE_SIZE)
    def parse_wrapper(wrapper: str | None) -> Slot:
        return Slot.from_json(wrapper) if wrapper else wrappers.align_layouts([])

    pairs = zip(known, pages, strict=True)
    texts = (
        wrappers.main_text(parse_wrapper(wrapper.as_py()), _parse_page(page))
        for wrapper, page in pairs
    )
    return pa.array(texts, pa.string(), size=len(pages))


def _parse_page(page: pa.BinaryScalar) -> Node:
    return parse_outline(page.as_py().decode("utf-8-sig", errors="replace"))
