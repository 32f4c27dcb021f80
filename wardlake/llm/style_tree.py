"""Main text extraction from web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). The DOMs of a host's
pages are merged into one tree. A node with the same layout and text on all pages is boilerplate; one whose
presentation or content varies is important. The merge is an aggregation by host and node, so a host of any size is
distributed across the cluster, and it shuffles only hashes. Each page is joined with only its own nodes, so no task
holds a host's whole tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    octet_length,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.llm.arrays import byte_slices
from wardlake.llm.frames import to_utf8_bytes, unique_column_names, settle
from wardlake.llm.html_blocks import Dom, hash63
from wardlake.llm.main_text import NodeImportance, main_text
from wardlake.llm.url_filter import extract_host
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import latest_per_key
from wardlake.sources.scratch import materialize_measured

_MAX_BYTES_PER_CHUNK = 1 << 20

_OUTLINE_TYPE = pa.struct(
    {
        "page": pa.int64(),
        "styles": pa.list_(pa.struct({"node": pa.int64(), "style": pa.int64()})),
        "blocks": pa.list_(
            pa.struct({"node": pa.int64(), "wording": pa.int64(), "size": pa.int64()})
        ),
    }
)


def _parse_html(html: bytes) -> Dom:
    return Dom(html.decode(errors="replace"))


def _build_outline(dom: Dom) -> tuple:
    """Hash the page's text, each node's style (the `look` values of its children), and each block's text.

    Digits are stripped from block text before hashing, so that dates and counters do not make boilerplate look unique.
    """
    styles = {
        element.node: hash63(
            ",".join([child.look for child in element.children]).encode()
        )
        for element in dom.elements
    }
    blocks = {
        (
            block.element.node,
            hash63(block.text.translate(None, b"0123456789")),
        ): block.text
        for block in dom.blocks
    }
    page_hash = hash63(b" ".join(block.text for block in dom.blocks))
    return (
        page_hash,
        list(styles.items()),
        [(*key, len(text)) for key, text in blocks.items()],
    )


def _extract_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        for chunk in byte_slices(pages, _MAX_BYTES_PER_CHUNK):
            yield pa.array(
                [
                    _build_outline(_parse_html(html))
                    for html in pages[chunk].to_pylist()
                ],
                _OUTLINE_TYPE,
            )


def _extract_node_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        for chunk in byte_slices(pages, _MAX_BYTES_PER_CHUNK):
            nodes = [
                sorted({element.node for element in _parse_html(html).elements})
                for html in pages[chunk].to_pylist()
            ]
            yield pa.array(nodes, pa.list_(pa.int64()))


def _outlines_with_host(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    outline = arrow_udf(_extract_outlines, from_arrow_type(_OUTLINE_TYPE))(
        to_utf8_bytes(html_col)
    ).alias("outline")
    with_host_df = pages.where(extract_host(url_col) != "").select(
        extract_host(url_col).alias("host"), outline
    )
    return with_host_df.select("host", "outline.*")


def build_site_style_trees(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per `host` and `node` that appears on two or more `pages`, with the `NodeImportance` fields.

    Presentation importance is the entropy of the node's styles. Content importance is one minus the mean entropy
    of its text blocks' distribution across pages. The logarithm base is the node's page count plus one, which
    discounts small samples. Duplicate pages count once, and pages without a host are excluded.
    """
    return _merge_outlines(_outlines_with_host(pages, url_col, html_col))


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    deduped_df = settle(latest_per_key(outlines, ["host", "page"], ["styles"]))

    count = col("count")
    entropy_norm = log(col("pages") + 1)
    style_stats_df = (
        deduped_df.select("host", inline("styles"))
        .groupBy("host", "node", "style")
        .count()
        .groupBy("host", "node")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            F.sum(count * log(count)).alias("sameness"),
        )
    )
    size = col("size")
    content_stats_df = (
        deduped_df.select("host", inline("blocks"))
        .groupBy("host", "node", "wording")
        .agg(F.count("*").alias("count"), F.max(size).alias("size"))
        .groupBy("host", "node")
        .agg(
            F.sum(size).alias("size"),
            (F.sum(size * log(count)) / F.sum(size)).alias("spread"),
        )
    )
    shared_nodes_df = settle(
        style_stats_df.where("pages > 1").join(
            content_stats_df, ["host", "node"], "left"
        )
    )
    content_importance = coalesce(1 - col("spread") / entropy_norm, lit(1.0))
    return shared_nodes_df.select(
        "host",
        "node",
        "pages",
        "styles",
        F.round(
            (log("pages") - col("sameness") / col("pages")) / entropy_norm, 6
        ).alias("presentation"),
        F.round(content_importance, 6).alias("content"),
        F.round(content_importance * coalesce(size, lit(0)) / col("pages"), 3).alias(
            "novel_bytes"
        ),
    )


def _build_page_trees(outlines: DataFrame, trees: DataFrame) -> DataFrame:
    """Build a JSON `tree` per `host` and `shape` (a hash of a page's sorted nodes), containing only those nodes.

    Pages with the same nodes share a row. A hash collision combines the nodes of both shapes, which does not affect
    the extracted text.
    """
    shapes_df = outlines.select(
        "host", sort_array("styles.node").alias("nodes")
    ).distinct()
    keys_df = shapes_df.select("host", xxhash64("nodes").alias("shape"), "nodes")
    keys_df = keys_df.select("host", "shape", explode("nodes").alias("node"))
    matched_df = LookupTable(
        trees.select("host", "node", *NodeImportance._fields), ["host", "node"]
    ).join(keys_df, "inner")
    tree_json = to_json(collect_list(struct("node", *NodeImportance._fields)))
    return matched_df.groupBy("host", "shape").agg(tree_json.alias("tree"))


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    @lru_cache(256)
    def parse_tree(tree_json: str | None) -> dict[int, NodeImportance]:
        return {
            entry.pop("node"): NodeImportance(**entry)
            for entry in json.loads(tree_json or "[]")
        }

    for pages, trees in batches:
        for chunk in byte_slices(pages, _MAX_BYTES_PER_CHUNK):
            rows = zip(pages[chunk].to_pylist(), trees[chunk].to_pylist())
            yield pa.array(
                [
                    main_text(_parse_html(html), parse_tree(tree_json))
                    for html, tree_json in rows
                ],
                pa.string(),
            )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add `text`: each page's main content without menus, headers, footers, adverts, forms, comments and markup.

    Character references are decoded, ASCII whitespace is collapsed, and blocks are joined by a single space. Null HTML
    or HTML with no text gives an empty string. If a page has no host or is its host's only page, extraction uses its
    markup alone. Duplicate rows are preserved. `trees` is the output of `build_site_style_trees`, and is built from
    `pages` by default.
    """
    outlines_df = _outlines_with_host(pages, url_col, html_col)
    if trees is None:
        outlines_df = settle(outlines_df)
        trees = _merge_outlines(outlines_df)
    host_col, shape_col, tree_col = unique_column_names(pages, "host", "shape", "tree")
    page_trees_df = _build_page_trees(outlines_df, trees).toDF(
        host_col, shape_col, tree_col
    )
    lookup = LookupTable(
        materialize_measured(
            page_trees_df, unpacked_bytes=F.sum(octet_length(tree_col))
        ),
        [host_col, shape_col],
    )
    # Re-parse each page to get its shape. This avoids shuffling the HTML as long as the lookup can be broadcast.
    nodes = arrow_udf(_extract_node_lists, "array<bigint>")(to_utf8_bytes(html_col))
    with_trees_df = lookup.join(
        pages.withColumns(
            {host_col: extract_host(url_col), shape_col: xxhash64(nodes)}
        ),
        stored=True,
    )
    text = arrow_udf(_extract_text_batches, "string")(to_utf8_bytes(html_col), tree_col)
    return with_trees_df.withColumn("text", text).drop(host_col, shape_col, tree_col)
