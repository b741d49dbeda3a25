"""Main-text extraction from web pages using site style trees.

Each host's pages are merged by aggregating on element paths, so no single task holds an entire site. Noisy nodes
are identified once per page layout and joined back to the pages. The HTML itself is only shuffled if that lookup
table is too large to broadcast.
"""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayledger.llm.html_outline import parse_outline
from stayledger.llm.style_tree import StyleNode, flag_noisy_nodes
from stayledger.llm.tasks import make_text_udf
from stayledger.llm.urls import extract_host
from stayledger.operators.joins import lookup_join
from stayledger.session import checkpointed

_NODE_TYPE = pa.struct(
    {"node": pa.int64(), "parent": pa.int32(), "role": pa.int8(), "style": pa.int64()}
)
_BLOCK_TYPE = pa.struct({"node": pa.int64(), "text": pa.string(), "linked": pa.int32()})
_OUTLINE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column with each page's main content, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` ends a block. Null or empty ``html``, or a page with only boilerplate, yields an empty string. Exact
    duplicates of a page count once in its site's tree, and pages whose ``url`` has no host are treated as one site.
    ``threshold`` is passed to :func:`stayledger.llm.style_tree.flag_noisy_nodes`.
    """
    parse_udf = make_text_udf(
        pages.sparkSession,
        _parse_outlines,
        from_arrow_type(_OUTLINE_TYPE).simpleString(),
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        F.xxhash64(extract_host("url")).alias("site"),
        parse_udf("html").alias("outline"),
    ).select("page", "site", "outline.*")

    def hash_block_text(block: Column) -> Column:
        return block.withField("length", F.length(block["text"])).withField(
            "text", F.xxhash64(block["text"])
        )

    outlines = checkpointed(
        parsed.withColumns(
            {
                "page": F.xxhash64("page.html"),
                "blocks": F.transform("blocks", hash_block_text),
            }
        ).dropDuplicates(["site", "page"])
    )
    layout_noise = _find_noise_by_layout(
        outlines, build_site_style_trees(outlines), threshold
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains("noisy", block["node"])
    )
    extracted = F.col("page").withField(
        "text", F.array_join(content_blocks["text"], "\n")
    )
    return (
        lookup_join(parsed, layout_noise, ["site", "layout"], "left")
        .select(extracted.alias("page"))
        .select("page.*")
    )


def build_site_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute the :class:`stayledger.llm.style_tree.StyleNode` statistics, one row per ``site`` and ``node``.

    Entropies use the node's page count as the log base. A block that appears on ``n`` pages has entropy ``log n``.
    """
    n_pages = F.col("pages")
    frequency = F.col("uses")
    length = F.col("length")
    style_stats = (
        outlines.select("site", F.inline("nodes"))
        .groupBy("site", "node", "style")
        .agg(F.count("*").alias("uses"))
        .groupBy("site", "node")
        .agg(
            F.sum(frequency).alias("pages"),
            F.count("*").alias("styles"),
            F.sum(frequency * F.ln(frequency)).alias("style_sameness"),
        )
    )
    non_link_length = length - F.col("linked")
    content_stats = (
        outlines.select("site", "page", F.inline("blocks"))
        .distinct()
        .groupBy("site", "node", "text")
        .agg(
            F.count("*").alias("uses"),
            F.sum(length).alias("length"),
            F.sum("linked").alias("linked"),
        )
        .groupBy("site", "node")
        .agg(
            F.sum(length).alias("length"),
            F.sum(non_link_length).alias("plain"),
            F.sum(non_link_length * F.ln(frequency)).alias("text_sameness"),
        )
    )

    def normalise_by_log_pages(col_name: str) -> Column:
        return F.coalesce(F.try_divide(col_name, F.ln(n_pages)), F.lit(0))

    content_score = (F.col("plain") - normalise_by_log_pages("text_sameness")) / length
    return checkpointed(
        style_stats.join(content_stats, ["site", "node"], "left").select(
            *("site", "node", "styles"),
            (1 - normalise_by_log_pages("style_sameness") / n_pages).alias(
                "presentation"
            ),
            F.greatest(F.round(content_score, 6), F.lit(0)).alias("content"),
            F.coalesce(F.col("plain") / n_pages, F.lit(0)).alias("characters"),
        )
    )


def _find_noise_by_layout(
    outlines: DataFrame, trees: DataFrame, threshold: float
) -> DataFrame:
    @F.udf("array<long>", useArrow=True)
    def find_noisy_node_ids(rows: list[Any]) -> list[int]:
        noise_flags = flag_noisy_nodes(
            [StyleNode(*(row[name] for name in StyleNode._fields)) for row in rows],
            threshold,
        )
        return [
            row["node"]
            for row, is_noisy in zip(rows, noise_flags, strict=True)
            if is_noisy
        ]

    layouts = outlines.select("site", "layout", "nodes").dropDuplicates(
        ["site", "layout"]
    )
    nodes = layouts.select("site", "layout", F.posexplode("nodes")).select(
        "site", "layout", "pos", "col.*"
    )
    return checkpointed(
        lookup_join(nodes, trees, ["site", "node"])
        .groupBy("site", "layout")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pos", "node", *StyleNode._fields))
            ).alias("nodes")
        )
        .select("site", "layout", find_noisy_node_ids("nodes").alias("noisy"))
    )


def _parse_outlines(pages: pa.Array) -> pa.StructArray:
    return pa.array(
        [tuple(parse_outline(html)) for html in pages.to_pylist()], _OUTLINE_TYPE
    )
