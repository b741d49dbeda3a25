"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

The join uses prefix filtering: under any global token order, two sets can only be similar if their prefixes share
a token (Chaudhuri et al., "A primitive operator for similarity joins in data cleaning", 2006). The steps are:

1. Collapse identical texts into one node, and prune texts that provably have too many unshared shingles to match.
2. Sort the shingles of the remaining texts in one global order, rarest first.
3. Assign each shingle to the block of the smallest node that contains it, and each set to the blocks of its prefix
   shingles. Near duplicates mostly map to the same block, so a set is shuffled a few times, not once per shingle.
4. Split large blocks into tiles of bounded size, and join each tile using a prefix tree. A pair is counted only
   once, in the block of its first common shingle.

Counting links requires every tile. Deduplication only needs the connected components, so it first joins adjacent
slices of a block, then skips pairs within the block's largest component. This makes its cost on a cluster of near
duplicates linear rather than quadratic in the cluster size.

Texts are identified by 64-bit hashes and shingles by 56-bit hashes; nothing else is approximate.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    expand_spans,
    flatten_list_array,
)
from stayledger.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    connected_components,
    assign_components,
    aggregate_nodes,
    join_components,
)
from stayledger.llm.prefix_tree import PrefixTree
from stayledger.llm.shingles import HASH_BITS, build_shingle_sets
from stayledger.llm.tasks import (
    Checkpointer,
    make_checkpointer,
    make_text_udf,
    sanitize_text,
)
from stayledger.operators.joins import fits_broadcast, lookup_join, salted_join
from stayledger.operators.skew import HotKeys
from stayledger.session import checkpointed

# Step 1 samples shingles at this multiple of the unshared fraction required to prune a text.
_SCREENING_MARGIN = 1.7
# Each set counts as at least this many tokens when sizing tiles, which bounds the pairs per tile for very short texts.
_MIN_SET_WEIGHT = 256

_Linker = Callable[[DataFrame, Checkpointer], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts that are null or have no words are never linked. Each row is a separate document, so duplicate rows link
    to each other. A row with a null id never determines the component id. ``tile_tokens`` limits the size of each
    side of a task's tile and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``n_links`` per row."""
        members, components = self._join(documents, self._all_links)
        return join_components(members, components, "doc_id").select(
            "doc_id", "n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Deduplicate ``documents``, keeping the row with the smallest id in each connected component."""
        _, components = self._join(documents, self._connecting_links)
        rows = documents.select(_text_node_id(), F.struct("*").alias("row"))
        canonical_nodes = components.filter("leads").select("node", "component_id")
        can_broadcast = fits_broadcast(components)
        unmatched = lookup_join(
            rows, components.select("node"), ["node"], "left_anti", small=can_broadcast
        )
        canonical_rows = lookup_join(
            rows, canonical_nodes, ["node"], small=can_broadcast
        )
        deduped = canonical_rows.filter(
            F.col("row.doc_id").eqNullSafe(F.col("component_id"))
        ).dropDuplicates(["node"])
        return unmatched.select("row.*").union(deduped.select("row.*"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _prefix_length(self) -> Column:
        """The maximum number of a set's shingles that can be missing from a matching set, plus one."""
        max_distance = 1 - self._ratio
        return F.expr(
            f"n_shingles * {max_distance.numerator} div {max_distance.denominator} + 1"
        )

    def _join(
        self, documents: DataFrame, find_links: _Linker
    ) -> tuple[DataFrame, DataFrame]:
        texts = documents.select("doc_id", _text_node_id(), "text")
        count_udf = make_text_udf(
            texts.sparkSession,
            lambda batch: pa.array(build_shingle_sets(batch, self.width)[1]),
            "long",
        )
        members = checkpointed(
            texts.select("doc_id", "node", count_udf("text").alias("n_shingles"))
        )
        checkpoint = make_checkpointer(members)
        nodes = aggregate_nodes(
            members.filter(F.col("n_shingles") > 0), "doc_id", "n_shingles"
        )
        ordered = self._ordered_sets(
            texts, checkpoint(self._screened(texts, nodes)), checkpoint
        )
        assignments = ordered.withColumn(
            "block", F.explode(F.array_distinct("blocks"))
        ).withColumn("settled", F.lit(False))
        return members, assign_components(
            nodes, find_links(assignments, checkpoint), checkpoint
        )

    def _shingles(self, texts: DataFrame, sample_fraction: float = 1.0) -> Column:
        def build_shingle_lists(batch: pa.Array) -> pa.Array:
            return build_list_array(
                *build_shingle_sets(batch, self.width, sample_fraction)
            )

        return make_text_udf(texts.sparkSession, build_shingle_lists, "array<long>")(
            "text"
        )

    def _screened(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Prune ``nodes`` that cannot match because they have enough unshared shingles to fill their prefix.

        Sampling part of the hash range is enough to prove this for most texts. The rest remain candidates.
        """
        sample_fraction = min(1.0, _SCREENING_MARGIN * (1 - self.threshold))
        unshared_counts = (
            texts.select(
                "node",
                F.explode(self._shingles(texts, sample_fraction)).alias("shingle"),
            )
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
            .filter(F.col("node") == F.col("last_node"))
            .groupBy("node")
            .count()
        )
        candidates = nodes.join(unshared_counts, "node", "left").filter(
            F.coalesce("count", F.lit(0)) < self._prefix_length
        )
        return candidates.select("node", "copies", "n_shingles")

    def _ordered_sets(
        self, texts: DataFrame, nodes: DataFrame, checkpoint: Checkpointer
    ) -> DataFrame:
        """Return each node's shared shingles as ``tokens``, rarest first, and the ``blocks`` of its prefix tokens.

        A token is a shingle hash with its rounded log frequency in the high bits. Shingles unique to one node would
        sort before all tokens, so they only shorten the prefix.
        """
        distinct_texts = lookup_join(
            texts.select("node", "text"), nodes.select("node"), ["node"]
        ).dropDuplicates(["node"])
        shingle_sets = checkpoint(
            distinct_texts.select(
                "node", self._shingles(distinct_texts).alias("shingles")
            )
        )
        postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("block")
        )
        token = F.shiftleft(F.floor(3 * F.log2("holders")), HASH_BITS) + F.col(
            "shingle"
        )
        shared_prefix_length = (
            self._prefix_length - F.col("n_shingles") + F.size("shared")
        ).cast("int")
        return checkpoint(
            salted_join(
                postings,
                frequencies.filter(F.col("holders") > 1),
                HotKeys.find(postings, ["shingle"]),
            )
            .groupBy("node")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(token.alias("token"), "block"))
                ).alias("shared")
            )
            .join(nodes, "node")
            .filter(shared_prefix_length > 0)
            .withColumns(
                {
                    "tokens": F.col("shared.token"),
                    "blocks": F.slice("shared.block", 1, shared_prefix_length),
                }
            )
            .drop("shared")
        )

    def _all_links(self, assignments: DataFrame, checkpoint: Checkpointer) -> DataFrame:
        """Count all links in each block, except those between two ``settled`` (already connected) sets."""
        n_replicas = F.when(F.col("settled"), F.col("open_slices")).otherwise(
            F.col("slices")
        )
        return checkpoint(
            self._tallies(
                assignments,
                checkpoint(self._blocks(assignments)),
                F.sequence(F.lit(0), n_replicas - 1),
            )
        )

    def _connecting_links(
        self, assignments: DataFrame, checkpoint: Checkpointer
    ) -> DataFrame:
        """Count a subset of links that yields the same connected components as the full set."""
        blocks = checkpoint(self._blocks(assignments))
        slice_id = F.col("slice")
        adjacent_slices = F.sequence(
            F.greatest(slice_id - 1, F.lit(0)),
            F.least(slice_id + 1, F.col("slices") - 1),
        )
        adjacent_links = checkpoint(self._tallies(assignments, blocks, adjacent_slices))
        pending_blocks = blocks.filter(F.col("slices") > 2).select("block")
        if pending_blocks.isEmpty():
            return adjacent_links
        roots = connected_components(
            adjacent_links.select("node", "neighbour"), checkpoint
        )
        pending_sets = checkpoint(
            lookup_join(assignments, pending_blocks, ["block"])
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        component_sizes = pending_sets.groupBy("block", "root").count()
        largest = checkpoint(
            component_sizes.groupBy("block").agg(
                F.max(F.struct("count", "root"))["root"].alias("largest")
            )
        )
        flagged = lookup_join(pending_sets, largest, ["block"]).withColumn(
            "settled", F.col("root") == F.col("largest")
        )
        return adjacent_links.union(
            self._all_links(flagged.select(assignments.columns), checkpoint)
        )

    def _blocks(self, assignments: DataFrame) -> DataFrame:
        """Count the ``slices`` of each block with a candidate pair. The first ``open_slices`` have no settled sets."""
        weight = F.greatest(F.size("tokens"), F.lit(_MIN_SET_WEIGHT))
        is_settled = F.col("settled")

        def count_slices(condition: Column) -> Column:
            return F.least(
                F.ceil(F.sum(F.when(condition, weight)) / self.tile_tokens),
                F.count_if(condition),
            )

        agg_exprs = count_slices(~is_settled).alias("open_slices"), (
            count_slices(~is_settled) + count_slices(is_settled)
        ).alias("slices")
        blocks = assignments.groupBy("block").agg(
            *agg_exprs, F.count("*").alias("sets")
        )
        return blocks.filter((F.col("sets") > 1) & (F.col("open_slices") > 0)).drop(
            "sets"
        )

    def _tallies(
        self, assignments: DataFrame, blocks: DataFrame, other_slices: Column
    ) -> DataFrame:
        """Replicate each set to the tiles that pair its ``slice`` with ``other_slices``, then count links per tile."""
        open_slices = F.col("open_slices")
        settled_slice = open_slices + F.pmod("node", F.col("slices") - open_slices)
        return (
            lookup_join(assignments, blocks, ["block"])
            .withColumn(
                "slice",
                F.when(F.col("settled"), settled_slice).otherwise(
                    F.pmod("node", open_slices)
                ),
            )
            .withColumn("other", F.explode(other_slices))
            .withColumns(
                {
                    "stored_slice": F.least("slice", "other"),
                    "probing_slice": F.greatest("slice", "other"),
                }
            )
            .drop("settled", "open_slices", "slices", "other")
            .groupBy("block", "stored_slice", "probing_slice")
            .applyInArrow(lambda tile: _join_tile(tile, self._ratio), LINK_COUNT_SCHEMA)
        )


def _text_node_id() -> Column:
    return F.xxhash64(sanitize_text("text")).alias("node")


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("slice")
    block, build_slice, probe_slice = (
        tile[name][0].as_py() for name in ("block", "stored_slice", "probing_slice")
    )
    (tokens, lengths), (blocks, prefix_lengths) = flatten_list_array(
        tile["tokens"]
    ), flatten_list_array(tile["blocks"])
    offsets = lengths_to_offsets(lengths)[:-1]
    slices = tile["slice"].to_numpy()
    block_tokens = np.unique(
        tokens[expand_spans(offsets, prefix_lengths)][blocks == block]
    )

    tree = PrefixTree(
        np.split(tokens, offsets[1:]),
        tile["n_shingles"].to_numpy(),
        np.sum(slices == build_slice),
    )
    counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
    for probe_row, matched_rows in tree.matches(
        np.flatnonzero(slices == probe_slice), threshold, block_tokens
    ):
        counter.add(probe_row, matched_rows)
    return counter.table()
