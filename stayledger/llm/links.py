"""Group similar pairs into connected components without materializing the pairs.

Exact duplicates share one ``node``. Each comparison task aggregates its matches in a :class:`LinkCounter` and emits
one row per linked node, so the output is linear in the number of near-duplicates rather than quadratic.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tasks import Checkpointer, ship_library
from stayledger.operators.graphs import find_roots
from stayledger.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    lookup_join,
)
from stayledger.session import checkpointed

LINK_COUNT_SCHEMA = "node long, neighbour long, links long"

_MAX_PENDING_PAIRS = 1 << 19
# Memory used per edge by the task that runs union-find.
_BYTES_PER_EDGE = 128


class LinkCounter:
    """Counts links per node, weighted by each neighbour's copy count, and merges linked nodes with union-find."""

    def __init__(self, nodes: np.ndarray, copy_counts: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copy_counts
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))
        self._pending: list[tuple[np.ndarray, ...]] = []
        self._pending_pairs = 0

    def add(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Record links given as indices into ``nodes``. Each pair must be added exactly once across all tasks."""
        self._pending.append(np.broadcast_arrays(left, right))
        self._pending_pairs += len(right)
        if self._pending_pairs >= _MAX_PENDING_PAIRS:
            self._settle()

    def table(self) -> pa.Table:
        """Return each linked node with its link count and the smallest node of its component as ``neighbour``."""
        self._settle()
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        rows = pa.table(
            {
                "node": self._nodes,
                "neighbour": min_nodes[self._roots],
                "links": self._links,
            }
        )
        return rows.filter(self._links > 0)

    def _settle(self) -> None:
        if not self._pending:
            return
        left, right = map(np.concatenate, zip(*self._pending, strict=True))
        self._pending, self._pending_pairs = [], 0
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents


def aggregate_nodes(
    members: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Return one row per ``node`` with its number of ``copies``, smallest id as ``first_id``, and shared content."""
    aggregations = F.count("*").alias("copies"), F.min(id_column).alias("first_id")
    return members.groupBy("node").agg(
        *aggregations, F.first(content_column).alias(content_column)
    )


def assign_components(
    nodes: DataFrame, link_counts: DataFrame, checkpoint: Checkpointer
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``leads`` for every ``node`` that has a duplicate or a link.

    ``component_id`` is the smallest ``first_id`` in the component. ``leads`` is true for exactly one node per
    component, which holds that id. ``link_counts`` is read several times and should be checkpointed.
    """
    linked_df = checkpoint(
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter(F.col("n_links") > 0)
        .join(
            connected_components(link_counts.select("node", "neighbour"), checkpoint),
            "node",
            "left",
        )
        .select("node", "first_id", "n_links", F.coalesce("root", "node").alias("root"))
    )
    leaders_df = linked_df.groupBy("root").agg(
        F.min(F.struct(F.isnull("first_id"), "first_id", "node")).alias("leader")
    )
    return checkpoint(
        lookup_join(
            linked_df, leaders_df, ["root"], small=fits_broadcast(linked_df)
        ).select(
            "node",
            "n_links",
            F.col("leader.first_id").alias("component_id"),
            (F.col("leader.node") == F.col("node")).alias("leads"),
        )
    )


def join_components(
    members: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Replace ``node`` in ``members`` with ``n_links`` and ``component_id``. An unlinked row is its own component."""
    filled_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", id_column),
    }
    return (
        lookup_join(members, components.drop("leads"), ["node"], "left")
        .withColumns(filled_columns)
        .drop("node")
    )


def connected_components(
    edges: DataFrame, checkpoint: Checkpointer = checkpointed
) -> DataFrame:
    """Given (``node``, ``neighbour``) edges, return each ``node`` with the smallest node of its component as ``root``.

    Roots are omitted from the result. Each iteration attaches every node to its smallest neighbour and contracts
    the resulting trees into their roots. Two iterations at least halve the number of nodes that still have edges.
    Once the remaining edges fit within the broadcast threshold, a single task resolves them.
    """
    spark = edges.sparkSession
    endpoints = ("node", "neighbour")
    root_mappings = []
    ship_library(spark)
    edges = _orient_edges_descending(edges)
    while edges.count() * _BYTES_PER_EDGE > get_broadcast_threshold(spark):
        roots_df = find_roots(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        ).select("node", "root")
        root_mappings.append(roots_df)
        can_broadcast = fits_broadcast(roots_df)
        for endpoint in endpoints:
            joined_df = lookup_join(
                edges,
                roots_df.withColumnRenamed("node", endpoint),
                [endpoint],
                "left",
                small=can_broadcast,
            )
            edges = joined_df.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = checkpoint(_orient_edges_descending(edges).distinct())
    remaining_roots_df = checkpointed(
        edges.coalesce(1).mapInArrow(_find_partition_roots, "node long, root long")
    )
    if not root_mappings:
        return remaining_roots_df
    return find_roots(
        reduce(DataFrame.union, root_mappings, remaining_roots_df).toDF(
            "node", "parent"
        )
    ).select("node", "root")


def _orient_edges_descending(edges: DataFrame) -> DataFrame:
    node = F.greatest("node", "neighbour")
    neighbour = F.least("node", "neighbour")
    return edges.filter(node != neighbour).select(
        node.alias("node"), neighbour.alias("neighbour")
    )


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"], batch["neighbour"]]) for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        counter = LinkCounter(nodes, np.ones_like(nodes))
        counter.add(*node_indices.reshape(2, -1))
        roots = (
            counter.table()
            .select(["node", "neighbour"])
            .rename_columns(["node", "root"])
        )
        yield from roots.filter(pc.not_equal(roots["node"], roots["root"])).to_batches()
