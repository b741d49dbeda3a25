"""Near-duplicate detection for embeddings, using an inverted multi-index with double-precision verification.

Identical vectors are collapsed into one node. Each node is assigned to its nearest cell and also queries the next
nearest ones. Neighbouring cells are grouped into blocks so that a vector is shuffled once per block rather than
once per cell, and large blocks are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    build_list_array,
    lengths_to_parent_indices,
    flatten_list_array,
)
from stayledger.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_components,
    aggregate_nodes,
    join_components,
)
from stayledger.llm.multi_index import TRAIN_TO_HOLDOUT_RATIO, MultiIndex
from stayledger.llm.tasks import (
    Checkpointer,
    fit_on_sample,
    ship_library,
    make_checkpointer,
)
from stayledger.operators.joins import lookup_join

_CELLS_PER_BLOCK = 64
_MAX_COSINES_PER_BATCH = 1 << 20
# Scale the probe count so that a cluster large enough to span several centroids gets its own probes.
_PROBES_PER_CENTROID = 4
# Candidate search margins. The largest covers the whole grid, so any target recall is reachable.
_MARGINS = np.concatenate([[0], np.exp2(np.arange(-320, 25) / 8)])


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with a cosine similarity of at least ``threshold``, with no false positives.

    The search margin is first calibrated to reach ``target_recall`` on pairs exactly at the threshold. It is then
    widened until it reaches that recall on the true links of ``probes`` sampled vectors (more for a large grid),
    computed by brute force. The grid has one cell per ``cell_vectors`` vectors. Its codebooks are trained on at most
    ``max_sample`` vectors, but every vector is indexed. ``tile_numbers`` limits the size of each side of a task's
    tile and does not affect the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Rows are counted individually, so duplicate rows link to each other.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    cell_vectors: int = 32
    max_sample: int = 30_000
    tile_numbers: int = 1 << 20
    probes: int = 1000

    def classes(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row."""
        node = F.when(_is_finite_nonzero(F.col("embedding")), F.xxhash64("embedding"))
        members = embeddings.select("vec_id", "embedding", node.alias("node"))
        checkpoint = make_checkpointer(embeddings)
        nodes = checkpoint(
            aggregate_nodes(
                members.filter(F.col("node").isNotNull()), "vec_id", "embedding"
            )
        )
        indexed = checkpoint(
            _assign_cells(nodes, self.widen(self.fit_index(nodes), nodes))
        )
        tiles = self._tiles(indexed, checkpoint).groupBy("length", "block", "tile")
        link_counts = checkpoint(
            tiles.applyInArrow(
                lambda tile: _verify_tile(tile, self.threshold), LINK_COUNT_SCHEMA
            )
        )
        result = join_components(
            members.drop("embedding"),
            assign_components(nodes, link_counts, checkpoint),
            "vec_id",
        )
        return result.withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
        )

    def fit_index(self, nodes: DataFrame) -> MultiIndex:
        """Fit an index for the distinct ``embedding`` values of ``nodes``, using those of the most common dimension."""
        dim_counts = nodes.groupBy(F.size("embedding").alias("length")).count()
        if (
            most_common := dim_counts.orderBy(F.desc("count"), "length").first()
        ) is None:
            return MultiIndex(np.zeros((2, 1, 1)))
        dim, count = most_common
        n_centroids = math.ceil(math.sqrt(count / self.cell_vectors))

        def fit(sample: pa.Table) -> MultiIndex:
            return MultiIndex.fit(
                _to_scaled_matrix(sample["embedding"]),
                n_centroids,
                self.threshold,
                self.target_recall,
            )

        eligible_nodes = nodes.filter(F.size("embedding") == dim)
        sample_size = self.max_sample + self.max_sample // TRAIN_TO_HOLDOUT_RATIO
        return fit_on_sample(
            fit,
            eligible_nodes,
            sample_size,
            "embedding",
            "embedding",
            population=F.lit(count),
        )

    def widen(self, index: MultiIndex, nodes: DataFrame) -> MultiIndex:
        """Return ``index`` with the smallest margin that reaches ``target_recall`` on links from probes to ``nodes``.

        Both micro- and macro-averaged recall must meet the target, so a dense cluster cannot mask misses elsewhere.
        """
        n_probes = max(self.probes, _PROBES_PER_CENTROID * index.codebooks.shape[1])
        probes = fit_on_sample(
            lambda sample: sample,
            nodes,
            n_probes,
            "node",
            "node",
            "copies",
            "embedding",
        )
        link_counts = nodes.mapInArrow(
            lambda batches: _count_probe_links(batches, probes, index, self.threshold),
            "probe long, step long, links double",
        )
        totals = (
            link_counts.groupBy("probe", "step")
            .agg(F.sum("links").alias("links"))
            .collect()
        )
        if not totals:
            return index
        probe, step, links = map(np.array, zip(*totals, strict=True))
        recall_curves = (
            np.cumsum(np.bincount(step, weights))
            for weights in (links, links / np.bincount(probe, links)[probe])
        )
        margin_idx = max(
            np.searchsorted(curve, self.target_recall * curve[-1])
            for curve in recall_curves
        )
        return replace(index, margin=float(_MARGINS[margin_idx]))

    def _tiles(self, indexed: DataFrame, checkpoint: Checkpointer) -> DataFrame:
        """Replicate vectors to tiles, each pairing a slice of a block's base vectors with a slice of its queries.

        Each vector is a base vector (``resident``) in one block and a query in every block it searches.
        """

        def cell_to_block(cell: Column) -> Column:
            return F.floor(cell / _CELLS_PER_BLOCK)

        vectors = indexed.withColumns(
            {"length": F.size("embedding"), "home": F.col("cells")[0]}
        )
        base_vectors = vectors.withColumns(
            {"block": cell_to_block(F.col("home")), "resident": F.lit(True)}
        )
        query_vectors = (
            vectors.withColumn(
                "block",
                F.explode(F.array_distinct(F.transform("cells", cell_to_block))),
            )
            .withColumn(
                "cells",
                F.filter("cells", lambda cell: cell_to_block(cell) == F.col("block")),
            )
            .withColumn("resident", F.lit(False))
        )
        assignments = base_vectors.unionByName(query_vectors)
        is_base = F.col("resident")
        row_size = F.greatest("length", F.size("cells"))
        blocks = assignments.groupBy("length", "block").agg(
            F.ceil(F.sum(F.when(is_base, row_size)) / self.tile_numbers).alias("rows"),
            F.ceil(F.count_if(~is_base) * F.col("length") / self.tile_numbers).alias(
                "columns"
            ),
        )
        tile_row = F.when(is_base, F.pmod("node", "rows")).otherwise(F.col("other"))
        tile_column = F.when(is_base, F.col("other")).otherwise(
            F.pmod("node", "columns")
        )
        n_replicas = F.when(is_base, F.col("columns")).otherwise(F.col("rows"))
        return (
            lookup_join(
                assignments,
                checkpoint(blocks.filter(F.col("rows") > 0)),
                ["length", "block"],
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .withColumn("tile", tile_row * F.col("columns") + tile_column)
            .drop("rows", "columns", "other")
        )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix. Power-of-two scaling is exact and keeps squares finite."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the row indices and scaled matrix of the ``vectors`` with that dimension."""
    dims = vectors.value_lengths().to_numpy()
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (rows, _to_scaled_matrix(vectors.take(rows)))
        for dim, rows in rows_by_dim.items()
    }


def _count_probe_links(
    batches: Iterator[pa.RecordBatch],
    probes: pa.Table,
    index: MultiIndex,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Count ``links`` by brute force, grouped by ``probe`` and the first margin ``step`` that would find them."""
    probes_by_dim = _group_by_dimension(probes["embedding"].combine_chunks())
    link_counts = np.zeros((len(probes), len(_MARGINS)))
    probe_nodes = probes["node"].to_numpy()
    probe_copies = probes["copies"].to_numpy().astype(float)
    for batch in batches:
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        batch_by_dim = _group_by_dimension(batch["embedding"])
        for dim in probes_by_dim.keys() & batch_by_dim.keys():
            (probe_rows, probe_vectors), (rows, vectors) = (
                probes_by_dim[dim],
                batch_by_dim[dim],
            )
            for left, right, margins in _find_similar_pairs(
                probe_vectors, vectors, index, threshold
            ):
                probe, row = probe_rows[left], rows[right]
                weights = (
                    probe_copies[probe]
                    * copies[row]
                    * (probe_nodes[probe] != nodes[row])
                )
                np.add.at(
                    link_counts,
                    (probe, np.searchsorted(_MARGINS, margins, side="right")),
                    weights,
                )
    probe, step = np.nonzero(link_counts)
    yield pa.record_batch(
        {"probe": probe, "step": step, "links": link_counts[probe, step]}
    )


def _find_similar_pairs(
    probes: np.ndarray, vectors: np.ndarray, index: MultiIndex, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices of similar ``probes`` and ``vectors`` and each pair's required margin, in bounded chunks."""
    probes, vectors = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (probes, vectors)
    )
    for chunk in np.array_split(
        np.arange(len(vectors)),
        len(probes) * len(vectors) // _MAX_COSINES_PER_BATCH + 1,
    ):
        left, right = np.nonzero(probes @ vectors[chunk].T >= threshold)
        if len(left):
            matched_rows, endpoints = np.unique(
                np.concatenate([left, len(probes) + right]), return_inverse=True
            )
            matched_vectors = np.concatenate([probes, vectors[chunk]])[matched_rows]
            yield left, chunk[right], index.margins_to_meet(
                matched_vectors, *endpoints.reshape(2, -1)
            )


def _assign_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    ship_library(nodes.sparkSession)

    @F.arrow_udf("array<long>")
    def search_cells(vectors: pa.Array) -> pa.Array:
        rows, matrices = zip(*_group_by_dimension(vectors).values(), strict=True)
        cell_lists = pa.concat_arrays(
            [build_list_array(*index.search(matrix)) for matrix in matrices]
        )
        return cell_lists.take(np.argsort(np.concatenate(rows)))

    return nodes.select(
        "node", "copies", "embedding", search_cells("embedding").alias("cells")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's queries with its base vectors. Mutual matches count once, from the smaller node id."""
    tile = tile.combine_chunks()
    vectors = _to_scaled_matrix(tile["embedding"])
    nodes = tile["node"].to_numpy()
    nearest_cells = tile["home"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    counter = LinkCounter(nodes, tile["copies"].to_numpy())
    for query_rows, base_rows in _iter_cell_candidates(tile):
        is_match = (
            vectors[query_rows]
            @ vectors[base_rows].T
            / np.outer(norms[query_rows], norms[base_rows])
            >= threshold
        )
        is_reverse_match = is_match & (nodes[query_rows, None] >= nodes[base_rows])
        if is_reverse_match.any():
            is_match &= ~(
                is_reverse_match
                & _build_probe_mask(
                    nearest_cells[query_rows], tile["cells"].take(base_rows)
                )
            )
        left, right = np.nonzero(is_match)
        counter.add(query_rows[left], base_rows[right])
    return counter.table()


def _build_probe_mask(
    nearest_cells: np.ndarray, cell_lists: pa.ChunkedArray
) -> np.ndarray:
    """Return a boolean matrix whose ``[i, j]`` entry is true if ``cell_lists[j]`` contains ``nearest_cells[i]``."""
    (cells, lengths), (unique_cells, inverse) = flatten_list_array(
        cell_lists
    ), np.unique(nearest_cells, return_inverse=True)
    is_known = np.isin(cells, unique_cells)
    mask = np.zeros((len(unique_cells), len(cell_lists)), bool)
    mask[
        np.searchsorted(unique_cells, cells[is_known]),
        lengths_to_parent_indices(lengths)[is_known],
    ] = True
    return mask[inverse]


def _iter_cell_candidates(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and base row indices of each cell, splitting the queries into bounded chunks."""
    is_base = tile["resident"].to_numpy()
    nearest_cells = tile["home"].to_numpy()
    cells, lengths = flatten_list_array(tile["cells"])
    rows = lengths_to_parent_indices(lengths)
    cells = cells[~is_base[rows]]
    rows = rows[~is_base[rows]]
    for cell in np.unique(nearest_cells[is_base]):
        query_rows = rows[cells == cell]
        base_rows = np.flatnonzero(is_base & (nearest_cells == cell))
        for chunk in np.array_split(
            query_rows, len(query_rows) * len(base_rows) // _MAX_COSINES_PER_BATCH + 1
        ):
            yield chunk, base_rows
