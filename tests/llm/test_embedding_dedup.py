"""Tests that the multi-index has high recall and no false positives compared with brute-force search."""

import math
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.embedding_dedup import EmbeddingDedup
from stayledger.llm.multi_index import MultiIndex
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import connected_component_ids, table

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = connected_component_ids(
        [np.flatnonzero(row).tolist() for row in adjacency]
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [originals, rotate_vectors(originals, rng.uniform(0.895, 0.91, 2000), rng) * 3]
    )
    actual = sorted(
        collect_rows(
            EmbeddingDedup(max_sample=1000).classes(
                table(spark, SCHEMA, enumerate(vectors.tolist()))
            )
        )
    )
    neighbour_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (neighbour_counts <= expected_counts).all()
    assert neighbour_counts.sum() / expected_counts.sum() >= 0.97


def test_estimated_recall_holds_for_unseen_vectors_with_few_samples_per_centroid():
    rng = np.random.default_rng(6)
    index = MultiIndex.fit(
        rng.normal(size=(2000, 64)), centroids=300, threshold=0.9, target_recall=0.99
    )
    unseen = normalize_vectors(rng.normal(size=(2000, 64)))
    left = index.cells(unseen)
    right = index.cells(rotate_vectors(unseen, np.full(2000, 0.9), rng))
    assert (
        np.mean(((left == right[:, :1]) | (right == left[:, :1])).any(axis=1))
        >= index.recall - 0.01
        >= 0.98
    )


def test_recall_of_dense_cluster_split_across_many_cells(spark):
    rng = np.random.default_rng(4)
    background = normalize_vectors(rng.normal(size=(18_500, 64)))
    cluster = rotate_vectors(
        np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 1500, axis=0),
        np.full(1500, 0.999),
        rng,
    )
    embeddings_df = table(
        spark, SCHEMA, enumerate(np.concatenate([cluster, background]).tolist())
    )
    neighbour_counts = [
        row[1]
        for row in sorted(
            collect_rows(
                EmbeddingDedup(threshold=0.99, cell_vectors=1).classes(embeddings_df)
            )
        )
    ]
    assert max(neighbour_counts) <= 1499 and not any(neighbour_counts[1500:])
    assert sum(neighbour_counts) / (1500 * 1499) >= 0.98


def test_search_probes_extra_cells_only_within_margin():
    rng = np.random.default_rng(5)
    index = MultiIndex(rng.normal(size=(2, 9, 3)), visits=3, margin=1)
    vectors = normalize_vectors(rng.normal(size=(40, 6)))
    centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    cells, probe_counts = index.search(vectors)
    assert probe_counts.min() == 3 < probe_counts.max()
    for vector, probed_cells in zip(
        vectors, np.split(cells, np.cumsum(probe_counts)[:-1]), strict=True
    ):
        distances = np.sum((vector - centroids) ** 2, axis=1)
        expected = distances.argsort()[
            : max(3, np.sum(distances < distances.min() + 1))
        ]
        assert probed_cells[0] == expected[0] and sorted(probed_cells) == sorted(
            expected
        )


def test_skewed_cell_with_small_tiles_counts_each_pair_once(spark, as_if_huge):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(400, 7)))
    cluster = rotate_vectors(
        np.repeat(background[:1], 200, axis=0), rng.uniform(0.93, 1, 200), rng
    )
    vectors = rng.permutation(np.concatenate([background, cluster, cluster[:30]]))
    dedup = EmbeddingDedup(target_recall=1, cell_vectors=6, tile_numbers=700)
    assert_same_rows(
        collect_rows(dedup.classes(table(spark, SCHEMA, enumerate(vectors.tolist())))),
        brute_force_dedup(vectors),
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.1]),
        (20, [1.0, 0.1]),
        (21, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0, 0.0, 0.0]),
        (24, [1.0]),
        (25, [-1.0, 0.0]),
    ]
    embeddings_df = table(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "kept", "cells"], F.lit("x"))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, 25)] + [
        (20, 3, 20, True)
    ] * 2
    expected += [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert_same_rows(collect_rows(EmbeddingDedup().classes(embeddings_df)), expected)
    assert not collect_rows(EmbeddingDedup().classes(table(spark, SCHEMA, [])))


def test_similar_embeddings_query_matches_brute_force(spark, sample_dir):
    rows = sorted(collect_rows(queries.read_table(spark, sample_dir, "embeddings")))
    expected = brute_force_dedup(np.array([embedding for _, embedding, _ in rows]))
    assert_same_rows(
        collect_rows(queries.similar_embeddings(spark, sample_dir)), expected
    )


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(3)
    index = MultiIndex(rng.normal(size=(2, 5, 3)), visits=25)
    vectors = normalize_vectors(rng.normal(size=(40, 6)))
    centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    assert (
        index.cells(vectors)
        == np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    ).all()
