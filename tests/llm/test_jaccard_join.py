"""Tests that the prefix-tree join finds exactly the same pairs as a brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.llm import jaccard_join, prefix_tree, queries
from stayledger.llm.jaccard_join import JaccardJoin
from stayledger.llm.links import connected_components
from stayledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_documents_df,
    connected_component_ids,
    table,
    random_words,
)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = list(map(build_shingles, texts))
    neighbours = [[] for _ in texts]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            neighbours[left].append(right)
            neighbours[right].append(left)
    components = connected_component_ids(neighbours)
    return [
        (i, len(shingle_sets[i]), components[i], len(neighbours[i]))
        for i in range(len(texts))
    ]


def make_edge_case_texts() -> list[str | None]:
    """Generate near-duplicates (a third of the texts), chains, a shared passage, threshold ties and unusual whitespace."""
    rng = Random(4)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    unique_words = [f"w{i}" for i in range(400)]
    near_duplicates = [
        [word if rng.random() > 0.015 else rng.choice("xyz") for word in base]
        for _ in range(90)
    ]
    with_shared_passage = [
        random_words(rng, rng.randint(0, 30)) + passage for _ in range(50)
    ]
    chain = [unique_words[start : start + 100] for start in range(0, 300, 9)]
    at_threshold = [unique_words[:length] for length in (11, 12, 14)]
    short_docs = [rng.choices("ab", k=rng.randint(1, 7)) for _ in range(50)]
    texts = [
        " ".join(words)
        for words in [
            *near_duplicates,
            *with_shared_passage,
            *chain,
            *at_threshold,
            *short_docs,
            random_words(rng, 150_000),
        ]
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "A\x0bB\x0cc",
        "a b  C\r",
        "a\xa0b c",
        "É",
        "é",
        texts[-1] + " more",
    ]
    rng.shuffle(texts)
    return texts


def test_edge_cases_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, as_if_huge
):
    texts = make_edge_case_texts()
    clusters_df = JaccardJoin(tile_tokens=6_000).classes(
        make_documents_df(spark, texts)
    )
    assert_same_rows(
        collect_rows(clusters_df), brute_force_clusters(texts, 5, Fraction(4, 5))
    )


def test_deduplicate_with_small_tiles_keeps_first_document_per_component(spark):
    texts = make_edge_case_texts()
    deduplicated_df = JaccardJoin(tile_tokens=500).deduplicate(
        make_documents_df(spark, texts)
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == sorted(
        {row[2] for row in brute_force_clusters(texts, 5, Fraction(4, 5))}
    )


def test_deduplicate_tile_count_is_linear_in_cluster_size(spark, monkeypatch):
    tile_count = spark.sparkContext.accumulator(0)
    join_tile = jaccard_join._join_tile

    def count_and_join_tile(tile, threshold):
        tile_count.add(1)
        return join_tile(tile, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tile", count_and_join_tile)
    base = " ".join(random_words(Random(7), 100))
    slice_count = 30
    texts = [f"{base} w{i}" for i in range(20 * slice_count)]
    assert collect_sorted_values(
        JaccardJoin(tile_tokens=20 * 256).deduplicate(make_documents_df(spark, texts)),
        "doc_id",
    ) == [0]
    assert slice_count <= tile_count.value <= 4 * slice_count


def test_similar_documents_query_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in sorted(
            collect_rows(
                queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
            )
        )
    ]
    assert_same_rows(
        collect_rows(queries.similar_documents(spark, sample_dir)),
        brute_force_clusters(texts, 4, Fraction(85, 100)),
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (None, "A b"),
        (9, "a b"),
        (None, "c"),
        (None, "c"),
        (7, "d"),
        (3, None),
        (3, None),
    ]
    documents_df = table(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(["node", "row"], F.lit("x"))
    )
    expected = [(7, 1, 7, 3)] * 2 + [(None, 1, 7, 3), (9, 1, 7, 3), (7, 1, 7, 0)]
    expected += [(None, 1, None, 1), (3, 0, 3, 0)] * 2
    assert_same_rows(collect_rows(JaccardJoin().classes(documents_df)), expected)
    expected_deduplicated = [(7, "a b"), (None, "c"), (7, "d"), (3, None), (3, None)]
    assert_same_rows(
        collect_rows(JaccardJoin().deduplicate(documents_df)),
        [(*row, "x", "x") for row in expected_deduplicated],
    )


def test_handles_empty_table(spark):
    assert not collect_rows(JaccardJoin().classes(make_documents_df(spark, [])))


@pytest.mark.parametrize("wave_words", [2, 1 << 21])
@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_prefix_tree_emits_pair_only_if_first_shared_token_is_an_entry(
    monkeypatch, threshold, wave_words
):
    monkeypatch.setattr(prefix_tree, "_WAVE_WORDS", wave_words)
    rng = Random(5)
    bases = [rng.sample(range(500), rng.randint(1, 150)) for _ in range(6)]
    token_sets = [
        {token for token in rng.choice(bases) if rng.random() > 0.03} | {500}
        for _ in range(80)
    ]
    sizes = np.array([len(tokens) + rng.choice([0, 0, 4]) for tokens in token_sets])
    tree = prefix_tree.PrefixTree(
        [np.array(sorted(tokens)) for tokens in token_sets], sizes, len(token_sets)
    )
    matches = tree.matches(np.arange(len(token_sets)), threshold, np.arange(0, 501, 2))
    expected = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if min(intersection := token_sets[a] & token_sets[b]) % 2 == 0
        and len(intersection)
        >= threshold * int(sizes[a] + sizes[b] - len(intersection))
    ]
    assert (
        sorted(
            (set_id, match_id)
            for set_id, match_ids in matches
            for match_id in match_ids
        )
        == expected
    )


def test_short_branch_does_not_cause_pruning_of_longer_sets():
    tree = prefix_tree.PrefixTree(
        [np.arange(10), np.array([0, 99]), np.arange(10)],
        np.array([10, 9, 10]),
        stored=2,
    )
    matches = tree.matches(np.array([2]), Fraction(4, 5), entries=np.array([0]))
    assert [(set_id, match_ids.tolist()) for set_id, match_ids in matches] == [(0, [2])]


@pytest.mark.parametrize("task_bytes", [1_000, 1_000_000])
def test_connected_components_of_long_shuffled_path(spark, configure, task_bytes):
    configure(BROADCAST_BYTES_SETTING, task_bytes)
    path = Random(6).sample(range(10, 70), 60)
    edges_df = table(
        spark,
        "node long, neighbour long",
        [*zip(path, path[1:], strict=False), (2, 1), (1, 2), (5, 5)],
    )
    assert dict(collect_rows(connected_components(edges_df))) == {2: 1} | dict.fromkeys(
        range(11, 70), 10
    )
