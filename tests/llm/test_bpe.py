"""Tests that the backtracking encoder produces the same token ids as the tokenizers library and naive BPE."""

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayledger.llm import queries
from stayledger.llm.bpe import (
    decode_batch,
    decode_tokens,
    encode_batch,
    encode_texts,
    round_trip,
)
from stayledger.llm.bpe_vocabulary import PieceEncoder, PieceCache, Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, table

FRAGMENTS = [
    *" '\n\t\x1f\xa0\x85stmdrevlS1²!é中😀\u0301\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE).read_text()


@pytest.fixture(scope="module")
def vocabulary(definition) -> Vocabulary:
    return Vocabulary.from_json(definition)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_encoding_matches_library_and_round_trips(vocabulary, library, texts):
    ids = encode_batch(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_batch(ids, *vocabulary.offset_table).to_pylist() == texts


def test_encodes_very_long_pieces(vocabulary, library):
    texts = [
        "a" * 100_001,
        " " * 50_000,
        "-=" * 20_000,
        "".join(Random(0).choices("etaoin", k=100_000)),
    ]
    assert encode_batch(pa.array(texts), vocabulary).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = [97, 98]
    while len(merges) < 40:
        left, right = rng.choices(mergeable_ids[: rng.randint(2, 12)], k=2)
        if (token := tokens[left] + tokens[right]) not in tokens:
            merges.append((left, right))
            mergeable_ids.append(len(tokens))
            tokens.append(token)
    encoder = PieceEncoder(Vocabulary(tokens, merges, {}))
    for _ in range(200):
        ids = list((piece := "".join(rng.choices("ab", k=rng.randint(1, 30)))).encode())
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [256 + rank]
        assert list(encoder.encode(piece)) == ids


def test_cache_evicts_least_recently_used_and_oversized_pieces():
    cache_misses = []

    def encode_as_bytes(piece: str) -> tuple[int, ...]:
        cache_misses.append(piece)
        return tuple(piece.encode())

    cache = PieceCache(encode_as_bytes, capacity=4)
    for pieces in (
        ["aa", "bb"],
        [],
        ["cc", "aa"],
        ["aa", "bb"],
        ["oversized"],
        ["oversized"],
    ):
        assert cache.encode(pa.array(pieces, pa.large_string())).to_pylist() == [
            [*piece.encode()] for piece in pieces
        ]
    assert cache_misses == ["aa", "bb", "cc", "bb", "oversized", "oversized"]


def test_round_trip_query_matches_library_digests(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    documents = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in documents]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, sample_dir)), expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    df = make_documents_df(spark, [None, "", "Hello world", "Hello world"]).withColumn(
        "token_ids", F.lit("x")
    )
    expected = [([], "")] * 2 + [([15496, 995], "Hello world")] * 2
    for result_df in (
        round_trip(df, vocabulary),
        decode_tokens(encode_texts(df, vocabulary), vocabulary),
    ):
        assert collect_rows(result_df.select("token_ids", "decoded")) == expected
    assert not collect_rows(round_trip(make_documents_df(spark, []), vocabulary))


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark, vocabulary, library):
    partial_char_ids = library.encode("😀").ids[:1]
    df = table(
        spark,
        "token_ids array<int>",
        [[None], [[15496, None, -1, 10**6]], [partial_char_ids]],
    )
    assert collect_rows(decode_tokens(df, vocabulary).select("decoded")) == [
        ("",),
        ("Hello",),
        ("\ufffd",),
    ]


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
        )
