"""Shingling: represent a text as a set of word n-grams, hashed to 56 bits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stayledger.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

HASH_BITS = 56

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def build_shingle_sets(
    texts: pa.Array, width: int, sample_fraction: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as flat values and per-text lengths.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    yields one shingle; a text with no words yields none. A ``sample_fraction`` below 1 keeps only that fraction of
    the hash range, so sampling is consistent: a shingle is kept either in all texts or in none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()[non_empty]
    ]
    text_indices = lengths_to_parent_indices(word_lists.value_lengths().to_numpy())[
        non_empty
    ]
    remaining_words = lengths_to_offsets(np.bincount(text_indices))[
        text_indices + 1
    ] - np.arange(len(text_indices))

    hashes = np.zeros_like(word_hashes)
    for offset in range(width):
        hashes = (
            hashes + np.roll(word_hashes, -offset) * (remaining_words > offset)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    shingles = (hashes >> (64 - HASH_BITS)).astype(np.int64)
    keep_mask = ((remaining_words >= width) | mark_run_starts(text_indices)) & (
        shingles < int(sample_fraction * 2**HASH_BITS)
    )
    shingles = shingles[keep_mask]
    text_indices = text_indices[keep_mask]
    for text_shingles in np.split(
        shingles, np.flatnonzero(mark_run_starts(text_indices))
    ):
        text_shingles.sort()
    is_first_occurrence = mark_run_starts(shingles) | mark_run_starts(text_indices)
    return shingles[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(texts)
    )
