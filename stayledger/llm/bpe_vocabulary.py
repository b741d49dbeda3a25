"""A byte-level BPE vocabulary and a backtracking encoder for pre-tokenized pieces.

BPE produces the unique segmentation in which every pair of adjacent tokens is compatible, meaning that encoding
the pair on its own yields the same two tokens. The encoder therefore does not need to replay merges: it takes the
longest token compatible with the previous one and backtracks if there is none. See Berglund and van der Merwe,
"Formalizing BPE tokenization" (2023).
"""

import json
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.arrays import lengths_to_offsets

_NUM_BYTE_TOKENS = 256
# Tokenizer files store these bytes as is and map the rest to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

_CACHE_CAPACITY_BYTES = 3 << 20
_PAIR_TABLE_SLOTS = 1_000_003


@dataclass(frozen=True)
class Vocabulary:
    """``tokens`` holds the bytes of each id, ``merges`` the id pairs by priority, and ``added`` the special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int]]
    added: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a plain byte-level ``tokenizer.json``, rejecting any option that would change the token ids."""
        config = json.loads(text)
        _validate_byte_level_config(config)
        escape_codes = count(_NUM_BYTE_TOKENS)
        to_bytes = {
            byte if byte in _PRINTABLE_BYTES else next(escape_codes): byte
            for byte in range(_NUM_BYTE_TOKENS)
        }
        ids = config["model"]["vocab"]
        added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        id_to_token = {token_id: token.encode() for token, token_id in added.items()}
        id_to_token |= {
            ids[token]: token.translate(to_bytes).encode("latin-1")
            for token in ids.keys() - added.keys()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(tokens, [(ids[left], ids[right]) for left, right in pairs], added)

    def __reduce__(self) -> tuple:
        """Pickle only the fields, so that cached properties are not sent to the executors."""
        return type(self), (self.tokens, self.merges, self.added)

    @cached_property
    def encode_pieces(self) -> Callable[[pa.LargeStringArray], pa.ListArray]:
        """A function that maps distinct pieces to token ids. Built lazily, once per process."""
        return PieceCache(PieceEncoder(self).encode).encode

    @cached_property
    def offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated bytes of all tokens and the offset of each token id."""
        return np.frombuffer(b"".join(self.tokens), np.uint8), lengths_to_offsets(
            np.array([*map(len, self.tokens)])
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (
            model.get("type"),
            pretokenizer.get("type"),
            pretokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefix space or further options is supported."
        )


class PieceCache:
    """LRU cache of token ids by piece, backed by two Arrow arrays and limited to ``capacity`` bytes of pieces."""

    def __init__(
        self,
        encode: Callable[[str], tuple[int, ...]],
        capacity: int = _CACHE_CAPACITY_BYTES,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, pieces: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of ``pieces``, which must be distinct. Only cache misses are encoded."""
        batch_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(batch_indices) + np.arange(len(misses))
        new_ids = pa.array([*map(self._encode, misses.to_pylist())], self._ids.type)

        recency_order = np.concatenate(
            [cache_indices, np.flatnonzero(batch_indices < 0)]
        )
        keys = pa.concat_arrays([self._pieces, misses]).take(recency_order)
        ids = pa.concat_arrays([self._ids, new_ids]).take(recency_order)
        num_retained = np.searchsorted(
            np.cumsum(pc.binary_length(keys).to_numpy()), self._capacity, side="right"
        )
        self._pieces, self._ids = keys[:num_retained], ids[:num_retained]
        return ids[: len(pieces)]


class PieceEncoder:
    """Backtracking BPE encoder over token ranks: the 256 bytes first, then one token per merge, in merge order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_to_id = {
            token: token_id
            for token_id, token in reversed(list(enumerate(vocabulary.tokens)))
        }
        self._added = vocabulary.added
        self._ids = [token_to_id[bytes([byte])] for byte in range(_NUM_BYTE_TOKENS)]
        self._parts = [(byte, byte) for byte in range(_NUM_BYTE_TOKENS)]
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {token_id: rank for rank, token_id in enumerate(self._ids)}
        for left, right in vocabulary.merges:
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                token_id = token_to_id[
                    vocabulary.tokens[left] + vocabulary.tokens[right]
                ]
                ranks[token_id] = self._merged[ranks[left], ranks[right]] = len(
                    self._ids
                )
                self._parts.append((ranks[left], ranks[right]))
                self._ids.append(token_id)

        tokens = [vocabulary.tokens[token_id] for token_id in self._ids]
        self._lengths = [len(token) for token in tokens]
        self._backwards = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self._backwards.add_word(token[::-1].decode("latin-1"), rank)
        self._backwards.make_automaton()
        self._shorter = [
            self._longest_matches(token[:-1]).get(len(token) - 2) for token in tokens
        ]
        self._pair_table = array("q", [-1]) * _PAIR_TABLE_SLOTS

    def encode(self, piece: str) -> tuple[int, ...]:
        """Return the token ids of ``piece``. Backtracks from each position at most once, so it runs in linear time."""
        if piece in self._added:
            return (self._added[piece],)
        data = piece.encode()
        longest_matches = self._longest_matches(data)
        lengths = self._lengths
        is_compatible = self._compatible
        stack, dead_ends = [], set()
        remaining = len(data)
        token = longest_matches.get(remaining - 1)
        while remaining:
            if token is None:
                dead_ends.add(remaining)
                token = stack.pop()
                remaining += lengths[token]
            elif remaining - lengths[token] not in dead_ends and (
                not stack or is_compatible(stack[-1], token)
            ):
                stack.append(token)
                remaining -= lengths[token]
                token = longest_matches.get(remaining - 1)
                continue
            token = self._shorter[token]
        return tuple(map(self._ids.__getitem__, stack))

    def _longest_matches(self, data: bytes) -> dict[int, int]:
        """Return the longest token starting at each byte, keyed by the number of bytes after that byte.

        Aho-Corasick reports matches by end position, longest first, so the input is scanned in reverse.
        """
        return dict(reversed([*self._backwards.iter(data[::-1].decode("latin-1"))]))

    def _compatible(self, left: int, right: int) -> int:
        """Check pair compatibility via a direct-mapped cache. Each slot packs its latest pair key and a result bit."""
        pair_key = left << 31 | right
        entry = self._pair_table[slot := pair_key % _PAIR_TABLE_SLOTS]
        if entry >> 1 != pair_key:
            entry = self._pair_table[slot] = pair_key << 1 | self._stay_apart(
                left, right
            )
        return entry & 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing the adjacent merges latest first."""
        rank_limit = len(self._ids)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the merge across the boundary wins the tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
