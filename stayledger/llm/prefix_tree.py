"""The task-local part of the Jaccard join: a prefix tree of sorted token sets, probed in vectorized batches."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np

from stayledger.llm.arrays import mark_run_starts, lengths_to_parent_indices

# Probes are batched so that each batch's bit matrix has at most this many 64-bit words.
_WAVE_WORDS = 1 << 21


@dataclass(slots=True)
class _Node:
    """A compressed path of tokens, with pruning bounds that hold for all sets in its subtree."""

    label: np.ndarray
    first_member: int = sys.maxsize
    smallest_size: int = sys.maxsize
    longest_rest: int = 0
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)

    def split(self, length: int) -> "_Node":
        """Return a node for the first ``length`` tokens, with a single child holding the remaining tokens."""
        child = replace(self, label=self.label[length:])
        max_suffix_length = len(child.label) + self.longest_rest
        children = {int(child.label[0]): child}
        return replace(
            self,
            label=self.label[:length],
            longest_rest=max_suffix_length,
            members=[],
            children=children,
        )


class PrefixTree:
    """Indexes the first ``stored`` of ``sets``, each an ascending token array, so common prefixes share one path.

    A set's size may exceed the length of its array, because tokens unique to that set can be omitted.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, stored: int
    ) -> None:
        self._sets, self._sizes = sets, sizes
        self._root = _Node(np.empty(0, np.int64))
        for member in range(stored):
            self._insert(member)

    def matches(
        self, probes: np.ndarray, threshold: Fraction, entries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the higher-index ``probes`` whose Jaccard similarity reaches ``threshold``.

        A pair is reported only if its first common token is in ``entries``. Probes traverse the tree together,
        accumulating their overlap, so a shared path is compared once. A subtree is pruned for a probe when even
        its longest suffix could not bring its smallest set to the threshold.
        """
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        for batch in _iter_probe_batches(self._sets, probes, entries):
            sizes = self._sizes[batch.probes]
            all_indices = np.arange(len(batch.probes))
            stack = [
                (child, all_indices, np.zeros_like(all_indices))
                for child in self._root.children.values()
            ]
            while stack:
                node, live, overlap = stack.pop()
                overlap, max_remaining, is_candidate = batch.advance(
                    node.label, live, overlap
                )
                max_overlap = overlap + np.minimum(max_remaining, node.longest_rest)
                is_candidate &= (
                    max_overlap * overlap_weight
                    >= (sizes[live] + node.smallest_size) * size_weight
                )
                is_candidate &= batch.probes[live] > node.first_member
                live, overlap = live[is_candidate], overlap[is_candidate]
                if len(live):
                    for member in node.members:
                        matched = batch.probes[
                            live[
                                overlap * overlap_weight
                                >= (sizes[live] + self._sizes[member]) * size_weight
                            ]
                        ]
                        yield member, matched[matched > member]
                    stack.extend(
                        (child, live, overlap) for child in node.children.values()
                    )

    def _insert(self, member: int) -> None:
        node = self._root
        tokens = self._sets[member]
        size = int(self._sizes[member])
        while len(tokens):
            parent, first_token = node, int(tokens[0])
            node = parent.children.setdefault(first_token, _Node(tokens))
            is_equal = node.label[: len(tokens)] == tokens[: len(node.label)]
            prefix_length = len(is_equal) if is_equal.all() else int(is_equal.argmin())
            if prefix_length < len(node.label):
                node = parent.children[first_token] = node.split(prefix_length)
            tokens = tokens[prefix_length:]
            node.first_member = min(node.first_member, member)
            node.smallest_size = min(node.smallest_size, size)
            node.longest_rest = max(node.longest_rest, len(tokens))
        node.members.append(member)


class _ProbeBatch:
    """A bit matrix with one column per probe and one bit per token of the batch's combined ``vocabulary``."""

    def __init__(
        self,
        probes: np.ndarray,
        sets: list[np.ndarray],
        vocabulary: np.ndarray,
        entries: np.ndarray,
    ) -> None:
        self.probes, self._vocabulary = probes, vocabulary
        word_indices, bits = _word_index_and_bitmask(
            np.searchsorted(vocabulary, np.concatenate(sets))
        )
        self._bits = np.zeros((len(vocabulary) // 64 + 1, len(probes)), np.uint64)
        np.add.at(
            self._bits.ravel(),
            word_indices * len(probes)
            + lengths_to_parent_indices(np.array([*map(len, sets)])),
            bits,
        )
        self._tokens_from = np.bitwise_count(self._bits)[::-1].cumsum(
            axis=0, dtype=np.int32
        )[::-1]
        self._entries = np.zeros(len(self._bits), np.uint64)
        word_indices, masks, _ = self._masks(entries)
        self._entries[word_indices] = masks

    def advance(
        self, label: np.ndarray, live: np.ndarray, overlap: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each ``live`` probe's overlap after ``label``, an upper bound on its remaining tokens, and whether
        its first common token, if it has one yet, is in ``entries``."""
        word_indices, masks, last_word_index = self._masks(label)
        intersection = self._bits[word_indices].take(live, axis=1) & masks[:, None]
        added_overlap = np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)
        is_candidate = np.ones(len(live), bool)
        if len(
            newly_overlapping := np.flatnonzero((overlap == 0) & (added_overlap > 0))
        ):
            first_nonzero = (intersection[:, newly_overlapping] != 0).argmax(axis=0)
            word = intersection[first_nonzero, newly_overlapping]
            is_candidate[newly_overlapping] = (
                word & -word & self._entries[word_indices[first_nonzero]] != 0
            )
        return (
            overlap + added_overlap,
            self._tokens_from[last_word_index, live],
            is_candidate,
        )

    def _masks(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the word indices and bitmasks of ascending ``tokens``, and the word index of the last token."""
        positions = np.searchsorted(self._vocabulary, tokens)
        word_indices, bits = _word_index_and_bitmask(
            positions[self._vocabulary.take(positions, mode="clip") == tokens]
        )
        starts = np.flatnonzero(mark_run_starts(word_indices))
        return (
            word_indices[starts],
            np.bitwise_or.reduceat(bits, starts),
            positions[-1] // 64,
        )


def _iter_probe_batches(
    sets: Sequence[np.ndarray], probes: np.ndarray, entries: np.ndarray
) -> Iterator[_ProbeBatch]:
    if not len(probes):
        return
    probe_sets = [sets[probe] for probe in probes]
    vocabulary = np.unique(np.concatenate(probe_sets))
    if len(probes) == 1 or len(vocabulary) // 64 * len(probes) <= _WAVE_WORDS:
        yield _ProbeBatch(probes, probe_sets, vocabulary, entries)
    else:
        for half in np.array_split(probes, 2):
            yield from _iter_probe_batches(sets, half, entries)


def _word_index_and_bitmask(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions // 64, np.uint64(1) << (positions % 64).astype(np.uint64)
