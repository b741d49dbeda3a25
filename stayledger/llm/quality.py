"""A quality classifier: gradient-boosted trees over statistics of the whole text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    distinct_counts,
    build_list_array,
    lengths_to_parent_indices,
    flatten_list_array,
)
from stayledger.llm.boosting import Booster, Forest
from stayledger.llm.characters import CharacterClass, to_code_points, kinds
from stayledger.llm.tasks import fit_on_sample, make_text_udf

_SENTENCE_ENDS = list(".!?\"'”»。！？")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BITS = 40


def train_quality_model(
    examples: DataFrame, *, max_examples: int = 40_000, booster: Booster = Booster()
) -> Forest:
    """Train a model to predict ``quality`` (0 to 1) from ``text``, sampling up to ``max_examples`` rows by ``doc_id``.

    Unlabelled rows are ignored. Conflicting labels offset each other. With no labelled rows, all scores are 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.ListArray:
        features = _build_feature_matrix(texts)
        return build_list_array(features.ravel(), np.full(*features.shape))

    def fit(sample: pa.Table) -> Forest:
        num_features = len(compute_text_statistics(pa.array([], pa.string())))
        return booster.fit(
            flatten_list_array(sample["statistics"])[0].reshape(-1, num_features),
            sample["quality"].to_numpy(),
        )

    statistics = make_text_udf(
        examples.sparkSession, extract_features, "array<double>"
    )("text").alias("statistics")
    labelled_df = examples.filter(F.col("quality").isNotNull())
    return fit_on_sample(
        fit,
        labelled_df,
        max_examples,
        "doc_id",
        F.col("quality").cast("double"),
        statistics,
    )


def quality_score(documents: DataFrame, model: Forest) -> Column:
    """Return a column with the probability that ``text`` is high quality. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return make_text_udf(documents.sparkSession, score_batch, "double")("text")


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add or replace the ``score`` column without a shuffle, preserving duplicate rows."""
    return documents.withColumn("score", quality_score(documents, model))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return character, word and line statistics for each text, keyed by name. Ratios with a zero denominator are 0."""
    return (
        _compute_character_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(
        list(compute_text_statistics(texts).values()), axis=1, dtype=np.float64
    )


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, lengths = to_code_points(texts.to_pylist())
    text_indices = lengths_to_parent_indices(lengths)
    class_counts = np.bincount(
        text_indices * len(CharacterClass) + kinds()[code_points],
        minlength=len(texts) * len(CharacterClass),
    )
    is_doubled = (code_points[1:] == code_points[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    denominators = np.maximum(lengths, 1)
    return {
        "characters": lengths,
        **{
            f"{char_class.name.lower()}_share": class_counts[
                char_class :: len(CharacterClass)
            ]
            / denominators
            for char_class in CharacterClass
        },
        "doubled_character_share": np.bincount(
            text_indices[1:][is_doubled], minlength=len(texts)
        )
        / denominators,
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TextSegments(pc.utf8_split_whitespace(texts))
    lengths = words.each(pc.utf8_length(words.distinct))
    repeated_word_share, top_word_share = words.repetition(1)
    repeated_trigram_share, top_trigram_share = words.repetition(3)
    return {
        "words": words.counts,
        "mean_word_length": words.mean(lengths),
        "short_word_share": words.mean(lengths <= 3),
        "long_word_share": words.mean(lengths >= 20),
        "plain_word_share": words.mean(words.each(pc.utf8_is_alpha(words.distinct))),
        "repeated_word_share": repeated_word_share,
        "commonest_word_share": top_word_share,
        "repeated_triple_share": repeated_trigram_share,
        "commonest_triple_share": top_trigram_share,
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    lengths = lines.each(pc.utf8_length(lines.distinct))
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.distinct), -1)
    return {
        "lines": lines.counts,
        "mean_line_length": lines.mean(lengths),
        "short_line_share": lines.mean(lengths < 30),
        "finished_line_share": lines.mean(
            lines.each(pc.is_in(last_chars, pa.array(_SENTENCE_ENDS)))
        ),
        "repeated_line_share": lines.repetition(1)[0],
    }


class _TextSegments:
    """The non-empty words or lines of a batch of texts, dictionary-encoded so each distinct value is processed once."""

    def __init__(self, segment_lists: pa.ListArray) -> None:
        segments = segment_lists.flatten()
        non_empty = pc.binary_length(segments).to_numpy() > 0
        encoded = segments.dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()[non_empty]
        self.owners = lengths_to_parent_indices(
            segment_lists.value_lengths().to_numpy()
        )[non_empty]
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))

    def each(self, dictionary_values: pa.Array) -> np.ndarray:
        return dictionary_values.to_numpy(zero_copy_only=False)[self.numbers]

    def mean(self, segment_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, segment_values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def repetition(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's repeats of all n-grams and of its most frequent n-gram, divided by its segment count."""
        end_text_indices = self.owners[ngram_size - 1 :]
        hashes = np.zeros(len(end_text_indices), np.uint64)
        for offset in range(ngram_size):
            hashes = (
                hashes + self.numbers[offset : offset + len(hashes)].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        keys = end_text_indices.astype(np.uint64) << _ITEM_BITS | hashes >> (
            64 - _ITEM_BITS
        )
        unique_keys, counts = distinct_counts(
            keys[self.owners[: len(hashes)] == end_text_indices]
        )
        text_indices = (unique_keys[counts > 1] >> _ITEM_BITS).astype(np.intp)
        repeats = counts[counts > 1] - 1
        max_repeats = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_repeats, text_indices, repeats)
        denominators = np.maximum(self.counts, 1)
        return (
            np.bincount(text_indices, repeats, len(denominators)) / denominators,
            max_repeats / denominators,
        )
