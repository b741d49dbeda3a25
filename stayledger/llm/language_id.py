"""Language identification: logistic regression on TF-IDF weighted character n-grams of the whole text.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample, and
inference runs within each partition, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    mark_run_starts,
    distinct_counts,
    build_list_array,
    lengths_to_parent_indices,
    flatten_list_array,
)
from stayledger.llm.characters import CharacterClass, to_code_points, kinds
from stayledger.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from stayledger.llm.tasks import (
    fit_on_sample,
    ship_library,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
# At this limit the broadcast weights take 256 MB. Exceeding it raises an error instead of dropping languages.
MAX_LANGUAGES = 512

# Augment each sampled text with an excerpt of each length, so the model is fitted and calibrated on short texts too.
_EXCERPT_CHARACTERS = (10, 25, 80)
_CALIBRATION_STRIDE = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``weights`` has one row per language and one column per hashed n-gram."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its calibrated probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            rows = _tf_idf(count_ngrams(texts), self.idf)
            has_features = rows.lengths > 0
            probabilities = softmax(rows.scores(self.weights) / self.temperature)[
                has_features
            ]
            predictions[has_features] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            confidence[has_features] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(confidence)],
            ["lang_pred", "score"],
        )


def train_language_model(
    documents: DataFrame, *, max_examples: int = 6000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    At most ``max_examples`` documents are sampled by ``doc_id``, stratified with an equal quota per language.
    A fifth of the sample is held out for temperature calibration before the final fit. If there is no labelled
    text, the model predicts ``und`` for every input.
    """
    labelled_df = documents.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((0, NUM_FEATURES), np.float32),
            1.0,
        )
    idf = (
        1
        + np.log(
            (1 + sum(lang_counts.values()))
            / (1 + _count_document_frequencies(labelled_df))
        )
    ).astype(np.float32)
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
    population = F.lit([count * len(lang_counts) for count in lang_counts.values()])[
        label
    ]
    fit = partial(_fit, tuple(lang_counts), idf, learner)
    columns = [label.alias("label"), *_count_text_and_excerpt_ngrams(labelled_df)]
    return fit_on_sample(
        fit, labelled_df, max_examples, "doc_id", *columns, population=population
    )


def predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` for the ``text`` of ``documents``.

    Text that is null, empty or has no letters gets ``und`` with score 0. Ties are broken by language name, ascending.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )("text")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, preserving duplicate rows."""
    prediction = predict_language(documents, model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text after lowercasing it and collapsing word separators to one space."""
    code_points, lengths = to_code_points(
        [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    )
    char_classes = kinds()[code_points]
    text_indices = lengths_to_parent_indices(lengths).astype(np.uint32)
    is_letter = (char_classes == CharacterClass.LETTER) | (
        char_classes == CharacterClass.CAPITAL
    )
    has_letter = np.zeros(len(texts), bool)
    has_letter[text_indices[is_letter]] = True
    in_word = is_letter | (char_classes == CharacterClass.MARK)
    keep_mask = (
        in_word | mark_run_starts(in_word) | mark_run_starts(text_indices)
    ) & np.repeat(has_letter, lengths)
    code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
    text_indices = text_indices[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        last_chars = code_points[offset:]
        hashes = hashes[: len(last_chars)]
        start_text_indices = text_indices[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_MULTIPLIER
        keys.append(
            (start_text_indices << FEATURE_BITS | hashes >> (32 - FEATURE_BITS))[
                start_text_indices == text_indices[offset:]
            ]
        )
    unique_keys, counts = distinct_counts(np.concatenate(keys))
    features_per_text = np.bincount(unique_keys >> FEATURE_BITS, minlength=len(texts))
    return SparseRows(
        (unique_keys % NUM_FEATURES).astype(np.int32),
        counts.astype(np.float32),
        features_per_text,
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(
        np.bincount(
            lengths_to_parent_indices(counts.lengths), values**2, len(counts.lengths)
        )
    ).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, counts.lengths))


def _count_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Count document frequencies in a fixed-size array per partition, then sum the partial counts in Spark."""
    spark = documents.sparkSession
    ship_library(spark)
    texts_df = documents.select(sanitize_text("text").alias("text"))
    frequencies = (
        texts_df.mapInArrow(_count_partition, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    return np.bincount(
        frequencies[0].to_numpy(), frequencies[1].to_numpy(), NUM_FEATURES
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            totals += np.bincount(count_ngrams(texts).features, minlength=NUM_FEATURES)
    seen_features = np.flatnonzero(totals)
    yield pa.record_batch({"feature": seen_features, "texts": totals[seen_features]})


def _count_text_and_excerpt_ngrams(labelled_df: DataFrame) -> list[Column]:
    """Return n-gram count columns for the full text and for each of its excerpts."""

    def extract_features(texts: pa.Array) -> pa.StructArray:
        features, counts, lengths = count_ngrams(texts)
        return pa.StructArray.from_arrays(
            [build_list_array(features, lengths), build_list_array(counts, lengths)],
            ["features", "counts"],
        )

    def sample_excerpt(width: int) -> Column:
        start = F.pmod(
            F.hash("text", F.lit(width)),
            F.greatest(F.length("text") - width + 1, F.lit(1)),
        )
        return F.substring("text", start + 1, width)

    features_udf = make_text_udf(
        labelled_df.sparkSession,
        extract_features,
        "features array<int>, counts array<float>",
    )
    views = [F.col("text"), *map(sample_excerpt, _EXCERPT_CHARACTERS)]
    return [
        features_udf(view).alias(f"view_{index}") for index, view in enumerate(views)
    ]


def _fit(
    languages: tuple[str, ...], idf: np.ndarray, learner: Ftrl, sample: pa.Table
) -> LanguageModel:
    views = sample.drop_columns("label").columns
    stacked = pa.concat_arrays([view.combine_chunks() for view in views])
    (features, lengths), (counts, _) = flatten_list_array(
        stacked.field("features")
    ), flatten_list_array(stacked.field("counts"))
    rows = _tf_idf(SparseRows(features, counts, lengths), idf)
    labels = np.tile(sample["label"].to_numpy(), len(views))
    has_features = lengths > 0
    is_holdout = np.tile(
        np.arange(1, len(sample) + 1) % _CALIBRATION_STRIDE == 0, len(views)
    )

    def fit_weights(mask: np.ndarray) -> np.ndarray:
        return learner.fit(
            rows.take(np.flatnonzero(mask)), labels[mask], len(languages), NUM_FEATURES
        )

    holdout_indices = np.flatnonzero(has_features & is_holdout)
    temperature = fit_temperature(
        rows.take(holdout_indices).scores(fit_weights(has_features & ~is_holdout)),
        labels[holdout_indices],
    )
    return LanguageModel(languages, idf, fit_weights(has_features), temperature)
