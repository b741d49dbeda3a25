"""Detect benchmark items in documents, including copies with different numbers, names or units.

N-gram windows of each document's template are hash-joined with those of the benchmark. Matches with the same offset
form an alignment, which is extended over the rest of the item's template and accepted if the document fills the
item's slots consistently. Literal words are matched too, so verbatim copies are detected regardless of case and
punctuation. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tasks import sanitize_text
from stayledger.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    evaluate_once,
    fold_case,
    build_template,
    explode_windows,
    tokenize_words,
)
from stayledger.operators.joins import lookup_join
from stayledger.session import checkpointed


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents whose consistent alignments cover ``least_words`` or ``least_share`` of an item's words.

    A window spans ``window`` words, or the whole item if it is shorter. An alignment is seeded by a window with at
    least ``least_fixed_words`` literal (non-placeholder) words, falling back to the item's most literal windows, and
    is extended with every other window that matches at the same offset. It must cover that many literal words in
    total, so templates with fewer only match verbatim, and shorter items, including null and empty ones, never match.
    An alignment is consistent if each repeated value always has the same replacement and distinct names stay
    distinct. Up to ``tolerance`` conflicts per repeat are allowed, since two numbers may have been equal by chance.

    Null and empty documents are never flagged, and an empty benchmark flags nothing. Results depend only on the
    text, so duplicate rows and rows with a null id are handled like any other.
    """

    window: int = 8
    least_words: int = 13
    least_share: float = 0.7
    least_fixed_words: int = 4
    tolerance: float = 0.25

    def judge(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids``, maximum ``coverage`` of a
        matched item, and whether any match was ``reparameterised``."""
        keyed_docs = documents.select("doc_id", _text_key())
        return lookup_join(
            keyed_docs, self._findings(documents, benchmark), ["text_key"], "left"
        ).select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )

    def remove(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``documents`` that contain no benchmark item."""
        keyed_docs = documents.select(_text_key(), F.struct("*").alias("row"))
        contaminated_keys = self._findings(documents, benchmark).select("text_key")
        return lookup_join(
            keyed_docs, contaminated_keys, ["text_key"], "left_anti"
        ).select("row.*")

    def _findings(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per distinct contaminated text."""
        texts = documents.select(_text_key(), sanitize_text("text").alias("text"))

        def extend_and_fill_slots(words: Column) -> Column:
            extended = F.transform(
                "alignments", lambda alignment: _extended(alignment, words)
            )
            return F.transform(
                extended, lambda alignment: _add_slot_values(alignment, words)
            )

        min_matched_words = F.least(
            F.lit(self.least_words), self.least_share * F.col("item_words")
        )
        return checkpointed(
            lookup_join(texts, self._alignments(texts, benchmark), ["text_key"])
            .select(
                "text_key",
                F.inline(
                    evaluate_once(tokenize_words(F.col("text")), extend_and_fill_slots)
                ),
            )
            .filter(
                (F.col("fixed_words") >= self.least_fixed_words)
                & self._is_consistent(F.col("slots"))
            )
            .withColumn(
                "changed",
                F.exists("slots", lambda slot: slot["value"] != slot["filler"]),
            )
            .withColumn("position", F.explode("covered"))
            .groupBy("text_key", "item_id", "item_words")
            .agg(
                F.count_distinct("position").alias("matched"),
                F.max("changed").alias("changed"),
            )
            .filter(F.col("matched") >= min_matched_words)
            .groupBy("text_key")
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max(F.col("matched") / F.col("item_words")).alias("coverage"),
                F.max("changed").alias("reparameterised"),
            )
        )

    def _forms(self, benchmark: DataFrame) -> DataFrame:
        """Expand each item into its variants: literal words, template, and template of the case-folded words.

        The last one matches copies whose casing does not identify names. ``seeds`` holds the start positions of
        the variant's windows that are used in the join.
        """
        words, folded = F.col("written"), F.col("words")
        variants = F.array(
            folded, build_template(words, folded), build_template(folded, folded)
        )
        return checkpointed(
            benchmark.select(
                "item_id", tokenize_words(sanitize_text("text")).alias("written")
            )
            .distinct()
            .filter(F.size(words) >= self.least_fixed_words)
            .withColumn("words", fold_case(words))
            .withColumn("marks", F.explode(F.array_distinct(variants)))
            .filter(_count_literal_tokens(F.col("marks")) >= self.least_fixed_words)
            .withColumn("width", F.least(F.size(folded), F.lit(self.window)))
            .select(
                F.xxhash64("item_id", "written", "marks").alias("form"),
                self._seeds(F.col("marks"), F.col("width")).alias("seeds"),
                *("width", "item_id", "words", "marks"),
            )
        )

    def _seeds(self, tokens: Column, width: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - width)

        def select_seeds(literal_counts: Column) -> Column:
            threshold = F.least(
                F.array_max(literal_counts), F.lit(self.least_fixed_words)
            )
            return evaluate_once(
                threshold,
                lambda minimum: F.filter(
                    starts, lambda i: literal_counts[i] >= minimum
                ),
            )

        return evaluate_once(
            F.transform(
                starts, lambda i: _count_literal_tokens(F.slice(tokens, i + 1, width))
            ),
            select_seeds,
        )

    def _alignments(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the ``alignments`` of each text that shares a seed window with a benchmark item.

        Each has the item positions ``covered`` by seeds, the non-seed windows (``unsought``) and all item ``slots``.
        """
        variants = self._forms(benchmark)
        tokens = F.col("marks")
        width = F.col("width")
        item_windows = (
            explode_windows(variants, self.window)
            .filter(F.array_contains("seeds", F.col("start")))
            .select("window", "form", "start")
        )
        widths = [row.width for row in variants.select(width).distinct().collect()] or [
            self.window
        ]

        def slot_at(position: Column) -> Column:
            kind = tokens[position].alias("kind")
            value = F.col("words")[position].alias("value")
            return F.struct(position.alias("position"), kind, value)

        def window_at(start: Column) -> Column:
            return F.struct(
                start.alias("start"), F.slice(tokens, start + 1, width).alias("marks")
            )

        covered = F.array_distinct(
            F.flatten(
                F.transform(
                    "starts", lambda start: F.sequence(start, start + width - 1)
                )
            )
        )
        positions, starts = (
            F.sequence(F.lit(0), F.size(tokens) - span) for span in (1, width)
        )
        slots = F.transform(
            F.filter(positions, lambda i: tokens[i].startswith("<")), slot_at
        ).alias("slots")
        non_seeds = F.transform(F.array_except(starts, "seeds"), window_at).alias(
            "unsought"
        )
        alignment = F.struct(
            "item_id",
            F.size("words").alias("item_words"),
            "offset",
            "covered",
            slots,
            non_seeds,
        )
        seed_matches = (
            lookup_join(_hash_windows(texts, widths), item_windows, ["window"])
            .groupBy(
                "text_key", "form", (F.col("place") - F.col("start")).alias("offset")
            )
            .agg(F.collect_set("start").alias("starts"))
        )
        return checkpointed(
            lookup_join(seed_matches, variants, ["form"])
            .withColumn("covered", covered)
            .groupBy("text_key")
            .agg(F.collect_list(alignment).alias("alignments"))
        )

    def _is_consistent(self, slots: Column) -> Column:
        def count_distinct(values: Column) -> Column:
            return F.size(F.array_distinct(values))

        def count_mappings(slot_array: Column) -> Column:
            return count_distinct(
                F.transform(
                    slot_array,
                    lambda slot: F.concat_ws(" ", slot["value"], slot["filler"]),
                )
            )

        names = F.filter(slots, lambda slot: slot["kind"] == NAME)
        num_values = count_distinct(slots["value"])
        num_conflicts = (
            count_mappings(slots)
            - num_values
            + count_mappings(names)
            - count_distinct(names["filler"])
        )
        return num_conflicts <= self.tolerance * (F.size(slots) - num_values)


def _text_key() -> Column:
    return F.xxhash64(sanitize_text("text")).alias("text_key")


def _hash_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return the hash (``window``) and start position (``place``) of every window in each text's words and template."""

    def build_variants(words: Column) -> Column:
        return evaluate_once(
            fold_case(words),
            lambda folded: F.array(folded, build_template(words, folded)),
        )

    variants = texts.select(
        "text_key",
        F.explode(evaluate_once(tokenize_words(F.col("text")), build_variants)).alias(
            "marks"
        ),
    )
    windows = explode_windows(
        variants.withColumn("width", F.explode(F.lit(widths))), max(widths)
    )
    return windows.select("text_key", F.col("start").alias("place"), "window")


def _count_literal_tokens(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda token: ~token.startswith("<")))


def _extended(alignment: Column, words: Column) -> Column:
    """Extend ``alignment`` with the non-seed windows that match the template of ``words`` at the same offset."""

    def is_match(window: Column) -> Column:
        doc_start = window["start"] + alignment["offset"]
        doc_words = F.slice(words, doc_start + 1, F.size(window["marks"]))
        return F.when(
            doc_start >= 0,
            build_template(doc_words, fold_case(doc_words)) == window["marks"],
        )

    def get_positions(window: Column) -> Column:
        return F.sequence(
            window["start"], window["start"] + F.size(window["marks"]) - 1
        )

    new_positions = F.flatten(
        F.transform(F.filter(alignment["unsought"], is_match), get_positions)
    )
    return alignment.withField(
        "covered", F.array_union(alignment["covered"], new_positions)
    ).dropFields("unsought")


def _add_slot_values(alignment: Column, words: Column) -> Column:
    """Keep the covered slots, set each ``filler`` to the aligned document word, and add the ``fixed_words`` count."""

    def fill_slot(slot: Column) -> Column:
        return slot.withField(
            "filler", F.upper(F.get(words, slot["position"] + alignment["offset"]))
        )

    matched = F.filter(
        alignment["slots"],
        lambda slot: F.array_contains(alignment["covered"], slot["position"]),
    )
    slots = F.transform(
        F.filter(matched, lambda slot: slot["kind"].isin(NUMBER, NAME, UNIT)), fill_slot
    )
    return alignment.withField(
        "fixed_words", F.size(alignment["covered"]) - F.size(matched)
    ).withField("slots", slots)
