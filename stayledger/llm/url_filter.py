"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests that the executors memory-map.

Pages are never shuffled, and hundreds of millions of rules need only one on-disk copy per machine rather than
a hash table in every process. Rule sets too large for that fall back to a shuffle join.
"""

import math
import os
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    mark_run_starts,
    lengths_to_parent_indices,
    flatten_list_array,
)
from stayledger.llm.blobs import write_blobs
from stayledger.llm.tasks import ship_library, sanitize_text
from stayledger.llm.urls import ascii_lower, extract_host, extract_path
from stayledger.operators.joins import lookup_join
from stayledger.schemas import TEXT, build_schema
from stayledger.session import checkpointed, scratch_path

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = build_schema(verdict=TEXT, host=TEXT, path=TEXT)


class DigestArray:
    """Rules sorted by ascending ``digest``, each with its full ``rule`` text and a ``blocks`` flag."""

    def __init__(self, rules: pa.RecordBatch) -> None:
        self.digests = rules["digest"].to_numpy()
        self.texts = rules["rule"]
        self.blocks = rules["blocks"]

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a shard, so that lookups page in its data on demand."""
        return cls(pa.ipc.open_stream(pa.memory_map(path)).read_next_batch())

    def find(self, digests: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return the index of each of ``texts``, or -1 if absent. Hash collisions are resolved by comparing text."""
        indices = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        cursors = np.searchsorted(self.digests, digests)
        ends = np.searchsorted(self.digests, digests, side="right")
        while len(pending := pending[cursors[pending] < ends[pending]]):
            is_match = pc.equal(
                self.texts.take(cursors[pending]), texts.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = cursors[pending[is_match]]
            cursors[pending] += 1
        return indices


@dataclass(frozen=True)
class DigestIndex:
    """Digest array ``files`` distributed to every executor. Rules are partitioned by digest modulo ``shards``."""

    files: tuple[str, ...]
    shards: int

    @classmethod
    def build(cls, rules_df: DataFrame, num_shards: int) -> Self:
        """Sort distinct rows of ``rule`` and ``blocks``, one task per shard, and distribute the files to executors."""
        spark = rules_df.sparkSession
        ship_library(spark)
        shards_df = (
            rules_df.withColumns(
                {
                    "digest": F.xxhash64("rule"),
                    "shard": F.pmod(F.xxhash64("rule"), F.lit(num_shards)),
                }
            )
            .groupBy("shard")
            .applyInArrow(_serialize_shard, "content binary")
        )
        paths = write_blobs(shards_df, scratch_path(spark, "url-rules"))
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls(tuple(path.rpartition("/")[2] for path in paths), num_shards)

    def with_best(self, df: DataFrame, candidates: Column) -> DataFrame:
        """Add a ``best`` struct with the ``rule`` and ``blocks`` of the first matching candidate, or nulls if none."""
        lookup_udf = F.arrow_udf(
            lambda texts, digests: self._look_up(texts, digests),
            "rule string, blocks boolean",
        )
        hashed = F.transform(
            candidates,
            lambda text: F.struct(text.alias("text"), F.xxhash64(text).alias("digest")),
        )
        # Spark cannot evaluate a Python UDF over a lambda expression, so materialize the arrays as a column first.
        candidates_df = df.withColumn("asked", F.explode(F.array(hashed)))
        return candidates_df.withColumn(
            "best", lookup_udf("asked.text", "asked.digest")
        ).drop("asked")

    @cached_property
    def _arrays(self) -> list[DigestArray]:
        return [
            DigestArray.mapped(path)
            for path in map(SparkFiles.get, self.files)
            if os.path.getsize(path)
        ]

    def _look_up(
        self, candidates: pa.ListArray, digest_lists: pa.ListArray
    ) -> pa.StructArray:
        texts, (digests, lengths) = candidates.flatten(), flatten_list_array(
            digest_lists
        )
        shard_ids, (is_match, blocks) = digests % self.shards, np.zeros(
            (2, len(texts)), bool
        )
        for array in self._arrays:
            probe_indices = np.flatnonzero(shard_ids == array.digests[0] % self.shards)
            positions = array.find(digests[probe_indices], texts.take(probe_indices))
            is_match[probe_indices] = positions >= 0
            blocks[probe_indices[positions >= 0]] = array.blocks.take(
                positions[positions >= 0]
            )

        row_indices = lengths_to_parent_indices(lengths)[is_match]
        match_indices = np.flatnonzero(is_match)
        first_matches = np.full(len(candidates), -1)
        first_matches[row_indices[mark_run_starts(row_indices)]] = match_indices[
            mark_run_starts(row_indices)
        ]
        selection = pa.array(first_matches, mask=first_matches < 0)
        return pa.StructArray.from_arrays(
            [texts.take(selection), pa.array(blocks).take(selection)],
            ["rule", "blocks"],
        )


@dataclass(frozen=True)
class UrlFilter:
    """Matches URLs against rules by host (including subdomains) and path prefix.

    The longest matching rule takes precedence, with ties broken by the longer host.
    """

    rules: DataFrame
    index: DigestIndex | None
    label_counts: list[int]
    path_lengths: list[int]

    @classmethod
    def build(
        cls,
        rules_df: DataFrame,
        *,
        shard_bytes: int = 64 << 20,
        max_bytes: int = 32 << 30,
    ) -> Self:
        """Build a filter from rules with ``host``, ``path`` and ``verdict`` columns.

        A rule without a path covers the whole host. Rules with no host or an invalid verdict are dropped.
        Block takes precedence when rules conflict. At most ``max_bytes`` are copied to each executor; a larger
        rule set is joined instead of indexed, with the same verdicts.
        """
        path = F.regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
        valid_df = rules_df.select(
            ascii_lower(sanitize_text("host")).alias("host"),
            path.alias("path"),
            "verdict",
        ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        rule = F.concat("host", "path").alias("rule")
        size_bytes, label_counts, path_lengths = valid_df.agg(
            F.coalesce(F.sum(F.octet_length(rule) + 16), F.lit(1)),
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(F.length("path")),
        ).first()
        distinct_df = valid_df.groupBy(rule).agg(
            F.max(F.col("verdict") == BLOCK).alias("blocks")
        )
        index = (
            DigestIndex.build(distinct_df, math.ceil(size_bytes / shard_bytes))
            if size_bytes <= max_bytes
            else None
        )
        return cls(distinct_df, index, label_counts, path_lengths)

    def judge(self, pages_df: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add ``host``, ``path``, the best matching ``rule`` and ``verdict``, replacing columns with those names.

        If no rule matches, as with a null or malformed ``url``, the rule is null and the verdict is ``default``.
        """
        parsed_df = pages_df.select(
            F.struct("*").alias("page"),
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
        if self.index:
            matched_df = self.index.with_best(parsed_df, self._candidates())
        else:
            matched_df = lookup_join(
                parsed_df, self._joined_rules(parsed_df), ["host", "path"], "left"
            )
        page, rule = F.col("page"), F.col("best.rule")
        verdict = (
            F.when(rule.isNull(), default)
            .when(F.col("best.blocks"), BLOCK)
            .otherwise(ALLOW)
        )
        for name, value in {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": rule,
            "verdict": verdict,
        }.items():
            page = page.withField(name, value)
        return matched_df.select(page.alias("page")).select("page.*")

    def _candidates(self) -> Column:
        """Build candidate rules for ``host`` and ``path`` from the known label counts and path lengths, best first."""

        def filter_at_most(values: list[int], max_value: Column) -> Column:
            return F.filter(
                F.lit(values).cast("array<int>"), lambda value: value <= max_value
            )

        def build_domain_candidates(label_count: Column) -> Column:
            domain = F.call_function(
                "substring_index", F.col("host"), F.lit("."), -label_count
            )
            lengths = filter_at_most(self.path_lengths, F.length("path"))
            rules = F.transform(
                lengths, lambda length: F.concat(domain, F.left("path", length))
            )
            return F.transform(
                rules,
                lambda rule: F.struct(F.length(rule), label_count, rule.alias("rule")),
            )

        candidates = F.transform(
            filter_at_most(self.label_counts, F.size(F.split("host", r"\."))),
            build_domain_candidates,
        )
        return F.sort_array(F.flatten(candidates), asc=False)["rule"]

    def _joined_rules(self, df: DataFrame) -> DataFrame:
        """Return the ``best`` rule for each distinct ``host`` and ``path`` that has a match."""
        urls_df = df.select("host", "path").distinct()
        candidates_df = urls_df.select(
            "*", F.posexplode(self._candidates()).alias("rank", "rule")
        )
        matched_df = lookup_join(candidates_df, self.rules, ["rule"], small=False)
        best = F.min_by(F.struct("rule", "blocks"), "rank").alias("best")
        return checkpointed(matched_df.groupBy("host", "path").agg(best))


def _serialize_shard(rules: pa.Table) -> pa.Table:
    sorted_rules = rules.select(["digest", "rule", "blocks"]).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_rules.schema) as stream:
        stream.write_table(sorted_rules.combine_chunks())
    return pa.table({"content": [sink.getvalue().to_pybytes()]})
