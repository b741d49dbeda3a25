"""Read and write pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, so it can be read by offset. The dictionary at the start of every
archive recovers the compression ratio lost by compressing small records individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.llm import warc_format
from stayledger.llm.blobs import write_blobs
from stayledger.llm.tasks import (
    MAX_SLICE_BYTES,
    fit_on_sample,
    ship_library,
    sanitize_text,
)
from stayledger.operators.joins import lookup_join
from stayledger.session import checkpointed
from stayledger.sources.folders import literal_path, move_folder

SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_record_id": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)

# A dictionary mainly helps at the start of a record; later bytes compress better against the record's own history.
_SAMPLED_PAYLOAD_BYTES = 1 << 14
_MIN_TRAINING_RECORDS = 16


@dataclass(frozen=True)
class WarcWriter:
    """Writes one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    record and the rest become revisit records. Duplicate rows are all written, with the same record id and type.
    Null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and null ids sort last.

    The dictionary is trained on at most ``max_sample`` records. Archives roll over at ``archive_bytes``.
    """

    least_revisit_bytes: int = 100
    dictionary_bytes: int = 1 << 16
    max_sample: int = 1000
    archive_bytes: int = 32 << 20
    level: int = 3

    def write(
        self, pages_df: DataFrame, output_dir: str, captured_at: datetime | None = None
    ) -> list[str]:
        """Write archives to a new ``output_dir`` and return their paths. Empty input produces one empty archive."""
        spark = pages_df.sparkSession
        ship_library(spark)
        responses_df = _to_response_records(pages_df, captured_at or datetime.now(UTC))
        prefixes_df = responses_df.withColumn(
            "payload", F.substring("payload", 1, _SAMPLED_PAYLOAD_BYTES)
        )
        dictionary = fit_on_sample(
            self._train_dictionary,
            prefixes_df,
            self.max_sample,
            F.struct("page_id", "url"),
            "*",
        )
        records_df = self._with_revisits(responses_df)
        archives_df = records_df.mapInArrow(
            lambda batches: self._pack(batches, dictionary), "content binary"
        )
        blob_paths = write_blobs(
            archives_df,
            output_dir,
            warc_format.build_skippable_frame(warc_format.PADDING_MAGIC),
        )
        archive_paths = {
            path: path.removesuffix(".txt") + SUFFIX for path in blob_paths
        }
        for blob_path, archive_path in archive_paths.items():
            move_folder(spark, blob_path, archive_path)
        return list(archive_paths.values())

    def _train_dictionary(self, sample: pa.Table) -> bytes:
        records = [
            warc_format.serialize_record(record) for record in sample.to_pylist()
        ] or [b"WARC/1.1\r\nWARC-Type: "]
        # Training fails with too few samples, so repeat the records to reach the minimum.
        repeated = records * (_MIN_TRAINING_RECORDS // len(records) + 1)
        return zstandard.train_dictionary(
            self.dictionary_bytes, repeated, k=256, d=8, level=self.level
        ).as_bytes()

    def _with_revisits(self, responses_df: DataFrame) -> DataFrame:
        """Convert duplicate payloads to revisits. Only digests are shuffled, and only duplicates are joined back."""
        first_record = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))
        originals_df = checkpointed(
            responses_df.where(F.col("payload_bytes") >= self.least_revisit_bytes)
            .groupBy("payload_digest")
            .agg(first_record.alias("first"), F.count("*").alias("pages"))
            .where(F.col("pages") > 1)
            .select("payload_digest", F.col("first.record_id").alias("first_record_id"))
        )
        is_revisit = F.col("first_record_id") != F.col("record_id")
        return lookup_join(
            responses_df, originals_df, ["payload_digest"], "left"
        ).withColumns(
            {
                "record_type": F.when(is_revisit, "revisit").otherwise("response"),
                "original_record_id": F.when(is_revisit, F.col("first_record_id")),
                "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
            }
        )

    def _pack(
        self, batches: Iterator[pa.RecordBatch], dictionary: bytes
    ) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, compression_dict, write_checksum=True
        )
        header = warc_format.build_skippable_frame(
            warc_format.DICTIONARY_MAGIC, dictionary
        )
        archive = bytearray(header)
        for batch in batches:
            for record in batch.to_pylist():
                archive += compressor.compress(warc_format.serialize_record(record))
                if len(archive) >= self.archive_bytes:
                    yield pa.record_batch({"content": [archive]})
                    archive = bytearray(header)
        if len(archive) > len(header):
            yield pa.record_batch({"content": [archive]})


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    A revisit has no ``payload``; its ``original_record_id`` is the ``record_id`` of the response that stores it.
    """
    ship_library(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(literal_path(input_dir))
    )
    return files_df.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, **response_columns: Column) -> DataFrame:
    """Compute ``response_columns`` on each response, copy them to its revisits, and drop ``payload``.

    Only responses referenced by a revisit are joined back. A revisit whose response is missing gets nulls.
    """
    response = F.struct(
        *(column.alias(name) for name, column in response_columns.items())
    )
    enriched_df = checkpointed(
        records_df.withColumn("response", response).drop("payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    responses_df = enriched_df.where(~is_revisit)
    revisits_df = enriched_df.where(is_revisit)
    key = "original_record_id"
    lookup_df = responses_df.select(F.col("record_id").alias(key), "response")
    originals_df = checkpointed(
        lookup_df.join(
            revisits_df.select(key).distinct(), key, "left_semi"
        ).dropDuplicates([key])
    )
    resolved_df = lookup_join(revisits_df.drop("response"), originals_df, [key], "left")
    return (
        responses_df.unionByName(resolved_df).select("*", "response.*").drop("response")
    )


def _to_response_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    payload = sanitize_text("html").cast("binary")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
    name_based_uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return pages_df.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.lit("response").alias("record_type"),
        F.lit(None).cast("string").alias("original_record_id"),
    ).withColumn("record_id", name_based_uuid)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, pending_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, stored_bytes, data in warc_format.read_frames(
                memoryview(content.as_buffer())
            ):
                location = {
                    "archive": path,
                    "offset": offset,
                    "stored_bytes": stored_bytes,
                }
                records.append(warc_format.parse_record(data) | location)
                if (pending_bytes := pending_bytes + len(data)) >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, pending_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
