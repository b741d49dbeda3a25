"""Tests for lossless WARC round trips and format compliance."""

import struct
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F

from stayledger.llm import duckdb_sql, queries
from stayledger.llm.warc import WarcWriter, read_archives, resolve_revisits
from stayledger.llm.warc_format import read_frames
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.llm.corpus import random_prose, table

SCHEMA = "page_id long, url string, html string"


def test_archived_pages_query_matches_duckdb(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), duckdb_sql.ARCHIVED_PAGES, sample_dir
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, as_if_huge):
    large_html = "é" * 50
    small_html = "é" * 49 + "x"
    huge_html = (
        "\r\n\r\nWARC/1.1\r\n\0" + random_prose(Random(1), 30_000) + "a" * 300_000
    )
    rows = [
        (5, "a", large_html),
        (3, "b", large_html),
        (3, "b", large_html),
        (None, "c", large_html),
        (4, "d\r\nX: é", large_html),
    ]
    rows += [
        (6, None, small_html),
        (7, "", small_html),
        (8, "e", None),
        (9, "f", ""),
        (10, "g", huge_html),
    ]
    pages_df = table(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["payload", "record_id"], F.lit("x"))
    )
    WarcWriter(archive_bytes=1).write(
        pages_df, archive_dir := str(tmp_path / "archives[1]")
    )
    records_df = read_archives(spark, archive_dir)
    resolved_df = resolve_revisits(
        records_df, html=F.col("payload").cast("string"), source=F.col("page_id")
    )
    expected = [(page_id, "revisit", 3, large_html) for page_id in (5, None, 4)] + [
        (3, "response", 3, large_html)
    ] * 2
    expected += [
        (page_id, "response", page_id, html or "") for page_id, _, html in rows[5:]
    ]
    assert_same_rows(
        collect_rows(resolved_df.select("page_id", "record_type", "source", "html")),
        expected,
    )
    assert collect_rows(resolved_df.filter("page_id = 4").select("url")) == [
        ("d%0D%0AX:%20%C3%A9",)
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    WarcWriter().write(
        table(spark, SCHEMA, []), archive_dir := str(tmp_path / "archives")
    )
    assert not collect_rows(read_archives(spark, archive_dir))


def test_records_decompress_independently_with_dictionary_from_first_frame(
    spark, sample_dir, tmp_path
):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    archive_dir = str(tmp_path / "archives")
    (path,) = WarcWriter(max_sample=100).write(
        pages_df, archive_dir, datetime(2025, 3, 1, tzinfo=UTC)
    )
    archive = Path(path.removeprefix("file:")).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", archive)
    assert (magic, path[-9:]) == (0x184D2A5D, ".warc.zst")

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
    )
    records = collect_records(read_archives(spark, archive_dir))
    contents = [
        decompressor.decompress(archive[row["offset"] :][: row["stored_bytes"]])
        for row in records
    ]
    for record, content in zip(records, contents, strict=True):
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n" in content
        assert content.endswith(b"\r\n\r\n" + record["payload"] + b"\r\n\r\n")
    assert len(archive) - dictionary_size < 0.8 * sum(
        len(zstandard.compress(content)) for content in contents
    )

    # Flip one bit to deliberately corrupt the archive.
    corrupted = archive[:-20] + bytes([archive[-20] ^ 1]) + archive[-19:]
    with pytest.raises(zstandard.ZstdError):
        list(read_frames(memoryview(corrupted)))
