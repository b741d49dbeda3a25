"""Table writes are atomic: readers never see a partial commit."""

import shutil
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.schemas import BIGINT, TEXT, build_schema
from stayledger.session import create_local_df
from stayledger.sources import table as tables
from stayledger.sources.table import CSV, Table
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "numbers[1]"),
        build_schema(id=BIGINT, tens=BIGINT),
        ["tens"],
    )


def numbers(table: Table, *values: int) -> DataFrame:
    return create_local_df(
        table.spark,
        [{"id": value, "tens": value // 10 or None} for value in values],
        table.schema,
    )


def test_missing_table_reads_as_empty_and_creation_is_idempotent(table):
    assert (table.read().schema, table.read().count()) == (table.schema, 0)
    table.create_if_missing()
    table.create_if_missing()
    assert (len(table.history()), table.read().count()) == (1, 0)


def test_overwrite_from_same_table_preserves_reader_snapshot(table):
    table.append(numbers(table, 1, 11))
    table.append(numbers(table, 11, 21), "second")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 10").distinct())
    assert collect_sorted_values(table.read(), "id") == [11, 21]
    assert collect_sorted_values(snapshot_df, "id") == [1, 11, 11, 21]
    assert table.find("second").number == 2


def test_partition_overwrite_replaces_only_earlier_rows_in_matching_partitions(table):
    table.append(numbers(table, 1, 11, 21, 31))
    table.replace(numbers(table, 12), where="tens IN (1, 2)")
    table.append(numbers(table, 22))
    assert collect_sorted_values(table.read(), "id") == [1, 12, 22, 31]
    table.replace(numbers(table), where="tens IS NULL OR tens = 1")
    assert collect_sorted_values(table.read(), "id") == [22, 31]


def test_read_loads_only_latest_commit_metadata_and_skips_superseded_commits(
    table, monkeypatch
):
    first_commit = table.append(numbers(table, 11, 21))
    overwrite_commits = [
        table.replace(numbers(table, value), where="tens = 1")
        for value in range(10, 20)
    ]
    opened_files = set()
    original_read = tables.read_note
    monkeypatch.setattr(
        tables,
        "read_note",
        lambda spark, name: opened_files.add(name) or original_read(spark, name),
    )
    assert collect_sorted_values(table.read(), "id") == [19, 21]
    assert (len(opened_files), table.commits()) == (
        1,
        [first_commit, overwrite_commits[-1]],
    )


def test_follower_commit_is_visible_only_after_leader_commits_same_label(table):
    follower = replace(table, path=f"{table.path}-follower", follows=table)
    follower.append(numbers(table, 11), "abandoned")
    follower.append(numbers(table, 12), "confirmed")
    assert not follower.commits()
    table.append(numbers(table), "confirmed")
    assert collect_sorted_values(follower.read(), "id") == [12]


@pytest.mark.parametrize("where", [None, "tens = 1"])
def test_failed_write_leaves_table_unchanged(spark, table, where):
    table.append(numbers(table, 11))
    failing_df = spark.range(40).withColumn(
        "tens", F.when(F.col("id") < 39, 5).otherwise(F.raise_error("stop"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df, where=where, tags=["failed"])
    assert collect_sorted_values(table.read(), "id") == [11]
    assert not table.written_tags()


def test_tags_accept_arbitrary_strings_and_persist_after_overwrite(table):
    tags = {"20250301", "", "a/b: 100%=*é"}
    table.append(numbers(table, 11), tags=tags)
    assert collect_sorted_values(table.read(), "id") == [11]
    table.replace(numbers(table, 21), tags=["later"])
    assert table.written_tags() == tags | {"later"}


def test_obsolete_paths_include_incomplete_and_superseded_commits(table, tmp_path):
    old_commit = table.append(numbers(table, 11))
    table.replace(numbers(table, 21))
    incomplete_dir = f"{table.path}/commit=00000003-append-0-rows"
    numbers(table, 31).drop("tens").write.parquet(f"{incomplete_dir}/tens=3")
    assert collect_sorted_values(table.read(), "id") == [21]
    assert list(table.obsolete_paths()) == [
        f"file:{table.folder(old_commit)}/tens=1",
        f"file:{incomplete_dir}/tens=3",
    ]


@pytest.mark.parametrize(
    ("where", "kept"), [("tens IS NULL OR tens = 1", [21]), ("TRUE", [])]
)
def test_overwritten_partition_files_are_safe_to_delete(table, where, kept):
    table.append(numbers(table, 1, 11, 21))
    table.replace(numbers(table), where=where)
    obsolete_paths = list(table.obsolete_paths())
    assert len(obsolete_paths) == 3 - len(kept)
    for path in obsolete_paths:
        shutil.rmtree(path.removeprefix("file:"))
    assert collect_sorted_values(table.read(), "id") == kept
    assert not list(table.obsolete_paths())


def test_csv_round_trip_preserves_arbitrary_strings(spark, table):
    values = [
        None,
        "",
        " ",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "a\nb",
        "\r",
        "a\r\nb\n",
    ]
    values += ["#", "\\N", "NULL", "😀", "x" * 100_000]
    table = replace(
        table,
        schema=build_schema(first=TEXT, id=BIGINT, last=TEXT),
        partition_by=(),
        file_format=CSV,
    )
    records = [
        {"first": value, "id": row_id, "last": value}
        for row_id, value in enumerate(values)
    ]
    table.append(create_local_df(spark, records, table.schema))
    assert_same_rows(
        collect_rows(table.read()), [record.values() for record in records]
    )
