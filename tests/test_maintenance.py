"""Table maintenance jobs are idempotent and only access the partitions they need."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stayledger.plans import maintenance
from stayledger.schemas import FACT
from stayledger.sources.table import Table
from stayledger.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.rows import CHANNEL, PROPERTY, make_dimensions, fact_event, make_fact_df

STORED_EVENTS = [
    fact_event("A", "2024-01-05"),
    fact_event("A", "2024-02-05", "MODIFIED"),
    fact_event("B", "2024-02-20"),
    fact_event("C", "2024-03-05"),
    fact_event("D", None),
    fact_event(None, "2024-03-05"),
]


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    warehouse.append_fact(make_fact_df(spark, STORED_EVENTS))
    return warehouse


def months_last_written(warehouse: Warehouse) -> set[str]:
    commit_dir = Path(warehouse.fact.folder(warehouse.fact.commits()[-1]))
    return {
        path.name.removeprefix("booking_month=")
        for path in commit_dir.glob("booking_month=2*")
    }


def count_rows_by_tier(warehouse: Warehouse) -> dict[str, int]:
    return dict(
        collect_rows(maintenance.read_full_history(warehouse).groupBy("tier").count())
    )


def corrupt_month_partition(warehouse: Warehouse, month: str) -> None:
    files = list(Path(warehouse.fact.path).glob(f"*/booking_month={month}/*.parquet"))
    assert files
    for file in files:
        # Deliberately corrupt the file so that any job reading this partition fails.
        file.write_text("not Parquet")


def test_initial_merge_deduplicates_all_bookings_and_quarantines_null_keys(
    spark, stocked
):
    maintenance.merge_latest(
        stocked, make_fact_df(spark, [fact_event("B", "2024-01-01", "CANCELLED")])
    )
    assert_same_rows(
        collect_rows(stocked.read_fact()),
        [event.values() for event in STORED_EVENTS[1:5]],
    )
    assert_same_rows(
        collect_rows(stocked.table(maintenance.UNKEYED_ROWS, FACT).read()),
        [STORED_EVENTS[5].values()],
    )


@pytest.mark.parametrize("huge", [False, True])
def test_incremental_merge_rewrites_only_affected_partitions(
    request, spark, stocked, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    incoming = [
        fact_event("A", "2024-05-01", "CANCELLED"),
        fact_event("D", "2024-05-02"),
        fact_event("E", "2024-06-01"),
    ]
    for events in ([], [], incoming):
        maintenance.merge_latest(stocked, make_fact_df(spark, events))
    assert months_last_written(stocked) == {"2024-02-01", "2024-05-01", "2024-06-01"}
    maintenance.merge_latest(
        stocked,
        make_fact_df(spark, [*incoming, fact_event("C", "2023-12-31", "CANCELLED")]),
    )
    assert_same_rows(
        collect_rows(stocked.read_fact()),
        [event.values() for event in STORED_EVENTS[2:4] + incoming],
    )


def test_archive_rewrites_only_cutoff_partition_and_is_idempotent(stocked):
    maintenance.archive_before(stocked, datetime(2024, 2, 20))
    commit_history = stocked.fact.history()
    maintenance.archive_before(stocked, datetime(2024, 2, 20))
    assert stocked.fact.history() == commit_history
    assert months_last_written(stocked) == {"2024-02-01"}
    assert count_rows_by_tier(stocked) == {"archive": 2, "live": 4}
    history_df = maintenance.read_full_history(stocked).select(FACT.names)
    assert_same_rows(
        collect_rows(history_df), [event.values() for event in STORED_EVENTS]
    )


def test_archive_does_not_scan_expired_partitions_before_moving_them(
    stocked, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    corrupt_month_partition(stocked, "2024-01-01")
    monkeypatch.setattr(Table, "append", raise_interrupted)
    with pytest.raises(InterruptedError):
        maintenance.archive_before(stocked, datetime(2024, 2, 20))


def test_archive_does_not_scan_partition_starting_at_cutoff(stocked):
    corrupt_month_partition(stocked, "2024-02-01")
    maintenance.archive_before(stocked, datetime(2024, 2, 1))
    assert_same_rows(
        collect_rows(stocked.archive.read().select(FACT.names)),
        [STORED_EVENTS[0].values()],
    )


def test_archive_does_not_rewrite_cutoff_partition_without_expired_rows(stocked):
    maintenance.archive_before(stocked, datetime(2024, 2, 5))
    assert not months_last_written(stocked)
    assert count_rows_by_tier(stocked) == {"archive": 1, "live": 5}


def test_archive_preserves_duplicates_and_rows_with_null_id_or_timestamp(
    spark, warehouse
):
    maintenance.archive_before(warehouse, datetime(2024, 4, 1))
    assert not warehouse.fact.history()
    for _ in range(2):
        warehouse.append_fact(make_fact_df(spark, STORED_EVENTS))
    maintenance.archive_before(warehouse, datetime(2024, 4, 1))
    assert count_rows_by_tier(warehouse) == {"archive": 10, "live": 2}
    history_df = maintenance.read_full_history(warehouse).select(FACT.names)
    assert_same_rows(
        collect_rows(history_df), [event.values() for event in STORED_EVENTS * 2]
    )


def test_archive_interrupted_before_delete_does_not_duplicate_rows(
    spark, stocked, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stocked, "replace_months", raise_interrupted)
        maintenance.archive_before(stocked, datetime(2024, 3, 1))
    assert count_rows_by_tier(stocked) == {"live": 6}
    stocked.append_fact(make_fact_df(spark, [fact_event("late", "2024-01-01")]))
    maintenance.archive_before(stocked, datetime(2024, 3, 1))
    assert count_rows_by_tier(stocked) == {"archive": 4, "live": 3}


@pytest.mark.parametrize("merged_before", [False, True])
def test_merge_keeps_latest_event_across_live_and_archive_tiers(
    spark, warehouse, merged_before
):
    cancelled = fact_event("A", "2024-06-20", "CANCELLED")
    outdated = fact_event("B", "2024-06-02")
    warehouse.append_fact(make_fact_df(spark, [cancelled, outdated]))
    if merged_before:
        maintenance.merge_latest(warehouse, make_fact_df(spark, []))
    maintenance.archive_before(warehouse, datetime(2024, 7, 1))
    late = fact_event("A", "2024-06-01")
    newer = fact_event("B", "2024-08-01", "MODIFIED")
    maintenance.merge_latest(warehouse, make_fact_df(spark, [late, cancelled, newer]))
    history_df = maintenance.read_full_history(warehouse).select(*FACT.names, "tier")
    assert_same_rows(
        collect_rows(history_df),
        [(*cancelled.values(), "archive"), (*newer.values(), "live")],
    )


def test_merge_interrupted_between_tier_writes_leaves_both_unchanged(
    spark, stocked, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    maintenance.merge_latest(stocked, make_fact_df(spark, []))
    maintenance.archive_before(stocked, datetime(2024, 3, 1))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stocked, "replace_months", raise_interrupted)
        maintenance.merge_latest(
            stocked, make_fact_df(spark, [fact_event("A", "2024-08-01")])
        )
    maintenance.merge_latest(
        stocked, make_fact_df(spark, [fact_event("B", "2024-08-01")])
    )
    assert collect_sorted_values(stocked.archive.read(), "booking_id") == ["A"]
    assert collect_sorted_values(stocked.read_fact(), "booking_id") == ["B", "C", "D"]


def test_compaction_splits_large_partition_without_creating_small_files(
    spark, warehouse
):
    events = [
        fact_event(hashlib.sha256(bytes(i)).hexdigest(), "2024-02-01")
        for i in range(9_000)
    ]
    warehouse.append_fact(make_fact_df(spark, events).repartition(40))
    assert maintenance.compact(warehouse, small_bytes=30_000) == {date(2024, 2, 1)}
    ((_, num_files, total_bytes),) = collect_rows(
        maintenance.files_per_month(warehouse.fact.read())
    )
    assert 1 < num_files <= total_bytes / 30_000
    assert (
        warehouse.read_fact().distinct().count()
        == warehouse.read_fact().count()
        == 9_000
    )


def test_compaction_bounds_file_size_for_large_partition(spark, warehouse):
    events = [
        fact_event(hashlib.sha256(bytes(i)).hexdigest(), "2024-02-01")
        for i in range(9_000)
    ]
    warehouse.append_fact(make_fact_df(spark, events).repartition(20))
    assert maintenance.compact(warehouse, small_bytes=50_000)
    file_sizes = [
        Path(path.removeprefix("file:")).stat().st_size
        for path in warehouse.fact.read().inputFiles()
    ]
    assert 50_000 <= sum(file_sizes) / len(file_sizes) <= max(file_sizes) < 150_000


def test_compaction_writes_each_month_in_a_separate_task(spark, warehouse):
    events = [fact_event("A", f"2024-{month:02}-01") for month in range(1, 13)]
    for _ in range(2):
        warehouse.append_fact(make_fact_df(spark, [*events, fact_event("B", None)]))
    maintenance.compact(warehouse)
    task_ids = [
        Path(path).name.split("-")[1] for path in warehouse.fact.read().inputFiles()
    ]
    assert len(set(task_ids)) == len(task_ids) == 13


def test_remove_duplicates_counts_removed_rows(spark, warehouse):
    fact_df = make_fact_df(
        spark,
        [
            *STORED_EVENTS,
            *STORED_EVENTS[4:] * 2,
            STORED_EVENTS[0] | {"room_type": "double"},
        ],
    )
    deduplicated_df, removed_count = maintenance.remove_duplicates(fact_df, warehouse)
    assert (collect_sorted_values(deduplicated_df, "copies"), removed_count) == (
        [1, 1, 1, 1, 1, 3, 3],
        4,
    )


def test_compaction_rewrites_fragmented_partitions_as_sorted_files_and_is_idempotent(
    spark, stocked
):
    maintenance.compact(stocked)
    late_events = [fact_event("E", "2024-02-01"), fact_event("F", None)]
    stocked.append_fact(
        make_fact_df(spark, late_events).withColumn("load_id", F.lit("tonight")),
        load_ids=["tonight"],
    )
    rows_before = collect_rows(stocked.fact.read())
    assert maintenance.compact(stocked) == {date(2024, 2, 1), None}
    assert not maintenance.compact(stocked)
    assert_same_rows(collect_rows(stocked.fact.read()), rows_before)
    (february_file,) = Path(stocked.fact.folder(stocked.fact.commits()[-1])).glob(
        "booking_month=2*/*.parquet"
    )
    assert pq.ParquetFile(february_file).read()["booking_id"].to_pylist() == [
        "E",
        "A",
        "B",
    ]


def test_store_by_date_writes_one_partition_per_date_with_sorted_files(
    spark, warehouse
):
    events = [
        fact_event("A", f"2024-03-{day} {hour:02}:30")
        for hour in (9, 2, 23, 0)
        for day in (10, 11)
    ]
    for _ in range(2):
        stored_df = maintenance.store_by_date(
            make_fact_df(spark, [*events, fact_event("A", None)]), warehouse
        )
    assert stored_df.count() == 9
    assert len({Path(path).parent for path in stored_df.inputFiles()}) == 3
    for path in stored_df.inputFiles():
        timestamps = (
            pq.ParquetFile(path.removeprefix("file:"))
            .read()["booking_timestamp"]
            .to_pylist()
        )
        assert timestamps == sorted(timestamps)
    for path in stored_df.inputFiles():
        if "booking_date=2024-03-10" not in path:
            # Deliberately corrupt the other partitions so that the query fails unless they are pruned.
            Path(path.removeprefix("file:")).write_text("not Parquet")
    assert len(collect_rows(stored_df.filter("booking_date = DATE '2024-03-10'"))) == 4
