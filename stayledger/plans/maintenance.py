"""Fact table maintenance jobs: upserts, deduplication, compaction, date partitioning and archiving.

Each job writes a new commit, so an interruption at any point leaves the previous version readable and intact.
"""

import logging
import uuid
from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.measures import booking_date, booking_month, sum_money_or_zero
from stayledger.operators.bookings import EVENT_COLUMNS, get_latest_events
from stayledger.operators.calendar import (
    Days,
    is_in_dates_sql,
    collect_distinct_dates,
    is_in_dates,
)
from stayledger.operators.joins import fits_broadcast, lookup_join
from stayledger.schemas import TIMESTAMP_NTZ, DATE, FACT, INT, build_schema
from stayledger.session import checkpointed, create_local_df
from stayledger.sources.warehouse import Warehouse, with_load_id

log = logging.getLogger(__name__)

UNKEYED_ROWS = "unkeyed_fact_rows"
DISTINCT_ROWS = "daily_bookings_distinct"
ROWS_BY_DATE = "daily_bookings_by_date"

LIVE, ARCHIVE = "live", "archive"

# A month partition needs compaction if it has multiple files whose average size is below this threshold.
SMALL_FILE_BYTES = 32 << 20
# Each month is divided into splits of at least this multiple of the threshold, since small files shrink when merged.
# A single task sorts each split, which is always less than twice that target size.
_FILE_SIZE_FACTOR = 1.5

_MERGED = "merged"
_ARCHIVED = "archived"
_COMPACTED = "compacted"
_RELOADED = "reloaded"
# After commits with these labels, fact rows can no longer be traced to their loads.
_UNTRACEABLE_OPERATIONS = (_MERGED, "distinct", "replayed")


def merge_latest(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Upsert fact rows, keeping the latest event per booking across live, archived and incoming data.

    The first merge deduplicates the entire event log. Consecutive merges rewrite only the affected month partitions.
    Existing events that are retained stay in their current tier.
    """
    incoming_df = incoming_df.select(*FACT.names, F.lit(LIVE).alias("tier"))
    data_commits = [
        commit
        for commit in warehouse.fact.history()
        if not commit.label.startswith((_ARCHIVED, _COMPACTED))
    ]
    if data_commits and data_commits[-1].label.startswith(_MERGED):
        _merge_into_bookings(warehouse, checkpointed(_latest_with_tier(incoming_df)))
    else:
        _merge_into_events(warehouse, incoming_df)


def require_load_lineage(warehouse: Warehouse, load_ids: Collection[str]) -> None:
    """Raise if the fact rows of these stored loads have lost their load IDs, since a reload would duplicate them."""
    history = warehouse.fact.history()
    last_untraceable = max(
        (
            commit.number
            for commit in history
            if commit.label.startswith(_UNTRACEABLE_OPERATIONS)
        ),
        default=0,
    )
    if untraceable_ids := set(load_ids) - warehouse.fact.written_tags(
        [commit for commit in history if commit.number > last_untraceable]
    ):
        raise ValueError(
            f"The rows of {', '.join(sorted(untraceable_ids))} were merged or repaired and cannot be reloaded."
        )


def replace_loads(
    warehouse: Warehouse,
    load_ids: Collection[str],
    df: DataFrame,
    written_load_ids: Collection[str],
) -> None:
    """Atomically replace all fact rows for ``load_ids`` with ``df``, which holds the rows for ``written_load_ids``."""
    history_df = read_full_history(warehouse)
    is_replaced = F.col("load_id").isin(sorted(load_ids))
    df = df.withColumns({"booking_month": booking_month(), "tier": F.lit(LIVE)})
    months = collect_distinct_dates(
        history_df.filter(is_replaced).unionByName(df), "booking_month"
    )
    retained_df = history_df.filter(is_in_dates("booking_month", months) & ~is_replaced)
    _replace_in_both_tiers(
        warehouse, retained_df.unionByName(df), months, _RELOADED, written_load_ids
    )


def remove_duplicates(
    fact_df: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, int]:
    """Deduplicate ``fact_df`` and save the result, with each row's occurrence count in ``copies``.

    Returns the saved DataFrame and the number of duplicates removed. Use ``warehouse.replace_fact`` to publish it.
    """
    deduplicated_df = warehouse.save(
        DISTINCT_ROWS, fact_df.groupBy(FACT.names).agg(F.count("*").alias("copies"))
    )
    duplicate_count = deduplicated_df.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    log.info("Removed %d repeated fact rows.", duplicate_count)
    return deduplicated_df, duplicate_count


def files_per_month(fact_df: DataFrame) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per ``booking_month`` for a fact table scan."""
    files_df = fact_df.select(
        "booking_month", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy("booking_month").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> set[date | None]:
    """Compact fragmented month partitions into fewer files sorted by timestamp, and return the compacted months.

    Every load produces small files because each task has a few late-arriving events for earlier months. Compaction
    repeats until each month has a single file or an average file size of at least ``small_bytes``, so a month whose
    output shrinks below the threshold is rewritten again.
    """
    compacted_months: set[date | None] = set()
    is_fragmented = (F.col("files") > 1) & (
        F.col("bytes") / F.col("files") < small_bytes
    )
    target_split_bytes = int(_FILE_SIZE_FACTOR * small_bytes)
    while True:
        fact_df = warehouse.fact.read()
        fragmented_df = files_per_month(fact_df).filter(is_fragmented)
        split_counts = {
            month: max(size // target_split_bytes, 1)
            for month, _, size in fragmented_df.collect()
        }
        if not split_counts:
            return compacted_months
        warehouse.replace_months(
            _repartition_for_compaction(fact_df, split_counts), split_counts, _COMPACTED
        )
        compacted_months |= split_counts.keys()


def store_by_date(fact_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``fact_df`` partitioned by ``booking_date``, with each file sorted by timestamp, and read it back.

    Rebalancing produces a single file for a low-volume date and splits a skewed date across multiple tasks.
    """
    rebalanced_df = fact_df.withColumn("booking_date", booking_date()).hint(
        "rebalance", "booking_date"
    )
    return warehouse.save(
        ROWS_BY_DATE,
        rebalanced_df.sortWithinPartitions("booking_date", "booking_timestamp"),
        "booking_date",
    )


def archive_before(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move fact rows booked before ``cutoff`` to the archive. Later partitions are neither read nor rewritten.

    Months entirely before the cutoff are identified from their partition directories and read only to be moved.
    Only the month spanning the cutoff is scanned for old rows, and it is rewritten only if it contains any.

    The archive write becomes visible only when the live table commits, so a failure between the two writes
    exposes no duplicates.
    """
    live_df = warehouse.fact.read()
    label = _unique_commit_label(_ARCHIVED)
    cutoff_ts = F.lit(cutoff.isoformat()).cast(TIMESTAMP_NTZ)
    is_old = F.col("booking_timestamp") < cutoff_ts
    month = F.col("booking_month")
    cutoff_month = cutoff.date().replace(day=1)
    old_partitions_df = warehouse.fact.partition_folders().filter(month < cutoff_month)
    spans_cutoff = (month == cutoff_month) & (month < cutoff_ts)
    if months := collect_distinct_dates(
        old_partitions_df.select(month).union(
            live_df.filter(spans_cutoff & is_old).select(month)
        ),
        month,
    ):
        affected_df = live_df.filter(is_in_dates("booking_month", months))
        warehouse.archive.append(affected_df.filter(is_old), label)
        warehouse.replace_months(
            affected_df.filter(spans_cutoff & ~is_old), months, label
        )


def read_full_history(warehouse: Warehouse) -> DataFrame:
    """Union live and archived fact rows, adding a ``tier`` column. Filters on ``booking_month`` prune partitions."""
    live_df = warehouse.fact.read()
    archived_df = warehouse.archive.read()
    return live_df.withColumn("tier", F.lit(LIVE)).unionByName(
        archived_df.withColumn("tier", F.lit(ARCHIVE))
    )


def tier_summary(history_df: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct bookings and amounts by tier and month to verify that archiving lost no data."""
    return history_df.groupBy("tier", booking_month().alias("booking_month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("booking_id").alias("distinct_bookings"),
        sum_money_or_zero("total_amount").alias("amount_sum"),
    )


def _repartition_for_compaction(
    fact_df: DataFrame, split_counts: dict[date | None, int]
) -> DataFrame:
    """Distribute the rows of each month in ``split_counts`` evenly across its splits, sorted by timestamp.

    Explicit partition IDs give each split its own task; hash partitioning would assign several to some tasks.
    """
    partition_offsets = dict(
        zip(split_counts, accumulate(split_counts.values(), initial=0), strict=False)
    )
    split_records = (
        {"month": month, "pieces": count, "first": partition_offsets[month]}
        for month, count in split_counts.items()
    )
    splits_df = F.broadcast(
        create_local_df(
            fact_df.sparkSession,
            split_records,
            build_schema(month=DATE, pieces=INT, first=INT),
        )
    )
    salt = F.hash("_metadata.file_path") + F.col("_metadata.row_index")
    return (
        fact_df.filter(is_in_dates("booking_month", split_counts))
        .withColumn("place", salt)
        .join(splits_df, F.col("booking_month").eqNullSafe(F.col("month")))
        .repartitionById(
            sum(split_counts.values()),
            (F.col("first") + F.pmod("place", "pieces")).cast("int"),
        )
        .sortWithinPartitions("booking_month", "booking_timestamp")
    )


def _merge_into_events(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Merge into the full event log, moving existing rows with a null booking ID to a separate table."""
    existing_df = read_full_history(warehouse).select(incoming_df.columns)
    unkeyed_table = warehouse.table(UNKEYED_ROWS, FACT)
    # Label the write with the fact table version so that retrying the merge on that version does not repeat it.
    version_label = f"of{len(warehouse.fact.history())}"
    if not unkeyed_table.find(version_label):
        unkeyed_table.append(existing_df.filter(F.isnull("booking_id")), version_label)
    merged_df = _latest_with_tier(existing_df.unionByName(incoming_df))
    label = _unique_commit_label(_MERGED)
    if warehouse.archive.commits():
        merged_df = checkpointed(merged_df)
        warehouse.archive.replace(_filter_tier(merged_df, ARCHIVE), label)
    warehouse.replace_fact(_filter_tier(merged_df, LIVE), label)


def _merge_into_bookings(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Merge incrementally when both sides have one row per booking. Only IDs are read from unaffected months."""
    existing_df = read_full_history(warehouse)
    ids_df = incoming_df.select("booking_id")
    join_on_id = partial(
        lookup_join, lookup=ids_df, keys=["booking_id"], small=fits_broadcast(ids_df)
    )
    if not (months := collect_distinct_dates(incoming_df, booking_month())):
        return
    months |= collect_distinct_dates(
        join_on_id(existing_df, how="left_semi"), "booking_month"
    )
    affected_df = existing_df.filter(is_in_dates("booking_month", months)).select(
        incoming_df.columns
    )
    merged_df = _latest_with_tier(
        join_on_id(affected_df, how="left_semi").unionByName(incoming_df)
    )
    _replace_in_both_tiers(
        warehouse,
        join_on_id(affected_df, how="left_anti").unionByName(merged_df),
        months,
        _MERGED,
    )


def _latest_with_tier(events_df: DataFrame) -> DataFrame:
    """Return the latest event per booking. Ties prefer the archived copy, so re-merging does not unarchive it."""
    return get_latest_events(events_df, [*EVENT_COLUMNS, "tier"])


def _replace_in_both_tiers(
    warehouse: Warehouse,
    df: DataFrame,
    months: Days,
    operation: str,
    load_ids: Collection[str] = (),
) -> None:
    """Overwrite the ``months`` partitions in the archive and live tables.

    The archive is written first, and only if it contains any of the months. Both writes become visible when the
    live table commits.
    """
    label = _unique_commit_label(operation)
    partition_filter = is_in_dates_sql("booking_month", months)
    if not warehouse.archive.read().filter(partition_filter).isEmpty():
        warehouse.archive.replace(
            _filter_tier(df, ARCHIVE), label, where=partition_filter
        )
    warehouse.replace_months(_filter_tier(df, LIVE), months, label, load_ids)


def _filter_tier(df: DataFrame, tier: str) -> DataFrame:
    return with_load_id(
        df.filter(F.col("tier") == tier).withColumn("booking_month", booking_month())
    )


def _unique_commit_label(operation: str) -> str:
    """Return a label unique to this attempt, so an aborted attempt's archive write never becomes visible."""
    return f"{operation}_{uuid.uuid4().hex}"
