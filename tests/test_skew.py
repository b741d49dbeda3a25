"""Skew-aware operators detect hot keys, distribute them across tasks and match standard Spark results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from stayledger.operators.dimensions import Dimension
from stayledger.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
    estimate_size,
    streamed_left_join,
    block_join,
)
from stayledger.operators.ordered import OrderedGroups, log_scale_bucket, top_per_group
from stayledger.operators.skew import DISTINCT_ROWS_SETTING, HotKeys, bounded_distinct
from stayledger.sources.parquet import repartition_small_scan
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

ROW_COUNT = 3_000


@pytest.fixture
def events(spark, as_if_huge, configure) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).otherwise(row_id % 500)
    value = F.when(row_id % 700 > 300, row_id)
    return spark.range(0, ROW_COUNT, 1, 12).withColumns({"key": key, "value": value})


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_only_skewed_key_is_detected_as_hot(events):
    hot_keys = HotKeys.find(events, ["key"])
    assert collect_rows(events.filter(hot_keys.is_hot()).select("key").distinct()) == [
        (0,)
    ]
    assert not HotKeys.find(events, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, events, how):
    left = events.withColumn("key", F.when(F.col("id") % 4 > 0, F.col("key")))
    lookup = spark.range(300).select(
        (F.col("id") % 200).alias("key"), F.col("id").alias("member")
    )
    assert_same_rows(
        collect_rows(lookup_join(left, lookup, ["key"], how)),
        collect_rows(left.join(lookup, "key", how)),
    )


def test_salting_distributes_hot_key_even_with_colocated_or_duplicate_rows(
    spark, events
):
    for left in (events, events.coalesce(1), events.select("key")):
        assert (
            max_partition_rows(lookup_join(left, spark.range(500).toDF("key"), ["key"]))
            < ROW_COUNT / 5
        )


@pytest.mark.parametrize(("share_bytes", "tasks"), [(1_000_000, 16), (10_000, 34)])
def test_streamed_join_avoids_sort_and_scales_partitions_with_lookup_size(
    spark, events, share_bytes, tasks
):
    left = events.withColumn("key", F.when(F.col("id") % 4 > 0, F.col("key")))
    join_key = F.when(F.col("id") % 7 > 0, F.col("id") % 3_800)
    lookup = spark.range(4_200).select(
        join_key.alias("key"), F.col("id").alias("member")
    )
    joined_df = streamed_left_join(
        left, lookup, ["key"], estimate_size(lookup), share_bytes
    )
    assert "Sort" not in get_physical_plan(joined_df)
    assert joined_df.rdd.getNumPartitions() == tasks
    assert max_partition_rows(joined_df) < ROW_COUNT / 5
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left.join(lookup, "key", "left"))
    )


def test_streamed_join_falls_back_to_spillable_sort_merge_for_oversized_lookup_key(
    spark, events
):
    lookup = spark.range(2_000).select(
        F.least("id", F.lit(499)).alias("key"), F.col("id").alias("member")
    )
    joined_df = streamed_left_join(
        events, lookup, ["key"], estimate_size(lookup), share_bytes=10_000
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(events.join(lookup, "key", "left"))
    )


def test_block_join_distributes_key_skewed_on_both_sides(events):
    left = events.select("key", "id")
    right = events.filter("id < 600").select("key", "value")
    joined_df = block_join(left, right, ["key"], tile_rows=50)
    agg_exprs = [F.count("*"), F.sum(F.hash("key", "id", "value"))]
    expected_count, expected_checksum = left.join(right, "key").agg(*agg_exprs).first()
    assert tuple(joined_df.agg(*agg_exprs).first()) == (
        expected_count,
        expected_checksum,
    )
    assert max_partition_rows(joined_df) < expected_count / 5


def test_fits_broadcast_respects_size_threshold(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 10_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(100).withColumn("text", F.lit("x" * 100)))


def test_wide_dimension_still_broadcasts_join_keys(spark, events, configure):
    configure(BROADCAST_BYTES_SETTING, 10_000)
    dimension = Dimension(
        "wide", "key", spark.range(100).toDF("key").withColumn("text", F.lit("x" * 100))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        dimension.count_matches(events, "matches")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        dimension.add_members(events, "matches")
    )


def test_high_cardinality_dimension_broadcasts_only_unmatched_and_duplicate_keys(
    spark, events, configure
):
    configure(BROADCAST_BYTES_SETTING, 10_000)
    dimension = Dimension(
        "long", "key", spark.range(2, 5_000).union(spark.range(2, 3)).toDF("key")
    )
    result_df = dimension.count_matches(
        events.withColumn("key", F.nullif("key", F.lit(4))), "matches"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert result_df.count() == ROW_COUNT
    assert dict(
        collect_rows(result_df.filter("matches != 1").select("key", "matches"))
    ) == {0: 0, 1: 0, 2: 2, None: 0}


@pytest.mark.parametrize("split", ["none", "hot", "all"])
def test_ordered_groups_match_standard_window_functions(events, split):
    bucket = F.floor(F.col("id") / 100)
    if split == "all":
        groups = OrderedGroups.splitting_all(events, ["key"], ["id"], bucket)
    else:
        hot_keys = (
            HotKeys.find(events, ["key"]) if split == "hot" else HotKeys(["key"], {})
        )
        groups = OrderedGroups.splitting_hot(
            events.union(events), hot_keys, ["id"], bucket, distinct=True
        )
    actual_df = (
        groups.previous(before=F.col("value")).running_totals(total=F.col("id")).frame()
    )
    window = Window.partitionBy("key").orderBy("id")
    previous_value = F.last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumns(
        {"before": previous_value, "total": F.sum("id").over(window)}
    )
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_log_scale_bucket_is_monotonic(spark):
    values = [-1e30, -5.0, -0.01, 0.0, 0.01, 1.0, 1.001, 5.0, 1e30]
    buckets = (
        spark.range(1)
        .select(*(log_scale_bucket(F.lit(value)) for value in values))
        .first()
    )
    assert list(buckets) == sorted(buckets)


def test_top_per_group_applies_partial_limit_before_shuffle(events):
    top_df = top_per_group(events, ["key"], [F.desc("id")], 2)
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(top_df),
    )
    assert sorted(collect_rows(top_df.filter("key = 0").select("rank", "id"))) == [
        (1, ROW_COUNT - 3),
        (2, ROW_COUNT - 6),
    ]


@pytest.mark.parametrize("reused", [False, True])
def test_small_scan_repartitions_single_row_group_but_not_multiple_files(
    spark, tmp_path, reused
):
    for num_files in (1, 4):
        spark.range(0, 96_000, 1, num_files).select(
            F.lit("copy").alias("text")
        ).write.parquet(f"{tmp_path}/{num_files}")
    single_df, multi_df = (
        repartition_small_scan(spark.read.parquet(f"{tmp_path}/{n}"), reused=reused)
        for n in (1, 4)
    )
    assert (single_df.columns, single_df.count(), max_partition_rows(single_df)) == (
        ["text"],
        96_000,
        24_000,
    )
    assert "FileScan" in get_physical_plan(multi_df)
    assert "Exchange" not in get_physical_plan(multi_df)


@pytest.mark.parametrize("copies", [1, 4])
def test_bounded_distinct_limits_rows_per_partition(spark, events, configure, copies):
    configure(DISTINCT_ROWS_SETTING, 200)
    replicated_df = events.crossJoin(spark.range(copies).toDF("copy"))
    df = replicated_df.select(
        F.when(F.col("key") > 0, F.col("id") * copies + F.col("copy")).alias("booking")
    )
    assert HotKeys.find(df, ["booking"])
    distinct_df = bounded_distinct(df)
    assert_same_rows(collect_rows(distinct_df), collect_rows(df.distinct()))
    assert max_partition_rows(distinct_df) <= 200
