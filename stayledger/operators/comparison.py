"""Compare two snapshots of a wide table without holding full rows in memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.skew import (
    DEFAULT_DISTINCT_ROWS,
    DISTINCT_ROWS_SETTING,
    HotKeys,
)


def count_unchanged(
    before: DataFrame,
    after: DataFrame,
    group_col: str,
    keys: Sequence[str],
    total_rows: int,
) -> DataFrame:
    """Count ``unchanged_rows`` per ``group_col`` by summing the smaller of each distinct row's before and after counts.

    ``intersectAll`` makes a task hold all rows of its input split, and then its partition of both tables. Here only
    row digests are shuffled, without pre-aggregation, and the partition count scales with the ``total_rows`` of both
    sides. Rows with hot ``keys`` (a few columns that distinguish most rows) are counted before the shuffle, so that
    a heavily duplicated row cannot overload one task. ``keys`` and ``total_rows`` only affect partitioning.
    """
    conf = before.sparkSession.conf
    combined_df = before.withColumn("_before", F.lit(True)).unionByName(
        after.withColumn("_before", F.lit(False))
    )
    rows_per_task = int(conf.get(DISTINCT_ROWS_SETTING, str(DEFAULT_DISTINCT_ROWS)))
    num_partitions = max(
        math.ceil(total_rows / rows_per_task),
        int(conf.get("spark.sql.shuffle.partitions")),
    )

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            group_col, "_before", _row_digest(before.columns).alias("_digest")
        )

    def count_common_rows(df: DataFrame) -> DataFrame:
        min_count = F.least(F.count_if("_before"), F.count_if(~F.col("_before")))
        return df.groupBy(group_col, "_digest").agg(min_count.alias("_copies"))

    hot_keys = HotKeys.find(combined_df, keys)
    counts = count_common_rows(
        hash_rows(combined_df.filter(~hot_keys.is_hot())).repartition(
            num_partitions, "_digest"
        )
    )
    if hot_keys:
        counts = counts.union(
            count_common_rows(hash_rows(combined_df.filter(hot_keys.is_hot())))
        )
    return counts.groupBy(group_col).agg(F.sum("_copies").alias("unchanged_rows"))


def _row_digest(columns: Sequence[str]) -> Column:
    """Hash a row of scalar values to 32 bytes. SHA-256 has no known collision, so equal digests mean equal rows.

    Each value is length-prefixed to distinguish nulls from empty strings and preserve field boundaries. JSON
    would conflate strings that differ only in invalid UTF-8 bytes.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    parts = [
        part
        for col in string_cols
        for part in (F.coalesce(F.octet_length(col), F.lit(-1)), col)
    ]
    return F.unhex(F.sha2(F.concat_ws("|", *parts), 256))
