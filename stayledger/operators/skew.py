"""Detect hot keys with too many rows for one task, such as a block booking, an agency or a flagship hotel."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.stayledger.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000
DISTINCT_ROWS_SETTING = "spark.stayledger.distinctTaskRows"
DEFAULT_DISTINCT_ROWS = 500_000

_BUCKETS = 1 << 16


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of ``keys`` that are too large for one task, and the number of splits for each.

    This only affects partitioning. Results do not depend on which keys are marked hot, so it is harmless
    that other keys in a hot key's bucket are split as well.
    """

    keys: Sequence[str]
    pieces_by_bucket: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Find hot keys by counting rows in fixed hash buckets. Scans only the key columns, with minimal shuffle."""
        conf = df.sparkSession.conf
        min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        bucket_counts = (
            df.select(_hash_bucket(keys).alias("bucket")).groupBy("bucket").count()
        )
        counts_with_total = bucket_counts.rollup("bucket").agg(
            F.sum("count").alias("size")
        )
        sizes = dict(counts_with_total.filter(F.col("size") > min_hot_rows).collect())
        target_splits = min(
            2 * int(conf.get("spark.sql.shuffle.partitions")), _BUCKETS // 4
        )
        split_size = max(min_hot_rows, sizes.pop(None, 0) / target_splits)
        sizes_desc = sorted(sizes.items(), key=lambda entry: -entry[1])
        return cls(
            keys,
            {
                bucket: math.ceil(size / split_size)
                for bucket, size in sizes_desc
                if size > split_size
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_bucket)

    def is_hot(self) -> Column:
        """Return a predicate that checks whether a row's key is in a hot bucket."""
        return _hash_bucket(self.keys).isin(list(self.pieces_by_bucket))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, or 1 if it is not hot."""
        splits_by_bucket = F.create_map(
            *(
                F.lit(value)
                for entry in self.pieces_by_bucket.items()
                for value in entry
            )
        )
        return F.when(
            self.is_hot(), splits_by_bucket[_hash_bucket(self.keys)]
        ).otherwise(1)


def bounded_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate ``df``, scaling the partition count with the input to keep task size bounded.

    A plain ``distinct`` makes a task hold every distinct row of its input split, and then of its shuffle partition.
    Here only the few heavily duplicated rows are deduplicated before the shuffle, so they cannot overload one task.
    """
    spark = df.sparkSession
    hot_keys = HotKeys.find(df, df.columns)
    rows_per_task = int(
        spark.conf.get(DISTINCT_ROWS_SETTING, str(DEFAULT_DISTINCT_ROWS))
    )
    num_partitions = max(
        math.ceil(df.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
    if hot_keys:
        df = df.filter(~hot_keys.is_hot()).union(
            df.filter(hot_keys.is_hot()).distinct()
        )
    return df.repartition(num_partitions, *df.columns).distinct()


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).cast("int")
