"""Join strategies that handle inputs of any size and skew."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.skew import HotKeys
from stayledger.session import checkpointed

BROADCAST_BYTES_SETTING = "spark.stayledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
DEFAULT_BLOCK_ROWS = 512
DEFAULT_LOOKUP_PARTITION_BYTES = 128 << 20

_SALT = "_salt"


class TableSize(NamedTuple):
    """A table's size after reading, which its compressed file size does not reliably predict."""

    rows: int
    bytes: int


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size(df: DataFrame) -> TableSize:
    """Count the rows of ``df`` and estimate their size as JSON length plus 8 bytes per column."""
    row_count, total_bytes = df.agg(F.count("*"), F.sum(_row_bytes(df))).first()
    return TableSize(row_count, total_bytes or 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size(df).bytes <= get_broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
) -> DataFrame:
    """Broadcast ``lookup`` if it fits, to avoid shuffling ``df``; otherwise join with salted hot keys.

    Pass an earlier result of :func:`fits_broadcast` as ``small`` to avoid estimating the size again.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, HotKeys.find(df, keys), how)


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting each hot key of ``df`` to spread it over several tasks.

    Only ``lookup`` rows with hot keys are replicated, once per salt value. A right join exposes those duplicates.
    """
    salted_df, replicated_lookup, keys = _salt_join_inputs(df, lookup, hot_keys)
    return salted_df.join(replicated_lookup, keys, how).drop(_SALT)


def streamed_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_size: TableSize,
    share_bytes: int = DEFAULT_LOOKUP_PARTITION_BYTES,
) -> DataFrame:
    """Left join using a salted shuffle hash join, with ``lookup`` as the build side and ``df`` streamed.

    Spark's default sort-merge join would make every task buffer and sort its partition of ``df``. The partition count
    is chosen so that ``lookup`` partitions average at most half of ``share_bytes``. A hash table cannot spill, so
    Spark picks the join strategy if a heavily duplicated key still pushes a partition above ``share_bytes``.
    """
    non_null_lookup = lookup.filter(reduce(and_, map(F.isnotnull, keys)))
    df, lookup, keys = _salt_join_inputs(df, non_null_lookup, HotKeys.find(df, keys))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (required := math.ceil(2 * lookup_size.bytes / share_bytes)) > num_partitions:
        df = df.repartition(required, *keys)
        lookup = lookup.repartition(required, *keys)
        num_partitions = required
    sizes = lookup.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).agg(
        F.sum(_row_bytes(lookup)).alias("bytes")
    )
    if sizes.filter(F.col("bytes") > share_bytes).isEmpty():
        lookup = lookup.hint("shuffle_hash")
    return df.join(lookup, keys, "left").drop(_SALT)


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Inner join on many-to-many keys whose output may be too large for one task.

    Each side of such a key is split into blocks of about ``tile_rows`` rows, and each pair of blocks is joined
    separately. The partition count is fixed because Spark would otherwise coalesce the small input partitions.
    """

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias(count_col))

    block_counts = count_blocks(left, "_left").join(
        count_blocks(right, "_right"), list(keys)
    )
    skewed_keys = checkpointed(
        block_counts.filter(F.col("_left") * F.col("_right") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    join_keys = [*keys, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def to_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        sized_df = lookup_join(df, skewed_keys, keys, "left").fillna(
            1, [side, other_side]
        )
        blocks = sized_df.withColumn(side, F.pmod(_row_hash(df), F.col(side)))
        return blocks.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        ).repartition(num_partitions, *join_keys)

    return (
        to_blocks(left, "_left", "_right")
        .join(to_blocks(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding a salt column if any key is hot."""
    if not hot_keys:
        return df, lookup, list(hot_keys.keys)
    salted_df = df.withColumn(
        _SALT,
        F.when(hot_keys.is_hot(), F.pmod(_row_hash(df), hot_keys.pieces())).otherwise(
            0
        ),
    )
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )
    return salted_df, replicated_lookup, [*hot_keys.keys, _SALT]


def _row_bytes(df: DataFrame) -> Column:
    return F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random number, is deterministic across task retries.

    The input partition id separates exact duplicates. Floats are excluded because their sums vary in the last
    digits, and maps because Spark does not hash them.
    """
    columns = [
        name
        for name, dtype in df.dtypes
        if not any(token in dtype for token in ("double", "float", "map<"))
    ]
    return F.hash(*columns).cast("long") + F.spark_partition_id()
