"""Utilities to repartition Parquet input with few row groups, such as a single daily file, and to stage DataFrames."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.session import checkpointed
from stayledger.sources.folders import literal_path, temporary_folder
from stayledger.sources.table import STREAMED_PARQUET

# A shuffle is only worth its cost if it shrinks the largest partition by at least this factor.
_MIN_PARALLELISM_GAIN = 3
_MIN_ROWS_PER_TASK = 20_000


def repartition_small_scan(scan_df: DataFrame, *, reused: bool = False) -> DataFrame:
    """Repartition a Parquet scan across all cores if few tasks would read it; return large input unchanged.

    Rows are assigned in contiguous chunks. This balances partitions regardless of key skew, is deterministic on
    task retry, and preserves date locality so that a partitioned write still produces few files. Set ``reused``
    to checkpoint the repartitioned result, so that multiple passes shuffle only once.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() > cores:
        return scan_df
    partition_counts_df = scan_df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = (
        partition_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    chunk_size = max(math.ceil(total_rows / cores), _MIN_ROWS_PER_TASK)
    if max_partition_rows < _MIN_PARALLELISM_GAIN * chunk_size:
        return scan_df
    chunk_id = F.floor(F.col("_metadata.row_index") / chunk_size) + F.hash(
        "_metadata.file_path"
    )
    assigned_df = scan_df.withColumn(
        "_core", F.pmod(chunk_id, F.lit(cores)).cast("int")
    )
    repartitioned_df = assigned_df.repartitionById(cores, "_core").drop("_core")
    return checkpointed(repartitioned_df) if reused else repartitioned_df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet files on shared storage for the duration of the ``with`` block.

    Each task buffers at most one compressed row group. Unlike in a checkpoint, nulls and repeated values take
    almost no space.
    """
    spark = df.sparkSession
    with temporary_folder(spark) as staging_dir:
        df.write.mode("append").options(**STREAMED_PARQUET.write_options).parquet(
            staging_dir
        )
        yield spark.read.schema(df.schema).parquet(literal_path(staging_dir))
