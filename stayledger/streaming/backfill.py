"""Replay a stored table through a streaming job to simulate rows arriving over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.session import scratch_path
from stayledger.sources.folders import glob_paths, move_folder
from stayledger.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def backfill(
    job: StreamJob, df: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Split ``df`` into deliveries, run ``job`` on each in sequence, and return its result.

    The job stops after each delivery and resumes from its checkpoint. Rows are assigned round-robin in a single
    write, so deliveries are balanced regardless of skew, and related rows arrive separately and out of order.
    """
    spark = job.spark
    path = scratch_path(job.spark, "deliveries")
    delivery_id = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries)).alias(
        "delivery"
    )
    df.select(*job.input_schema.names, delivery_id).write.partitionBy(
        "delivery"
    ).parquet(f"{path}/waiting")
    for index, delivery_path in enumerate(
        glob_paths(spark, path, "waiting/delivery=*")
    ):
        move_folder(spark, delivery_path, f"{path}/arrived/{index}")
        job.catch_up(job.arrivals_in(f"{path}/arrived"))
    return job.result()
