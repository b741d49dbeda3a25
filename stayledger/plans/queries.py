"""Entry points that run the batch jobs on a directory of tables.

Each job writes to a new warehouse in the session's shared directory and returns the results read back
from it. The input tables are never modified.
"""

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import cli
from stayledger.analytics.reports import channel_mix
from stayledger.operators.comparison import count_unchanged
from stayledger.operators.dimensions import Dimension
from stayledger.plans import maintenance
from stayledger.plans.ledger import (
    LOADED,
    LoadHaltedError,
    get_finished_loads,
    read_latest_outcomes,
)
from stayledger.schemas import EXPORT_COLUMNS
from stayledger.session import checkpointed, run_concurrently, scratch_path
from stayledger.sources.dataset import Dataset
from stayledger.sources.parquet import repartition_small_scan
from stayledger.sources.table import Table
from stayledger.sources.warehouse import NO_LOAD_ID, Warehouse

log = logging.getLogger(__name__)

STRICT_THRESHOLD = 0.01
ARCHIVE_CUTOFF = datetime(2024, 7, 1)
RECENT_CUTOFF = datetime(2025, 2, 1)

_RELOAD_METRICS = ("outcome", "quarantine", "fact_rows")
_MONTHLY_METRICS_SQL = """
    SELECT :stage AS stage, trunc(CAST(booking_timestamp AS DATE), 'month') AS booking_month,
        count(*) AS row_count, count(DISTINCT booking_id) AS distinct_bookings,
        CAST(coalesce(sum(total_amount) FILTER (WHERE upper(trim(booking_status)) = 'CONFIRMED'), 0) AS DECIMAL(38, 2))
            AS confirmed_revenue
    FROM IDENTIFIER(:history) GROUP BY booking_month"""


def fact_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events from before July 2024 and summarise both tiers by month."""
    _, warehouse = _create_warehouse_with_fact(spark, data_dir)
    maintenance.archive_before(warehouse, ARCHIVE_CUTOFF)
    return maintenance.tier_summary(maintenance.read_full_history(warehouse))


def fact_partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as sorted files partitioned by booking date, and read it back."""
    return maintenance.store_by_date(
        Dataset(spark, data_dir).fact(), Warehouse.scratch(spark)
    )


def fact_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table without exact duplicates, and read it back with each row's occurrence count."""
    deduplicated_df, _ = maintenance.remove_duplicates(
        Dataset(spark, data_dir).fact(), Warehouse.scratch(spark)
    )
    return deduplicated_df


def _batch_date() -> Column:
    return F.col("load_id").alias("batch_date")


def _create_warehouse_with_fact(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Warehouse]:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.append_fact(repartition_small_scan(dataset.fact()))
    return dataset, warehouse
