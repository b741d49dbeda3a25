"""Entry points that run the data quality reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.cleaning import cast_bookings
from stayledger.session import scratch_path
from stayledger.sources.dataset import Dataset


def typed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events with a normalized status and typed columns. Unparseable values become null."""
    return cast_bookings(Dataset(spark, data_dir).raw_bookings())
