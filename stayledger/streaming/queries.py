"""Entry points for running the streaming jobs on a directory of tables.

Each one streams a full table in several deliveries, stopping and resuming between them, and returns the
result it wrote to the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stayledger.session import scratch_path
from stayledger.sources.dataset import Dataset
from stayledger.sources.parquet import repartition_small_scan
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming.backfill import backfill
