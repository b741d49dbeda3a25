"""Table definitions and directory layout of a booking warehouse."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger import schemas
from stayledger.functions.measures import booking_date, booking_month
from stayledger.operators.calendar import (
    Days,
    is_in_dates_sql,
    is_in_dates,
    to_month_starts,
)
from stayledger.operators.dimensions import Dimensions
from stayledger.schemas import BIGINT, DATE, DOUBLE, FACT, INT, TEXT, build_schema
from stayledger.session import scratch_path
from stayledger.sources.table import CSV, STREAMED_PARQUET, Commit, Table

LEDGER = build_schema(
    load_id=TEXT,
    total_rows=BIGINT,
    bad_entries=BIGINT,
    accepted_rows=BIGINT,
    enriched_rows=BIGINT,
    bad_ratio=DOUBLE,
    threshold=DOUBLE,
    outcome=TEXT,
    loaded_rows=BIGINT,
    attempts=INT,
    error=TEXT,
    message=TEXT,
    entry=BIGINT,
)
LOAD_FILES = build_schema(file=TEXT, batch_date=TEXT, delivery=INT, load_id=TEXT)

# The load_id of rows that were imported from elsewhere or rewritten by a repair.
NO_LOAD_ID = "none"


class Warehouse:
    """A star schema with a quarantine table, a load ledger and a table of each load's source files.

    Fact and quarantine rows include a ``load_id`` for lineage. The fact table is partitioned by booking
    month, so jobs that process only a few dates can prune the rest of the history.
    """

    def __init__(
        self, spark: SparkSession, root: str, quarantine_path: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.properties = self.table("properties_dim", schemas.PROPERTIES)
        self.channels = self.table("booking_channels_dim", schemas.CHANNELS)
        self.rejected_lines = self.table(
            "rejected_dimension_lines", build_schema(*schemas.FILE_LINES, reason=TEXT)
        )
        fact_schema = build_schema(*FACT, load_id=TEXT, booking_month=DATE)
        self.fact = Table(
            spark,
            f"{root}/daily_bookings_fact",
            fact_schema,
            ("booking_month",),
            STREAMED_PARQUET,
        )
        self.archive = replace(
            self.fact, path=f"{root}/daily_bookings_archive", follows=self.fact
        )
        self.ledger = self.table("load_ledger", LEDGER)
        self.load_files = self.table("load_files", LOAD_FILES)
        quarantine_schema = build_schema(*schemas.TYPED_BOOKINGS, load_id=TEXT)
        self.quarantine = Table(
            spark,
            quarantine_path or f"{root}/quarantine",
            quarantine_schema,
            file_format=CSV,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return the Parquet table ``name`` in this warehouse."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name, df.schema, *partition_by)
        return table.read([table.replace(df)])

    def dimensions(self) -> Dimensions:
        """Read the current snapshots of both dimension tables."""
        return Dimensions(self.properties.read(), self.channels.read())

    def read_fact(self, days: Days | None = None) -> DataFrame:
        """Read the live fact table, optionally filtering to rows booked on ``days`` and pruning other months."""
        df = self.fact.read()
        if days is not None:
            pruned_df = df.filter(is_in_dates("booking_month", to_month_starts(days)))
            df = pruned_df.withColumn("day", booking_date()).filter(
                is_in_dates("day", days)
            )
        return df.select(FACT.names)

    def append_fact(
        self, df: DataFrame, label: str = "rows", load_ids: Collection[str] = ()
    ) -> Commit:
        """Append ``df`` to the fact table, creating it if missing. Each row may have one of ``load_ids``."""
        return self.fact.append(_to_storage_layout(df), label, tags=load_ids)

    def replace_fact(self, df: DataFrame, label: str = "rows") -> Commit:
        """Overwrite the live fact table with ``df``. The ``load_id`` column is optional."""
        return self.fact.replace(_to_storage_layout(df), label)

    def replace_months(
        self, df: DataFrame, months: Days, label: str, load_ids: Collection[str] = ()
    ) -> Commit:
        """Overwrite the live fact partitions for ``months`` with ``df``. Other partitions are not rewritten."""
        return self.fact.replace(
            _to_storage_layout(df),
            label,
            where=is_in_dates_sql("booking_month", months),
            tags=load_ids,
        )


def with_load_id(df: DataFrame) -> DataFrame:
    """Add a ``load_id`` column set to ``NO_LOAD_ID``, unless ``df`` already has one."""
    return (
        df if "load_id" in df.columns else df.withColumn("load_id", F.lit(NO_LOAD_ID))
    )


def _to_storage_layout(df: DataFrame) -> DataFrame:
    """Add ``booking_month`` and ``load_id`` if missing.

    Rows read from the table keep their ``booking_month``, which preserves any sort order that starts with it.
    """
    return with_load_id(
        df
        if "booking_month" in df.columns
        else df.withColumn("booking_month", booking_month())
    )
