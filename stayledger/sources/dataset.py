"""Access to the directory of Parquet input tables used by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger import schemas
from stayledger.operators.dimensions import Dimensions


@dataclass(frozen=True)
class Dataset:
    """Reads each table from ``<path>/<table>.parquet`` (a file or directory) using its declared schema."""

    spark: SparkSession
    path: str

    def raw_bookings(self) -> DataFrame:
        """Read exported booking events as string columns, including their batch date."""
        return self._read("raw_bookings", schemas.RAW_BOOKINGS)

    def fact(self) -> DataFrame:
        """Read the fact table snapshot from before these exports were loaded."""
        return self._read("daily_bookings_fact", schemas.FACT)

    def quarantine(self) -> DataFrame:
        """Read typed events quarantined by previous loads."""
        return self._read("quarantined_bookings", schemas.TYPED_BOOKINGS)

    def dimensions(self) -> Dimensions:
        """Read the property and sales channel dimensions."""
        return Dimensions(
            self._read("properties_dim", schemas.PROPERTIES),
            self._read("booking_channels_dim", schemas.CHANNELS),
        )

    def booking_lines(self) -> DataFrame:
        """Read unparsed booking CSV exports, one row per line."""
        return self._read("booking_file_lines", schemas.FILE_LINES)

    def property_lines(self) -> DataFrame:
        """Read incoming property dimension files, one row per line."""
        return self._read("property_file_lines", schemas.FILE_LINES)

    def channel_lines(self) -> DataFrame:
        """Read incoming channel dimension files, one row per line."""
        return self._read("channel_file_lines", schemas.FILE_LINES)

    def location(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.path}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))
