"""The star schema's two dimension tables and their lookup joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import (
    TableSize,
    get_broadcast_threshold,
    lookup_join,
    estimate_size,
    streamed_left_join,
)
from stayledger.session import checkpointed

# Size of one key and its count in a broadcast hash table.
_BYTES_PER_KEY = 48


@dataclass(frozen=True)
class Dimension:
    """A dimension table as stored. It may have null or duplicate keys and may be too large to broadcast."""

    name: str
    key: str
    rows: DataFrame

    def count_matches(self, bookings: DataFrame, count_col: str) -> DataFrame:
        """Add the number of matching dimension rows as ``count_col`` (0 if unmatched), preserving the row count.

        This rarely shuffles the bookings. The key counts can be broadcast even when the full dimension is far too
        large. If they are also too large, the few ids without exactly one match can usually still be broadcast.
        """
        key_counts = self.rows.groupBy(self.key).agg(F.count("*").alias(count_col))
        if self._size.rows * _BYTES_PER_KEY <= get_broadcast_threshold(
            self.rows.sparkSession
        ):
            return lookup_join(
                bookings, key_counts, [self.key], "left", small=True
            ).fillna(0, [count_col])
        used_ids = (
            bookings.select(self.key)
            .distinct()
            .join(key_counts, self.key, "left")
            .fillna(0, [count_col])
        )
        joined_df = lookup_join(
            bookings,
            checkpointed(used_ids.filter(F.col(count_col) != 1)),
            [self.key],
            "left",
        )
        return joined_df.withColumn(
            count_col, F.coalesce(count_col, F.isnotnull(self.key).cast("long"))
        )

    def add_members(self, bookings: DataFrame, flag_col: str) -> DataFrame:
        """Left join the dimension to ``bookings``, setting ``flag_col`` to 1 for each match and 0 if unmatched."""
        dimension_df = self.rows.withColumn(flag_col, F.lit(1))
        if self._size.bytes <= get_broadcast_threshold(self.rows.sparkSession):
            return lookup_join(
                bookings, dimension_df, [self.key], "left", small=True
            ).fillna(0, [flag_col])
        return streamed_left_join(
            bookings, dimension_df, [self.key], self._size
        ).fillna(0, [flag_col])

    @cached_property
    def _size(self) -> TableSize:
        return estimate_size(self.rows)


class Dimensions:
    """The property and sales channel dimensions that a job uses for validation and enrichment."""

    def __init__(self, properties: DataFrame, channels: DataFrame) -> None:
        self.properties = Dimension("properties_dim", "property_id", properties)
        self.channels = Dimension("booking_channels_dim", "channel_id", channels)

    def __iter__(self) -> Iterator[Dimension]:
        return iter((self.properties, self.channels))
