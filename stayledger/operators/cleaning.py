"""Cast raw exported strings to typed booking events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.casts import parse_as_type
from stayledger.functions.vocabulary import standard_status
from stayledger.schemas import EXPORT_COLUMNS, TYPED_BOOKINGS


def cast_raw_column(name: str) -> Column:
    """Return the expression the load uses to parse a raw export column."""
    raw_col = F.col(name)
    return (
        standard_status(raw_col)
        if name == "status"
        else parse_as_type(raw_col, TYPED_BOOKINGS[name].dataType)
    )


def cast_bookings(raw_df: DataFrame) -> DataFrame:
    """Standardise the status and cast booking columns, with null for unparseable values. Other columns pass through."""
    return raw_df.withColumns(
        {
            name: cast_raw_column(name)
            for name in TYPED_BOOKINGS.names
            if name in raw_df.columns
        }
    )


def event_digest() -> Column:
    """Return a 32-byte hash of a raw event's exact text, independent of its batch.

    JSON distinguishes nulls from empty strings and preserves field boundaries, and SHA-256 has no known
    collision, so equal digests mean equal events.
    """
    return F.unhex(F.sha2(F.to_json(F.array(EXPORT_COLUMNS)), 256))
