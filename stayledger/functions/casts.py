"""Parse exported strings into numbers, dates and timestamps.

Malformed values become null and never fail a job, regardless of the session's ANSI mode, time
zone or parser policy. A regex validates the format and ``try_cast`` checks the range, which is
several times cheaper than a format-string parser and avoids a JVM exception per malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_SIGNED_DIGITS = r"^[+-]?\d++\z"
_NUMBER = r"[+-]?+(?=\.?\d)\d*+\.?+\d*+"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_strict_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer consisting only of an optional sign and digits."""
    return F.when(text.rlike(_SIGNED_DIGITS), text).try_cast(data_type)


def parse_lenient_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer, allowing padding and truncating any fraction: ``' 3.7'`` is 3, ``'1e3'`` is null."""
    has_integer_part = text.rlike(r"^\s*+[+-]?+\d++\.?+\d*+\s*+\z")
    is_fraction_only = text.rlike(r"^\s*+[+-]?+\.\d++\s*+\z")
    return (
        F.when(has_integer_part, F.substring_index(text, ".", 1))
        .when(is_fraction_only, "0")
        .try_cast(data_type)
    )


def parse_lenient_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, allowing padding and scientific notation, and round half away from zero.

    Rescaling ``1e-99999999`` digit by digit would stall a task. Exponents whose magnitude exceeds the string length
    plus the target precision short-circuit to zero or null (overflow); all other values are cast exactly.
    """
    is_plain_number = text.rlike(rf"^\s*+{_NUMBER}\s*+\z")
    exponent = F.regexp_extract(
        text, rf"^\s*+{_NUMBER}[eE]([+-]?\d++)\s*+\z", 1
    ).try_cast("double")
    max_exponent = F.length(text) + data_type.precision
    is_zero = (exponent < -max_exponent) | exponent.isNotNull() & text.rlike(
        "^[^1-9]*[eE]"
    )
    sanitized_text = (
        F.when(is_plain_number, text)
        .when(is_zero, "0")
        .when(exponent <= max_exponent, text)
    )
    return sanitized_text.try_cast(data_type)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text).try_cast("date")


def compact_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyyMMdd``, the batch date format."""
    return parse_strict_date(
        F.when(
            F.length(text) == 8,
            F.regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
        )
    )


def parse_strict_timestamp_ntz(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, without a time zone."""
    return F.when(text.rlike(rf"^{_DATE} \d\d:\d\d:\d\d\z"), text).try_cast(
        "timestamp_ntz"
    )


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a booking export value as ``data_type``, returning null if it is invalid."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_lenient_integer(text, data_type)
        case DecimalType():
            return parse_lenient_decimal(text, data_type)
        case DateType():
            return parse_strict_date(text)
        case TimestampNTZType():
            return parse_strict_timestamp_ntz(text)
    raise TypeError(f"Exports hold no values of type {data_type.simpleString()}.")
