"""Measures and calendar attributes of fact rows, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.vocabulary import is_confirmed
from stayledger.schemas import MONEY_TOTAL

# Lead-time buckets in ascending order, each mapped to its inclusive upper bound in days.
LEAD_TIME_LIMITS = {
    "checkin_before_booking_date": -1,
    "0_to_7_days": 7,
    "8_to_30_days": 30,
    "31_to_90_days": 90,
}
LONGEST_LEAD_TIME_BUCKET = "over_90_days"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def if_confirmed(column: str) -> Column:
    """Return the column's value for confirmed rows and null otherwise, for conditional aggregation."""
    return F.when(is_confirmed(), F.col(column))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half away from zero to two decimals, or null if ``denominator`` is 0.

    Integer division keeps the third decimal exact, which avoids double rounding.
    """
    thousandths = F.call_function(
        "div", numerator.cast("decimal(32,2)") * 1000, F.nullif(denominator, F.lit(0))
    )
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to two decimals, or null if ``denominator`` is 0."""
    return rounded_ratio(numerator.cast("decimal(28,2)") * 100, denominator)


def booking_date() -> Column:
    """Return the calendar date of the event."""
    return F.col("booking_timestamp").cast("date")


def booking_month() -> Column:
    """Return the event date truncated to the first day of the month."""
    return F.trunc(booking_date(), "month")


def location_key() -> Column:
    """Return a null-safe join key of country and city. The struct is never null and its null fields compare equal."""
    return F.struct("country", "city")


def stay_nights() -> Column:
    """Return the nights between check-in and check-out; zero or negative if check-out is not after check-in."""
    return F.date_diff("check_out_date", "check_in_date")


def room_nights() -> Column:
    """Return rooms times nights, the billable quantity of a stay."""
    return stay_nights().cast("long") * F.col("num_rooms")


def is_priced_stay() -> Column:
    """Return whether amount, rooms and nights are all positive, as required to compute a nightly rate."""
    return (F.col("total_amount") > 0) & (F.col("num_rooms") > 0) & (stay_nights() > 0)


def lead_days() -> Column:
    """Return the number of days from the event date to check-in."""
    return F.date_diff("check_in_date", booking_date())


def lead_time_bucket(days: Column) -> Column:
    """Return the first bucket whose upper bound is at least ``days``. Null lead times fall in the longest bucket."""
    bucket_cases = [
        F.when(days <= limit, bucket) for bucket, limit in LEAD_TIME_LIMITS.items()
    ]
    return F.coalesce(*bucket_cases, F.lit(LONGEST_LEAD_TIME_BUCKET))


def wall_clock_hour_index(timestamp: Column) -> Column:
    """Return the number of whole wall-clock hours since the epoch, unaffected by daylight saving time."""
    since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(since_epoch.cast("long") / 3600)
