"""Helpers for collecting dates, building date filters and filling gaps in daily series."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# None represents a null date.
Days = Collection[date | None]


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date | None]:
    """Collect distinct dates for partition pruning. The result size is bounded by the date range, not the row count."""
    return {value for (value,) in df.select(date_col).distinct().collect()}


def to_month_starts(dates: Days) -> set[date | None]:
    """Truncate each date to the first day of its month, preserving None."""
    return {day and day.replace(day=1) for day in dates}


def include_adjacent_days(dates: Collection[date]) -> set[date]:
    """Return ``dates`` plus the day before and after each, within the supported date range."""
    ordinals = {day.toordinal() + offset for day in dates for offset in (-1, 0, 1)}
    return {
        date.fromordinal(n)
        for n in ordinals
        if date.min.toordinal() <= n <= date.max.toordinal()
    }


def is_in_dates(column: str, dates: Days) -> Column:
    """Return a predicate that checks whether a date column is in ``dates``. It never evaluates to null."""
    return F.expr(is_in_dates_sql(column, dates))


def is_in_dates_sql(column: str, dates: Days) -> str:
    """Return :func:`is_in_dates` as SQL, which can be stored and passes years of dates to the JVM in one call."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    in_clause = f"{column} IN ({literals})" if literals else "FALSE"
    return (
        f"({column} IS NULL OR {in_clause})"
        if None in dates
        else f"({column} IS NOT NULL AND {in_clause})"
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of ``date_col``."""
    bounds = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return bounds.select(F.explode(F.sequence("first_day", "last_day")).alias(date_col))


def fill_missing_dates(
    daily_df: DataFrame, key: str, measure: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per ``key`` and ``booking_date`` in the inclusive range, filling gaps in ``measure`` with 0."""
    bounds = (
        daily_df.select(key)
        .distinct()
        .withColumns({"first_day": start_date, "last_day": end_date})
    )
    date_spine = bounds.select(
        key, F.explode(F.sequence("first_day", "last_day")).alias("booking_date")
    )
    in_range_df = daily_df.filter(F.col("booking_date").between(start_date, end_date))
    padded_df = in_range_df.unionByName(date_spine.withColumn(measure, F.lit(0)))
    return padded_df.groupBy(key, "booking_date").agg(F.sum(measure).alias(measure))
