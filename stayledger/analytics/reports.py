"""The fourteen standard reports on the fact table.

Reports aggregate events as stored: rows are not deduplicated, a later cancellation does not reverse a
confirmation, and currencies are not converted. See :mod:`stayledger.analytics.lifecycle` for
booking-level metrics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.measures import (
    LEAD_TIME_LIMITS,
    LONGEST_LEAD_TIME_BUCKET,
    booking_date,
    if_confirmed,
    lead_days,
    lead_time_bucket,
    sum_money,
    sum_money_or_zero,
    percent,
    rounded_ratio,
    stay_nights,
)
from stayledger.functions.vocabulary import is_cancelled, is_confirmed


def fact_total_rows(fact: DataFrame) -> DataFrame:
    """Count the events in the fact table."""
    return fact.agg(F.count("*").alias("total_fact_rows"))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Count events by unnormalized status, most frequent first."""
    return (
        fact.groupBy("booking_status")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"))
    )


def confirmed_kpis(fact: DataFrame) -> DataFrame:
    """Return booking count, revenue, average value and average stay for confirmations, each defaulting to 0."""
    zero = F.lit(0.0)
    return fact.filter(is_confirmed()).agg(
        F.count_distinct("booking_id").alias("confirmed_distinct_bookings"),
        sum_money_or_zero("total_amount").alias("confirmed_total_revenue"),
        F.coalesce(F.avg(F.col("total_amount").cast("double")), zero).alias(
            "confirmed_average_booking_value"
        ),
        F.coalesce(F.avg(stay_nights()), zero).alias("confirmed_average_stay_nights"),
    )


def cancel_rate(fact: DataFrame) -> DataFrame:
    """Return the percentage of events that are cancellations."""
    return fact.agg(_percent_cancelled().alias("percent_rows_marked_cancelled"))


def daily_bookings(fact: DataFrame) -> DataFrame:
    """Count confirmed bookings and total events per booking date."""
    return _aggregate_by_day(
        fact,
        _confirmed_bookings(),
        F.count("*").alias("all_rows_in_table_for_that_date"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Return confirmed revenue per booking date."""
    return _aggregate_by_day(
        fact, _confirmed_revenue().alias("confirmed_revenue_for_date")
    )


def aggregate_confirmed_bookings(
    fact: DataFrame, group_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate confirmed bookings, revenue and any extra ``measures`` by ``group_cols``, highest revenue first."""
    return (
        fact.groupBy(*group_cols)
        .agg(
            _confirmed_bookings(),
            _confirmed_revenue().alias("confirmed_total_revenue"),
            *measures
        )
        .orderBy(
            F.desc_nulls_last("confirmed_total_revenue"),
            *map(F.asc_nulls_last, group_cols)
        )
    )


def top_cities(fact: DataFrame, count: int = 15) -> DataFrame:
    """Return the top cities by confirmed revenue. Cities with the same name in different countries are combined."""
    return aggregate_confirmed_bookings(fact, ["city"]).limit(count)


def channel_mix(fact: DataFrame, *measures: Column) -> DataFrame:
    """Return confirmed bookings, revenue and any extra ``measures`` per sales channel."""
    return aggregate_confirmed_bookings(
        fact, ["channel_name", "channel_type"], *measures
    )


def property_mix(fact: DataFrame) -> DataFrame:
    """Return confirmed bookings and revenue per property type and star rating."""
    return aggregate_confirmed_bookings(fact, ["property_type", "star_rating"])


def cancel_rate_by_channel(fact: DataFrame) -> DataFrame:
    """Return the percentage of each channel's events that are cancellations, highest first."""
    return (
        fact.groupBy("channel_name")
        .agg(
            _percent_cancelled().alias("percent_rows_cancelled"),
            F.count("*").alias("row_count_all_statuses"),
        )
        .orderBy(F.desc("percent_rows_cancelled"))
    )


def stay_by_room_type(fact: DataFrame) -> DataFrame:
    """Return the average length of confirmed stays per room type, longest first."""
    return (
        fact.filter(is_confirmed())
        .groupBy("room_type")
        .agg(
            rounded_ratio(F.sum(stay_nights()), F.count(stay_nights())).alias(
                "average_stay_nights"
            ),
            F.count_distinct("booking_id").alias("distinct_booking_count"),
        )
        .orderBy(F.desc_nulls_last("average_stay_nights"))
    )


def lead_time_buckets(fact: DataFrame) -> DataFrame:
    """Count confirmations per lead-time bucket. The bucket for negative lead times sorts last."""
    negative_bucket, *non_negative_buckets = LEAD_TIME_LIMITS
    display_order = F.lit(
        [*non_negative_buckets, LONGEST_LEAD_TIME_BUCKET, negative_bucket]
    )
    return (
        fact.filter(is_confirmed())
        .groupBy(lead_time_bucket(lead_days()).alias("lead_time_bucket"))
        .agg(F.count("*").alias("confirmed_booking_rows"))
        .orderBy(F.array_position(display_order, F.col("lead_time_bucket")))
    )


def payment_share(fact: DataFrame) -> DataFrame:
    """Return each payment method's confirmed revenue and share of the total, highest first."""
    revenue = F.col("confirmed_total_revenue")
    revenue_by_method = (
        fact.filter(is_confirmed())
        .groupBy("payment_method")
        .agg(sum_money("total_amount").alias("confirmed_total_revenue"))
    )
    share = percent(revenue, revenue_by_method.agg(F.sum(revenue)).scalar())
    return revenue_by_method.withColumn("percent_of_confirmed_revenue", share).orderBy(
        revenue.desc_nulls_last()
    )


def booking_lifecycle(fact: DataFrame, count: int = 50) -> DataFrame:
    """Return the first ``count`` events, ordered by booking and time, of bookings with multiple events.

    The result spans at most ``count`` bookings, so only that many ids are broadcast and the
    events themselves are never shuffled.
    """
    event_counts = fact.filter(F.isnotnull("booking_id")).groupBy("booking_id").count()
    first_ids = (
        event_counts.filter(F.col("count") > 1)
        .select("booking_id")
        .orderBy("booking_id")
        .limit(count)
    )
    return (
        fact.join(F.broadcast(first_ids), "booking_id", "left_semi")
        .orderBy(
            *map(
                F.asc_nulls_last,
                ["booking_id", "booking_timestamp", "booking_status", "total_amount"],
            )
        )
        .limit(count)
        .select(
            "booking_id",
            "booking_status",
            booking_date().alias("event_calendar_date"),
            "total_amount",
        )
    )


STANDARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        fact_total_rows,
        status_breakdown,
        confirmed_kpis,
        cancel_rate,
        daily_bookings,
        daily_revenue,
        top_cities,
        channel_mix,
        cancel_rate_by_channel,
        property_mix,
        stay_by_room_type,
        lead_time_buckets,
        payment_share,
        booking_lifecycle,
    )
}


def _confirmed_bookings() -> Column:
    return F.count_distinct(if_confirmed("booking_id")).alias(
        "confirmed_distinct_bookings"
    )


def _confirmed_revenue() -> Column:
    """Sum confirmed amounts. Other events add 0, so this is null only if all rows are confirmed with null amounts."""
    return sum_money(if_confirmed("total_amount").otherwise(0))


def _percent_cancelled() -> Column:
    return percent(F.count_if(is_cancelled()), F.count("*"))


def _aggregate_by_day(fact: DataFrame, *measures: Column) -> DataFrame:
    daily_totals = fact.groupBy(booking_date().alias("booking_calendar_date")).agg(
        *measures
    )
    return daily_totals.orderBy(F.asc_nulls_last("booking_calendar_date"))
