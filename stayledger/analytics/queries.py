"""Entry points that run the fact table reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import reports
from stayledger.sources.dataset import Dataset
from stayledger.sources.warehouse import Warehouse


def fact_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in the fact table."""
    return reports.fact_total_rows(Dataset(spark, data_dir).fact())


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by unnormalized status."""
    return reports.status_breakdown(Dataset(spark, data_dir).fact())


def confirmed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for confirmed bookings."""
    return reports.confirmed_kpis(Dataset(spark, data_dir).fact())


def cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of events that are cancellations."""
    return reports.cancel_rate(Dataset(spark, data_dir).fact())


def daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed bookings and total events per booking date."""
    return reports.daily_bookings(Dataset(spark, data_dir).fact())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed revenue per booking date."""
    return reports.daily_revenue(Dataset(spark, data_dir).fact())


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by confirmed revenue."""
    return reports.top_cities(Dataset(spark, data_dir).fact())


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed bookings and revenue per sales channel."""
    return reports.channel_mix(Dataset(spark, data_dir).fact())


def cancel_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each channel's events that are cancellations."""
    return reports.cancel_rate_by_channel(Dataset(spark, data_dir).fact())


def property_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed bookings and revenue per property type and star rating."""
    return reports.property_mix(Dataset(spark, data_dir).fact())


def stay_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average length of confirmed stays per room type."""
    return reports.stay_by_room_type(Dataset(spark, data_dir).fact())


def lead_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmations per lead-time bucket."""
    return reports.lead_time_buckets(Dataset(spark, data_dir).fact())


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of confirmed revenue."""
    return reports.payment_share(Dataset(spark, data_dir).fact())


def booking_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 events, ordered by booking and time, of bookings with multiple events."""
    return reports.booking_lifecycle(Dataset(spark, data_dir).fact())
