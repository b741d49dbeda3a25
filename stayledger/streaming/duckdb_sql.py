"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from stayledger.analytics.duckdb_sql import CONFIRMED_BOOKINGS
from stayledger.operators.duckdb_sql import (
    CANCELLED,
    CONFIRMED,
    EVENT_COLUMNS,
    VALIDATED_RAW_CTES,
    latest_per_booking_query,
    loaded_cte,
    money_total,
    percent,
)

INCREMENTAL_LOAD = f"WITH {loaded_cte('raw_bookings')} FROM loaded"

STREAM_DROP_RESENT = f"SELECT DISTINCT {EVENT_COLUMNS} FROM raw_bookings"

STREAM_QUALITY_MONITOR = f"""
WITH {VALIDATED_RAW_CTES}
SELECT batch_date, channel_id, count(*) AS total_rows, sum(entries)::BIGINT AS bad_entries,
    bad_entries / total_rows AS bad_ratio, 20 * bad_entries > total_rows AS over_threshold
FROM judged GROUP BY batch_date, channel_id"""

STREAM_CURRENT_BOOKINGS = latest_per_booking_query(
    "(SELECT *, count(*) OVER (PARTITION BY booking_id) AS event_rows FROM daily_bookings_fact)"
)

STREAM_DAILY_KPIS = f"""
SELECT booking_timestamp::DATE AS booking_calendar_date, channel_name, count(*) AS all_rows,
    count(*) FILTER ({CANCELLED}) AS cancelled_rows, {CONFIRMED_BOOKINGS},
    {money_total(f"sum(total_amount) FILTER ({CONFIRMED})")} AS confirmed_revenue
FROM daily_bookings_fact GROUP BY ALL"""

STREAM_CANCELLATION_WINDOWS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, booking_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM daily_bookings_fact WHERE booking_timestamp NOTNULL)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, channel_name, count(*) AS all_rows,
    count(*) FILTER ({CANCELLED}) AS cancelled_rows, {percent("cancelled_rows", "all_rows")} AS percent_cancelled
FROM windowed GROUP BY window_start, channel_name"""

STREAM_QUICK_CANCELLATIONS = f"""
SELECT DISTINCT *, (epoch_us(cancelled_at) - epoch_us(confirmed_at)) // 1000000 AS seconds_between
FROM (SELECT booking_id, booking_timestamp AS confirmed_at FROM daily_bookings_fact WHERE {CONFIRMED})
JOIN (SELECT booking_id, booking_timestamp AS cancelled_at FROM daily_bookings_fact WHERE {CANCELLED})
    USING (booking_id)
WHERE cancelled_at BETWEEN confirmed_at AND confirmed_at + INTERVAL 24 HOUR"""
