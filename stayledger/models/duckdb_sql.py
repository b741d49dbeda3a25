"""DuckDB reference queries for the models' input rows and ground truth, used by the tests."""

from stayledger.operators.duckdb_sql import CONFIRMED, OUTCOME_CTES, money_total

_SPLIT = "if(booking_timestamp < TIMESTAMP '2024-11-01', 'train', 'test') AS data_split"

CANCELLATION_LABELS = f"""
WITH {OUTCOME_CTES}
SELECT booking_id, {_SPLIT}, cancelled_at NOTNULL AS was_cancelled,
    coalesce(check_in_date - booking_timestamp::DATE, 0) AS lead_days
FROM outcomes"""

PRICED_STAYS = f"""
WITH {OUTCOME_CTES}
SELECT booking_id, {_SPLIT}, total_amount, (check_out_date - check_in_date) * num_rooms AS room_nights
FROM first_confirmations WHERE total_amount > 0 AND num_rooms > 0 AND check_out_date > check_in_date"""

DAILY_VOLUMES = f"""
SELECT channel_name, booking_timestamp::DATE AS booking_date, count(DISTINCT booking_id) AS volume
FROM daily_bookings_fact WHERE {CONFIRMED} AND booking_id NOTNULL AND booking_timestamp NOTNULL GROUP BY ALL"""

GUEST_PROFILES = f"""
WITH {OUTCOME_CTES}
SELECT guest_id, (max(max(booking_timestamp)) OVER ())::DATE - max(booking_timestamp)::DATE AS recency_days,
    count(*) AS bookings, {money_total("sum(total_amount)")} AS spend
FROM first_confirmations WHERE guest_id NOTNULL GROUP BY guest_id"""
