"""DuckDB reference queries that compute the expected results for the analytics tests."""

from stayledger.operators.duckdb_sql import (
    BOOKING_MONTH,
    CANCELLED,
    CONFIRMED,
    NORMALIZED_FACT_STATUS,
    LATEST_FIRST,
    OUTCOME_CTES,
    ACTIVE,
    latest_per_booking_query,
    money_total,
    percent,
    ratio,
)

_FACT = "daily_bookings_fact"
_CONFIRMATIONS = f"""(
    SELECT *, booking_timestamp::DATE AS booking_date, check_out_date - check_in_date AS nights
    FROM {_FACT} WHERE {CONFIRMED})"""
_ACTIVE_BOOKINGS = f"(SELECT *, check_out_date - check_in_date AS nights FROM ({latest_per_booking_query(_FACT)}) WHERE {ACTIVE})"
_REVENUE = money_total("sum(total_amount)")
_CONFIRMED_REVENUE = f"sum(if({CONFIRMED}, total_amount, 0))::DECIMAL(38, 2)"
_PERCENT_CANCELLED = percent(f"count(*) FILTER ({CANCELLED})", "count(*)")
_LEAD_DAYS = "check_in_date - booking_timestamp::DATE"
_LEAD_TIME_BUCKET = f"""
    CASE WHEN {_LEAD_DAYS} < 0 THEN 'checkin_before_booking_date'
        WHEN {_LEAD_DAYS} <= 7 THEN '0_to_7_days'
        WHEN {_LEAD_DAYS} <= 30 THEN '8_to_30_days'
        WHEN {_LEAD_DAYS} <= 90 THEN '31_to_90_days'
        ELSE 'over_90_days' END AS lead_time_bucket"""
_STATUS_EVENTS = f"""
events AS (
    SELECT DISTINCT booking_id, booking_timestamp AS moment, if({CANCELLED}, 'CANCELLED', {NORMALIZED_FACT_STATUS}) AS status
    FROM {_FACT} WHERE booking_id NOTNULL AND booking_timestamp NOTNULL AND booking_status NOTNULL),
steps AS (
    SELECT *, lag(status) OVER w AS status_before, lag(moment) OVER w AS moment_before, row_number() OVER w AS step
    FROM events WINDOW w AS (
        PARTITION BY booking_id
        ORDER BY moment, list_position(['CONFIRMED', 'MODIFIED', 'CANCELLED', 'NO_SHOW'], status), status))"""

CONFIRMED_BOOKINGS = (
    f"count(DISTINCT booking_id) FILTER ({CONFIRMED}) AS confirmed_distinct_bookings"
)
CONFIRMED_MEASURES = (
    f"{CONFIRMED_BOOKINGS}, {_CONFIRMED_REVENUE} AS confirmed_total_revenue"
)


def _build_mix_query(group_cols: str) -> str:
    return f"""SELECT {group_cols}, {CONFIRMED_MEASURES} FROM {_FACT}
    GROUP BY ALL ORDER BY confirmed_total_revenue DESC, {group_cols}"""


def _build_daily_query(measures: str) -> str:
    return f"SELECT booking_timestamp::DATE AS booking_calendar_date, {measures} FROM {_FACT} GROUP BY 1 ORDER BY 1"


def _build_concentration_query(attribute: str) -> str:
    return f"""
    WITH totals AS (SELECT {attribute}, {_REVENUE} AS revenue FROM {_CONFIRMATIONS} GROUP BY ALL)
    SELECT {attribute}, revenue AS confirmed_total_revenue, (row_number() OVER w)::INTEGER AS revenue_rank,
        {percent("revenue", "sum(revenue) OVER ()")} AS percent_of_confirmed_revenue,
        {percent("sum(revenue) OVER w", "sum(revenue) OVER ()")} AS cumulative_percent
    FROM totals WINDOW w AS (ORDER BY revenue DESC, {attribute})"""


FACT_TOTAL_ROWS = f"SELECT count(*) AS total_fact_rows FROM {_FACT}"

STATUS_BREAKDOWN = f"SELECT booking_status, count(*) AS row_count FROM {_FACT} GROUP BY ALL ORDER BY 2 DESC"

CONFIRMED_KPIS = f"""
SELECT {CONFIRMED_BOOKINGS}, {_REVENUE} AS confirmed_total_revenue,
    coalesce(avg(total_amount), 0) AS confirmed_average_booking_value,
    coalesce(avg(nights), 0) AS confirmed_average_stay_nights
FROM {_CONFIRMATIONS}"""

CANCEL_RATE = (
    f"SELECT {_PERCENT_CANCELLED} AS percent_rows_marked_cancelled FROM {_FACT}"
)

DAILY_BOOKINGS = _build_daily_query(
    f"{CONFIRMED_BOOKINGS}, count(*) AS all_rows_in_table_for_that_date"
)

DAILY_REVENUE = _build_daily_query(
    f"{_CONFIRMED_REVENUE} AS confirmed_revenue_for_date"
)

TOP_CITIES = _build_mix_query("city") + " LIMIT 15"

CHANNEL_MIX = _build_mix_query("channel_name, channel_type")

PROPERTY_MIX = _build_mix_query("property_type, star_rating")

CANCEL_RATE_BY_CHANNEL = f"""
SELECT channel_name, {_PERCENT_CANCELLED} AS percent_rows_cancelled, count(*) AS row_count_all_statuses
FROM {_FACT} GROUP BY channel_name ORDER BY 2 DESC"""

STAY_BY_ROOM_TYPE = f"""
SELECT room_type, {ratio("sum(nights)", "count(nights)")} AS average_stay_nights,
    count(DISTINCT booking_id) AS distinct_booking_count
FROM {_CONFIRMATIONS} GROUP BY room_type ORDER BY 2 DESC"""

LEAD_TIME_BUCKETS = f"""
SELECT {_LEAD_TIME_BUCKET}, count(*) AS confirmed_booking_rows
FROM {_CONFIRMATIONS} GROUP BY lead_time_bucket
ORDER BY lead_time_bucket = 'checkin_before_booking_date', min({_LEAD_DAYS})"""

PAYMENT_SHARE = f"""
SELECT payment_method, revenue AS confirmed_total_revenue,
    {percent("revenue", "sum(revenue) OVER ()")} AS percent_of_confirmed_revenue
FROM (SELECT payment_method, sum(total_amount) AS revenue FROM {_CONFIRMATIONS} GROUP BY ALL) ORDER BY 2 DESC"""

BOOKING_LIFECYCLE = f"""
SELECT booking_id, booking_status, booking_timestamp::DATE AS event_calendar_date, total_amount
FROM {_FACT} QUALIFY count(booking_id) OVER (PARTITION BY booking_id) > 1
ORDER BY booking_id, booking_timestamp, booking_status, total_amount LIMIT 50"""

STANDARD_REPORTS = {
    "fact_total_rows": FACT_TOTAL_ROWS,
    "status_breakdown": STATUS_BREAKDOWN,
    "confirmed_kpis": CONFIRMED_KPIS,
    "cancel_rate": CANCEL_RATE,
    "daily_bookings": DAILY_BOOKINGS,
    "daily_revenue": DAILY_REVENUE,
    "top_cities": TOP_CITIES,
    "channel_mix": CHANNEL_MIX,
    "cancel_rate_by_channel": CANCEL_RATE_BY_CHANNEL,
    "property_mix": PROPERTY_MIX,
    "stay_by_room_type": STAY_BY_ROOM_TYPE,
    "lead_time_buckets": LEAD_TIME_BUCKETS,
    "payment_share": PAYMENT_SHARE,
    "booking_lifecycle": BOOKING_LIFECYCLE,
}

CHAIN_CONCENTRATION = _build_concentration_query("chain_name")

CITY_CONCENTRATION = _build_concentration_query("city")

STAY_LENGTH_DISTRIBUTION = f"""
SELECT nights::INTEGER AS stay_nights, count(*) AS booking_rows,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percent_of_rows
FROM {_CONFIRMATIONS} GROUP BY nights"""

DASHBOARD_CUBE = f"""
SELECT grouping(booking_month, country, channel_name)::INTEGER AS rolled_up, booking_month, country, channel_name,
    count(*) AS all_rows, count(*) FILTER ({CANCELLED}) AS cancelled_rows, {CONFIRMED_BOOKINGS},
    {money_total(f"sum(total_amount) FILTER ({CONFIRMED})")} AS confirmed_total_revenue
FROM (SELECT *, {BOOKING_MONTH} AS booking_month FROM {_FACT})
GROUP BY CUBE (booking_month, country, channel_name) HAVING count(*) > 0"""

REVENUE_TREND = f"""
WITH daily AS (
    SELECT channel_name, booking_date AS day, sum(total_amount) AS amount
    FROM {_CONFIRMATIONS} WHERE booking_date NOTNULL GROUP BY ALL),
calendar AS (
    SELECT channel_name, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE AS today
    FROM (SELECT DISTINCT channel_name FROM daily)),
sums AS (
    SELECT c.channel_name, today AS booking_date, {money_total("sum(amount) FILTER (day = today)")} AS revenue,
        {money_total("sum(amount) FILTER (today - day < 7)")} AS revenue_7_days,
        {money_total("sum(amount) FILTER (day >= date_trunc('month', today))")} AS month_to_date,
        {money_total("sum(amount) FILTER (today - day BETWEEN 7 AND 13)")} AS week_before
    FROM calendar c
    LEFT JOIN daily d ON d.channel_name IS NOT DISTINCT FROM c.channel_name AND day BETWEEN today - 31 AND today
    GROUP BY ALL)
SELECT * EXCLUDE (week_before), {percent("revenue_7_days - week_before", "week_before")} AS week_over_week_percent
FROM sums"""

TOP_PROPERTIES_PER_CITY = f"""
WITH properties AS (
    SELECT country, city, property_name, {CONFIRMED_BOOKINGS}, {_REVENUE} AS revenue FROM {_CONFIRMATIONS} GROUP BY ALL)
SELECT country, city,
    (row_number() OVER (PARTITION BY country, city ORDER BY revenue DESC, property_name))::INTEGER AS city_rank,
    property_name, confirmed_distinct_bookings, revenue AS confirmed_total_revenue,
    {percent("revenue", "sum(revenue) OVER (PARTITION BY country, city)")} AS percent_of_city
FROM properties QUALIFY city_rank <= 3"""

NET_REVENUE_BY_MONTH = f"""
WITH events AS (SELECT *, sum(total_amount) FILTER ({CONFIRMED}) OVER (PARTITION BY booking_id) AS gross FROM {_FACT})
SELECT date_trunc('month', check_in_date)::DATE AS check_in_month, currency, count(*) AS bookings,
    {money_total(f"sum(total_amount) FILTER ({ACTIVE})")} AS net_revenue,
    {money_total(f"sum(total_amount) FILTER ({CANCELLED})")} AS cancelled_amount,
    {money_total(f"sum(total_amount) FILTER ({NORMALIZED_FACT_STATUS} = 'NO_SHOW')")} AS no_show_amount,
    {money_total("sum(gross)")} AS gross_confirmed_revenue
FROM ({latest_per_booking_query("events")}) GROUP BY ALL"""

BOOKING_STATUS_HISTORY = f"""
WITH {_STATUS_EVENTS},
numbered AS (
    SELECT *,
        count(*) FILTER (status IS DISTINCT FROM status_before) OVER (PARTITION BY booking_id ORDER BY step) AS run
    FROM steps)
SELECT booking_id, run::INTEGER AS period_no, status, min(moment) AS valid_from,
    lead(min(moment)) OVER (PARTITION BY booking_id ORDER BY run) AS valid_to, count(*) AS event_count
FROM numbered GROUP BY booking_id, run, status"""

STATUS_TRANSITIONS = f"""
WITH {_STATUS_EVENTS}
SELECT status_before AS from_status, status AS to_status, count(*) AS transitions,
    count(DISTINCT booking_id) AS bookings,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY status_before)")} AS percent_of_from_status,
    avg(epoch_us(moment) - epoch_us(moment_before)) / 3600e6 AS average_hours
FROM steps WHERE step > 1 GROUP BY status_before, status"""

CANCELLATION_BY_LEAD_TIME = f"""
WITH {OUTCOME_CTES},
bucketed AS (SELECT *, {_LEAD_TIME_BUCKET} FROM outcomes WHERE check_in_date NOTNULL)
SELECT channel_name, lead_time_bucket, count(*) AS bookings, count(cancelled_at) AS cancelled_bookings,
    {percent("cancelled_bookings", "bookings")} AS percent_cancelled,
    avg(check_in_date - cancelled_at::DATE) AS average_notice_days
FROM bucketed GROUP BY channel_name, lead_time_bucket"""

REBOOKING_CHAINS = f"""
WITH RECURSIVE {OUTCOME_CTES},
links AS (
    SELECT b.booking_id, first(p.booking_id ORDER BY p.cancelled_at DESC, p.booking_id) AS parent_booking_id
    FROM outcomes b LEFT JOIN outcomes p ON p.guest_id = b.guest_id AND p.check_in_date = b.check_in_date
        AND p.cancelled_at < b.booking_timestamp AND p.cancelled_at >= b.booking_timestamp - INTERVAL 72 HOUR
    GROUP BY ALL),
chains AS (
    SELECT *, booking_id AS root_booking_id, 0 AS depth FROM links WHERE parent_booking_id IS NULL
    UNION ALL
    SELECT l.*, c.root_booking_id, c.depth + 1 FROM links l JOIN chains c ON l.parent_booking_id = c.booking_id)
FROM chains"""

NIGHTLY_ROOMS_AND_RATE = f"""
WITH nights AS (
    SELECT *, check_in_date + unnest(range(nights))::INTEGER AS stay_date
    FROM {_ACTIVE_BOOKINGS} WHERE num_rooms > 0 AND total_amount >= 0 AND nights BETWEEN 1 AND 365)
SELECT country, city, stay_date, count(*) AS bookings, sum(num_rooms)::BIGINT AS rooms_sold,
    sum(total_amount::DOUBLE / nights) AS room_revenue, room_revenue / rooms_sold AS average_daily_rate
FROM nights GROUP BY country, city, stay_date"""

BOOKING_PACE = f"""
WITH questions AS (
    SELECT DISTINCT booking_id, check_in_date AS arrival_date, unnest([0, 7, 30, 90]) AS days_before FROM {_FACT}),
answers AS (
    FROM questions JOIN {_FACT} USING (booking_id) WHERE booking_timestamp::DATE <= arrival_date - days_before
    QUALIFY row_number() OVER (PARTITION BY booking_id, arrival_date, days_before ORDER BY {LATEST_FIRST}) = 1)
SELECT arrival_date, days_before, count(*) AS bookings, {_REVENUE} AS booked_amount
FROM answers WHERE {ACTIVE} AND check_in_date = arrival_date GROUP BY ALL"""

OVERLAPPING_STAYS = f"""
WITH stays AS (SELECT booking_id, guest_id, check_in_date, check_out_date FROM {_ACTIVE_BOOKINGS} WHERE nights > 0)
SELECT a.*, count(*) AS overlapping_bookings
FROM stays a JOIN stays b ON a.guest_id = b.guest_id AND a.booking_id <> b.booking_id
    AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
GROUP BY ALL"""

NIGHTLY_RATE_OUTLIERS = f"""
WITH rated AS (
    SELECT booking_id, booking_timestamp, star_rating, room_type, total_amount,
        ({ratio("total_amount", "nights * num_rooms")})::DECIMAL(10, 2) AS nightly_rate
    FROM {_CONFIRMATIONS} WHERE total_amount > 0 AND num_rooms > 0 AND nights > 0),
compared AS (
    SELECT *, quantile_disc(nightly_rate, 0.5) OVER (PARTITION BY star_rating, room_type) AS median_rate FROM rated)
SELECT *, if(nightly_rate > median_rate, 'high', 'low') AS direction
FROM compared WHERE nightly_rate > 5 * median_rate OR 5 * nightly_rate < median_rate"""

GUEST_COHORTS = f"""
WITH visits AS (
    SELECT *, {BOOKING_MONTH} AS visit_month, min(visit_month) OVER (PARTITION BY guest_id) AS cohort_month
    FROM {_CONFIRMATIONS} WHERE guest_id NOTNULL AND booking_timestamp NOTNULL),
sizes AS (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_guests FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, visit_month)::INTEGER AS months_since,
    count(DISTINCT guest_id) AS active_guests, cohort_guests,
    {percent("active_guests", "cohort_guests")} AS percent_active, {_REVENUE} AS confirmed_revenue
FROM visits JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_guests"""

# Input graph for destination_rank: visit counts by destination and the guest's previous destination, if any.
VISITS_BY_ORIGIN = f"""
WITH visits AS (
    SELECT DISTINCT guest_id, check_in_date, country, city FROM {_CONFIRMATIONS}
    WHERE guest_id NOTNULL AND check_in_date NOTNULL AND country NOTNULL AND city NOTNULL)
SELECT *, count(*) AS visits FROM (
    SELECT lag(country) OVER w AS from_country, lag(city) OVER w AS from_city, country, city
    FROM visits WINDOW w AS (PARTITION BY guest_id ORDER BY check_in_date, country, city))
GROUP BY ALL"""

# Exact baselines for the three approximate queries.
EXACT_BOOKING_REACH = f"""
SELECT grouping(booking_month, country) AS rolled_up, booking_month, country, count(*) AS confirmed_rows,
    count(DISTINCT booking_id) AS bookings, count(DISTINCT guest_id) AS guests
FROM (SELECT *, {BOOKING_MONTH} AS booking_month FROM {_CONFIRMATIONS})
GROUP BY CUBE (booking_month, country) HAVING count(*) > 0"""

EXACT_ROLLING_GUESTS = f"""
WITH visits AS (FROM {_CONFIRMATIONS} WHERE guest_id NOTNULL AND booking_date NOTNULL)
SELECT channel_name, booking_date, count(*) AS day_rows, (
    SELECT count(DISTINCT guest_id) FROM visits e
    WHERE e.channel_name IS NOT DISTINCT FROM v.channel_name AND v.booking_date - e.booking_date BETWEEN 0 AND 27
) AS guests
FROM visits v GROUP BY channel_name, booking_date"""

SORTED_VALUES = f"""
WITH measures AS (
    SELECT channel_name, total_amount::DOUBLE AS total_amount, (check_in_date - booking_date)::DOUBLE AS lead_days
    FROM {_CONFIRMATIONS})
SELECT channel_name, measure_name, list(amount ORDER BY amount) AS sorted_values
FROM (UNPIVOT measures ON total_amount, lead_days INTO NAME measure_name VALUE amount) GROUP BY ALL"""
