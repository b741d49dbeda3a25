"""DuckDB reference queries that define the expected results of the data quality reports in tests."""

from stayledger.operators.duckdb_sql import (
    BOOKING_MONTH,
    FAILURE_REASONS,
    EVENT_COLUMNS,
    VALIDATED_RAW_CTES,
    PAYMENT_NAME,
    REJECTION_REASONS,
    VALIDATION_RULES,
    NORMALIZED_STATUS,
    CAST_EXPRESSIONS,
    VALID_STATUSES,
    validated_cte,
    money_total,
    percent,
    typed_cte,
)

TYPED_BOOKINGS = f"WITH {typed_cte('raw_bookings')} FROM typed"

ACCEPTED_BOOKINGS = f"WITH {VALIDATED_RAW_CTES} SELECT {EVENT_COLUMNS}, batch_date FROM judged WHERE fate = 'accepted'"

REJECTED_BOOKINGS = f"""
WITH {typed_cte("(SELECT *, r AS exported FROM raw_bookings r)")}, {validated_cte("typed")}
SELECT exported.*, fate, {REJECTION_REASONS} AS causes FROM judged WHERE fate <> 'accepted'"""

QUARANTINE_BAD_ROWS = f"""
WITH {VALIDATED_RAW_CTES}
SELECT {EVENT_COLUMNS}, batch_date FROM (FROM judged WHERE entries > 0 UNION ALL FROM judged WHERE entries = 2)"""

DROPPED_STATUS_ROWS = f"WITH {VALIDATED_RAW_CTES} SELECT {EVENT_COLUMNS}, batch_date FROM judged WHERE fate = 'dropped'"

RULE_FAILURE_COUNTS = f"WITH {typed_cte('raw_bookings')}" + " UNION ALL ".join(
    f"""
    SELECT batch_date, '{name}' AS rule_name, count(*) FILTER ({failure_condition}) AS failed_rows, count(*) AS total_rows,
        {percent("failed_rows", "total_rows")} AS percent_failed
    FROM typed GROUP BY batch_date"""
    for name, failure_condition in VALIDATION_RULES.items()
)

ORPHAN_KEYS = f"""
WITH {VALIDATED_RAW_CTES},
orphans AS (
    SELECT 'properties_dim' AS dimension, property_id AS missing_id, * FROM judged WHERE properties = 0
    UNION ALL SELECT 'booking_channels_dim', channel_id, * FROM judged WHERE channels = 0)
SELECT dimension, missing_id, count(*) AS orphan_rows, count(DISTINCT booking_id) AS distinct_bookings,
    {money_total("sum(amount)")} AS held_amount, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM orphans WHERE fate LIKE 'unknown%' GROUP BY ALL"""

LOAD_RECONCILIATION = f"""
WITH {VALIDATED_RAW_CTES}
SELECT batch_date, fate, count(*) AS raw_rows, {money_total("sum(amount)")} AS raw_amount,
    sum(entries)::BIGINT AS quarantine_entries,
    sum(if(fate = 'accepted', properties * channels, 0))::BIGINT AS fact_rows
FROM judged GROUP BY ALL"""

CIRCUIT_BREAKER_THRESHOLDS = f"""
WITH batches AS (
    SELECT sum(quarantine_entries) AS bad, sum(raw_rows) AS total, sum(fact_rows) AS fact_rows,
        unnest([0.01, 0.02, 0.03, 0.04, 0.05, 0.075, 0.1]) AS allowed
    FROM ({LOAD_RECONCILIATION}) GROUP BY batch_date),
verdicts AS (SELECT *, bad > total * allowed AS halts FROM batches)
SELECT allowed::DOUBLE AS threshold,
    count(*) FILTER (NOT halts) AS loaded_batches, count(*) FILTER (halts) AS halted_batches,
    sum(if(halts, 0, fact_rows))::BIGINT AS loaded_rows, sum(if(halts, fact_rows, 0))::BIGINT AS withheld_rows
FROM verdicts GROUP BY ALL"""

STANDARDIZED_VALUES = f"""
SELECT 'status' AS column_name, status AS raw_value, {NORMALIZED_STATUS} AS standard_value,
    coalesce(standard_value IN {VALID_STATUSES}, false) AS recognized, count(*) AS row_count
FROM raw_bookings GROUP BY status
UNION ALL
SELECT 'payment_method', payment_method, {PAYMENT_NAME} AS shown, shown IS DISTINCT FROM payment_method, count(*)
FROM raw_bookings GROUP BY payment_method"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT batch_date, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
        count(*) FILTER ({column} = '') AS empty_rows,
        count(*) FILTER ({column} <> '' AND {CAST_EXPRESSIONS.get(column, column)} IS NULL) AS unreadable_rows,
        count(DISTINCT {column}) AS distinct_values, max(length({column}))::INTEGER AS max_length
    FROM raw_bookings GROUP BY batch_date"""
    for column in map(str.strip, EVENT_COLUMNS.split(","))
)

DIMENSION_KEY_AUDIT = f"WITH {typed_cte('raw_bookings')}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dimension, {key} AS member_id, count(*) AS dimension_rows,
        count(DISTINCT d) AS distinct_versions, (SELECT count(*) FROM typed t WHERE t.{key} = d.{key}) AS raw_rows
    FROM {table} d GROUP BY {key} HAVING {key} IS NULL OR dimension_rows > 1"""
    for table, key in (
        ("properties_dim", "property_id"),
        ("booking_channels_dim", "channel_id"),
    )
)

COLUMN_WIDTH_AUDIT = " UNION ALL ".join(
    f"""
    SELECT batch_date, '{column}' AS column_name, {width} AS declared_width,
        count(*) FILTER (strlen({column}) > {width}) AS too_long_rows, max(strlen({column}))::INTEGER AS max_bytes
    FROM raw_bookings GROUP BY batch_date"""
    for column, width in (
        ("booking_id", 20),
        ("room_type", 50),
        ("currency", 5),
        ("payment_method", 30),
    )
)

LATE_AND_RESENT_ROWS = f"""
WITH sightings AS (
    SELECT batch_date, row({EVENT_COLUMNS}) AS event, batch_date > min(batch_date) OVER (PARTITION BY event) AS resent,
        try_strptime(batch_date, '%Y%m%d')::DATE - ({CAST_EXPRESSIONS["created_at"]})::DATE AS delay
    FROM raw_bookings)
SELECT batch_date, count(*) AS total_rows, count(DISTINCT event) FILTER (NOT resent) AS new_events,
    count(*) FILTER (NOT resent) - new_events AS repeated_rows, count(*) FILTER (resent) AS resent_rows,
    count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
    max(delay)::INTEGER AS max_delay_days
FROM sightings GROUP BY batch_date"""

QUARANTINE_WITH_CAUSES = f"""
WITH {validated_cte("quarantined_bookings")} SELECT {FAILURE_REASONS} AS causes, {EVENT_COLUMNS}, batch_date FROM judged"""

QUARANTINE_ROOT_CAUSES = f"""
SELECT causes, count(*) AS entries, count(DISTINCT q) AS distinct_rows,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM ({QUARANTINE_WITH_CAUSES}) q GROUP BY causes"""

FACT_RULE_AUDIT = f"""
WITH checked AS (
    SELECT {BOOKING_MONTH} AS booking_month, total_amount,
        coalesce(booking_id, '') = '' AS missing_booking_id,
        check_in_date IS NULL AS missing_checkin,
        check_out_date IS NULL AS missing_checkout,
        coalesce(total_amount, -1) < 0 AS bad_amount,
        (check_out_date <= check_in_date) IS TRUE AS bad_stay,
        ({NORMALIZED_STATUS} NOT IN {VALID_STATUSES}) IS TRUE AS bad_status,
        status IS NULL AS missing_status
    FROM (SELECT *, booking_status AS status FROM daily_bookings_fact))
SELECT booking_month, rule_name, count(*) FILTER (broken) AS failed_rows, count(*) AS total_rows,
    {money_total("sum(total_amount) FILTER (broken)")} AS failed_amount
FROM (UNPIVOT checked ON COLUMNS('^(missing|bad)_') INTO NAME rule_name VALUE broken)
GROUP BY ALL"""

FACT_DAY_COVERAGE = f"""
WITH days AS (
    SELECT booking_timestamp::DATE AS booking_date, count(*) AS stored, count(DISTINCT f) AS different
    FROM daily_bookings_fact f GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY))::DATE AS booking_date
    FROM days)
SELECT booking_date, coalesce(stored, 0) AS all_rows, coalesce(stored - different, 0) AS repeated_rows,
    {percent("repeated_rows", "all_rows")} AS percent_repeated,
    CASE WHEN all_rows = 0 THEN 'missing' WHEN percent_repeated >= 40 THEN 'loaded_twice' ELSE 'ok' END AS finding
FROM calendar LEFT JOIN days USING (booking_date)"""
