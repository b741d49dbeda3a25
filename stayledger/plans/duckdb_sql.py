"""DuckDB reference queries that define the expected results of the batch jobs in tests."""

from stayledger.analytics import duckdb_sql as analytics
from stayledger.operators.duckdb_sql import (
    BOOKING_MONTH,
    CONFIRMED,
    EVENT_COLUMNS,
    VALIDATED_RAW_CTES,
    fact_rows_query,
    validated_cte,
    latest_per_booking_query,
    loaded_cte,
    money_total,
)

_EVENT_NAMES = [name.strip() for name in EVENT_COLUMNS.split(",")]
_LINE = r"regexp_replace(line_text, '\r$', '')"


def _fields(table: str) -> str:
    return f"""(SELECT file_path, line_no, [nullif(field, '') FOR field IN string_split({_LINE}, ',')] AS f
        FROM {table} WHERE line_no <> 1)"""


def _is_integer_or_null(field: str, sql_type: str) -> str:
    return rf"({field} IS NULL OR regexp_full_match({field}, '[+-]?\d+') AND TRY_CAST({field} AS {sql_type}) NOTNULL)"


def _dimension_upsert_sql(target: str, source: str, key: str) -> str:
    return f"""
    winners AS (
        SELECT * EXCLUDE (file_path, line_no) FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_path DESC, line_no DESC) = 1)
    SELECT *, if(EXISTS (FROM {target} s WHERE s.{key} = w.{key}), 'replaced', 'inserted') AS merge_action
    FROM winners w
    UNION ALL SELECT *, 'kept' FROM {target} ANTI JOIN winners USING ({key})"""


_NEW_PROPERTIES = f"""new_properties AS (
    SELECT file_path, line_no, TRY_CAST(f[1] AS BIGINT) AS property_id, f[2] AS property_name, f[3] AS property_type,
        TRY_CAST(f[4] AS INTEGER) AS star_rating, f[5] AS chain_name,
        f[6] AS city, f[7] AS country, f[8] AS country_code
    FROM {_fields("property_file_lines")}
    WHERE len(f) = 8 AND {_is_integer_or_null("f[1]", "BIGINT")} AND {_is_integer_or_null("f[4]", "INTEGER")})"""

_NEW_CHANNELS = f"""new_channels AS (
    SELECT file_path, line_no, TRY_CAST(f[1] AS BIGINT) AS channel_id, f[2] AS channel_name, f[3] AS channel_type
    FROM {_fields("channel_file_lines")} WHERE len(f) = 3 AND {_is_integer_or_null("f[1]", "BIGINT")})"""

_EXPORT_LINES = rf"""
export_lines AS (
    SELECT file_path, line_no, file_path[19:26] AS batch_date, {_LINE} AS line,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM booking_file_lines WHERE regexp_matches(file_path, '^raw/bookings/date=\d{{8}}/')),
headers AS (SELECT file_path, fields AS names FROM export_lines WHERE line_no = 1)"""

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in _EVENT_NAMES
)

_STORED_AND_LOADED = f"""{loaded_cte("raw_bookings")},
fact AS (SELECT *, false AS is_new FROM daily_bookings_fact UNION ALL SELECT *, true FROM loaded)"""

WAREHOUSE_BOOTSTRAP = f"""
WITH {_NEW_PROPERTIES}, {_NEW_CHANNELS}
SELECT 'properties_dim' AS dimension, property_id AS member_id, property_name AS member_name,
    property_type AS member_type, star_rating, chain_name, city, country, country_code
FROM new_properties
UNION ALL
SELECT 'booking_channels_dim', channel_id, channel_name, channel_type, NULL, NULL, NULL, NULL, NULL FROM new_channels"""

PROPERTIES_REFRESH = f"WITH {_NEW_PROPERTIES}, {_dimension_upsert_sql('properties_dim', 'new_properties', 'property_id')}"

CHANNELS_REFRESH = f"WITH {_NEW_CHANNELS}, {_dimension_upsert_sql('booking_channels_dim', 'new_channels', 'channel_id')}"

READ_LANDED_FILES = f"""
WITH {_EXPORT_LINES}
SELECT file_path, line_no, batch_date, {_NAMED_FIELDS}
FROM export_lines LEFT JOIN headers USING (file_path) WHERE line_no <> 1 AND line <> ''"""

CATALOG_LANDED_FILES = f"""
WITH {_EXPORT_LINES},
files AS (
    SELECT file_path, batch_date, count(*) FILTER (line_no <> 1 AND line <> '') AS data_rows,
        coalesce([n FOR n IN any_value(names) IF n <> ''], []) AS given
    FROM export_lines LEFT JOIN headers USING (file_path) GROUP BY file_path, batch_date)
SELECT file_path, batch_date, data_rows,
    coalesce(array_to_string([n FOR n IN {_EVENT_NAMES} IF NOT list_contains(given, n)], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN given IF NOT list_contains({_EVENT_NAMES}, n)], ','), '') AS extra_columns,
    given = {_EVENT_NAMES} AS standard_layout
FROM files"""

BOOKING_LOAD = f"WITH {loaded_cte('raw_bookings', per='')} FROM loaded"

LANDED_FILES_LOAD = (
    f"WITH landed AS ({READ_LANDED_FILES}), {loaded_cte('landed')} FROM loaded"
)

DAILY_LOAD_RUNS = f"""
WITH {VALIDATED_RAW_CTES}
SELECT batch_date, count(*) AS total_rows, sum(entries)::BIGINT AS bad_entries,
    count(*) FILTER (fate = 'accepted') AS accepted_rows, bad_entries / total_rows AS bad_ratio,
    if(20 * bad_entries > total_rows, 'halted', 'loaded') AS outcome,
    if(outcome = 'halted', 0, sum(if(fate = 'accepted', properties * channels, 0)))::BIGINT AS loaded_rows
FROM judged GROUP BY batch_date"""

NEWEST_BATCH_LOAD = f"""
WITH newest AS (FROM raw_bookings WHERE batch_date = (SELECT max(batch_date) FROM raw_bookings)), {loaded_cte("newest")}
FROM daily_bookings_fact UNION ALL FROM loaded"""

# Expected metrics for load_entry_point, excluding its free-text message.
LOAD_VERDICTS = f"""
WITH {VALIDATED_RAW_CTES},
counts AS (
    SELECT unnest([0.01, 0.05]) AS threshold, count(*) AS total_rows,
        coalesce(sum(entries), 0)::BIGINT AS quarantine_rows,
        coalesce(sum(properties * channels) FILTER (fate = 'accepted'), 0) AS pairs
    FROM judged)
SELECT threshold, total_rows, quarantine_rows, quarantine_rows / nullif(total_rows, 0) AS bad_ratio,
    if(quarantine_rows > total_rows * threshold, 'halted', 'loaded') AS outcome,
    if(outcome = 'halted', 0, pairs)::BIGINT AS fact_rows
FROM counts"""

# Expected metrics for load_retry_after_stop, excluding the attempt count. They match an uninterrupted load.
OUTPUTS_PER_BATCH = f"""
WITH {VALIDATED_RAW_CTES}, paired AS (SELECT *, if(fate = 'accepted', properties * channels, 0) AS pairs FROM judged)
SELECT batch_date, if(20 * sum(entries) > count(*), 'halted', 'loaded') AS outcome,
    sum(entries)::BIGINT AS quarantine_rows, if(outcome = 'halted', 0, sum(pairs))::BIGINT AS fact_rows,
    {money_total("if(outcome = 'halted', 0, sum(pairs * amount))")} AS fact_amount
FROM paired GROUP BY batch_date"""

LOAD_THEN_CHANNEL_MIX = f"""
WITH {_STORED_AND_LOADED}
SELECT channel_name, channel_type, {analytics.CONFIRMED_MEASURES}, count(*) FILTER (is_new) AS new_rows
FROM fact GROUP BY ALL ORDER BY confirmed_total_revenue DESC"""

FACT_UPSERT_LATEST = f"WITH {_STORED_AND_LOADED} SELECT * EXCLUDE (is_new) {latest_per_booking_query('fact')}"

DAILY_SUMMARY_REFRESH = f"""
WITH {_STORED_AND_LOADED}
SELECT booking_timestamp::DATE AS booking_calendar_date, count(*) AS all_rows, {analytics.CONFIRMED_BOOKINGS},
    {money_total(f"sum(total_amount) FILTER ({CONFIRMED})")} AS confirmed_revenue, bool_or(is_new) AS refreshed
FROM fact GROUP BY ALL"""

QUARANTINE_REPLAY = f"WITH {validated_cte('quarantined_bookings')} {fact_rows_query('judged')} EXCEPT FROM daily_bookings_fact"

FACT_ARCHIVE_HISTORY = f"""
SELECT if(booking_timestamp < TIMESTAMP '2024-07-01', 'archive', 'live') AS tier, {BOOKING_MONTH} AS booking_month,
    count(*) AS row_count, count(DISTINCT booking_id) AS distinct_bookings, {money_total("sum(total_amount)")} AS amount_sum
FROM daily_bookings_fact GROUP BY ALL"""

FULL_HISTORY_BY_MONTH = f"""
SELECT stage, {BOOKING_MONTH} AS booking_month, count(*) AS row_count, count(DISTINCT booking_id) AS distinct_bookings,
    {money_total(f"sum(total_amount) FILTER ({CONFIRMED})")} AS confirmed_revenue
FROM (SELECT 'archived' AS stage, * FROM daily_bookings_fact UNION ALL SELECT 'merged', * FROM ({FACT_UPSERT_LATEST}))
GROUP BY ALL"""

_LOAD_WITH_REFRESHED_DIMENSIONS = """
    WITH properties_dim AS (FROM refreshed_properties), booking_channels_dim AS (FROM refreshed_channels)"""
_ROWS_PER_BATCH = f"WITH {loaded_cte('raw_bookings', kept='batch_date')} FROM loaded"

RELOAD_AFTER_DIMENSION_REFRESH = f"""
WITH refreshed_properties AS (SELECT * EXCLUDE (merge_action) FROM ({PROPERTIES_REFRESH})),
refreshed_channels AS (SELECT * EXCLUDE (merge_action) FROM ({CHANNELS_REFRESH})),
unchanged AS (({_ROWS_PER_BATCH}) INTERSECT ALL ({_LOAD_WITH_REFRESHED_DIMENSIONS} FROM ({_ROWS_PER_BATCH})))
SELECT batch_date, b.outcome AS outcome_before, a.outcome AS outcome_after,
    b.quarantine_rows AS quarantine_before, a.quarantine_rows AS quarantine_after,
    b.fact_rows AS fact_rows_before, a.fact_rows AS fact_rows_after,
    (SELECT count(*) FROM unchanged u WHERE u.batch_date = b.batch_date) AS unchanged_rows
FROM ({OUTPUTS_PER_BATCH}) b JOIN ({_LOAD_WITH_REFRESHED_DIMENSIONS} FROM ({OUTPUTS_PER_BATCH})) a USING (batch_date)"""

FACT_PARTITION_BY_DATE = (
    "SELECT *, booking_timestamp::DATE AS booking_date FROM daily_bookings_fact"
)

FACT_REMOVE_REPEATS = (
    "SELECT *, count(*) AS copies FROM daily_bookings_fact GROUP BY ALL"
)

ANALYTICS_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({report})"
    for name, report in analytics.STANDARD_REPORTS.items()
)
