"""Reference implementations of the operators as DuckDB common table expressions.

Each package's ``duckdb_sql`` module defines its queries' expected results in plain SQL, which the tests compare
with Spark's. The SQL shares no code or constants with the Spark side and favours simplicity over scalability.
"""


def _parse_integer_sql(column: str, sql_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
        THEN TRY_CAST(regexp_extract({column}, '[+-]') || '0' || regexp_extract({column}, '^[^\d.]*(\d*)', 1)
            AS {sql_type}) END"""


def _parse_datetime_sql(column: str, fmt: str, sql_type: str) -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} AND year({parsed}) > 0 THEN {parsed}::{sql_type} END"


def _list_failures_sql(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"coalesce(nullif(concat_ws(',', {names}), ''), 'none')"


EVENT_COLUMNS = """booking_id, guest_id, property_id, channel_id, status, rooms, adults, children, room_type,
    checkin, checkout, amount, currency, payment_method, created_at"""
VALID_STATUSES = "('CONFIRMED', 'CANCELLED', 'MODIFIED', 'NO_SHOW')"
NORMALIZED_STATUS = (
    "regexp_replace(upper(replace(status, '_', ' ')), '^NO SHOW$', 'NO_SHOW')"
)
PAYMENT_NAME = """coalesce(MAP {
    'credit_card': 'Credit Card', 'debit_card': 'Debit Card', 'paypal': 'PayPal',
    'bank_transfer': 'Bank Transfer', 'pay_at_hotel': 'Pay at Hotel', 'wallet': 'Wallet'
}[payment_method], payment_method)"""

CAST_EXPRESSIONS = {
    **{
        column: _parse_integer_sql(column, "BIGINT")
        for column in ("guest_id", "property_id", "channel_id")
    },
    **{
        column: _parse_integer_sql(column, "INTEGER")
        for column in ("rooms", "adults", "children")
    },
    **{
        column: _parse_datetime_sql(column, "%Y-%m-%d", "DATE")
        for column in ("checkin", "checkout")
    },
    "amount": r"""CASE WHEN regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        THEN TRY_CAST(TRY_CAST(amount AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END""",
    "created_at": _parse_datetime_sql("created_at", "%Y-%m-%d %H:%M:%S", "TIMESTAMP"),
}

VALIDATION_RULES = {
    "missing_booking_id": "coalesce(booking_id, '') = ''",
    "missing_property_id": "property_id IS NULL",
    "missing_channel_id": "channel_id IS NULL",
    "missing_checkin": "checkin IS NULL",
    "missing_checkout": "checkout IS NULL",
    "bad_amount": "coalesce(amount, -1) < 0",
    "bad_stay": "checkout <= checkin",
    "bad_status": f"status NOT IN {VALID_STATUSES}",
}
_FAILURE_CONDITIONS = VALIDATION_RULES | {
    "unknown_property": "property_id IS NOT NULL AND properties = 0",
    "unknown_channel": "channel_id IS NOT NULL AND channels = 0",
}
FAILURE_REASONS = _list_failures_sql(_FAILURE_CONDITIONS)
REJECTION_REASONS = _list_failures_sql(
    _FAILURE_CONDITIONS | {"missing_status": "status IS NULL"}
)

_OTHER_FACT_COLUMNS = """guest_id, property_name, property_type, star_rating, chain_name, city, country, country_code,
    channel_name, channel_type, booking_status, num_rooms, num_adults, num_children, room_type,
    check_in_date, check_out_date, total_amount, currency, payment_method"""
LATEST_FIRST = (
    f"booking_timestamp DESC NULLS LAST, booking_status, {_OTHER_FACT_COLUMNS}"
)
EARLIEST_FIRST = f"booking_timestamp, {_OTHER_FACT_COLUMNS}"

NORMALIZED_FACT_STATUS = "upper(trim(booking_status, ' '))"
CONFIRMED = f"{NORMALIZED_FACT_STATUS} = 'CONFIRMED'"
CANCELLED = f"{NORMALIZED_FACT_STATUS} IN ('CANCELLED', 'CANCELED')"
ACTIVE = f"{NORMALIZED_FACT_STATUS} IN ('CONFIRMED', 'MODIFIED')"
BOOKING_MONTH = "date_trunc('month', booking_timestamp)::DATE"


def money_total(aggregate: str) -> str:
    """Return SQL that casts a monetary aggregate to a decimal, defaulting null to 0."""
    return f"coalesce({aggregate}, 0)::DECIMAL(38, 2)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half away from zero to two decimals, using exact integer arithmetic."""
    num = f"(({numerator}) * 100)::HUGEINT"
    denom = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"sign({num}) * sign({denom}) * ((abs({num}) * 200 + abs({denom})) // (abs({denom}) * 2)) / 100::DOUBLE"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator`` as a percentage of ``denominator``, rounded as in :func:`ratio`."""
    return ratio(f"({numerator}) * 100", denominator)


def typed_cte(source: str) -> str:
    """Build the ``typed`` CTE, which standardises the status and casts the raw events in ``source``."""
    casts = ", ".join(
        f"{expr} AS {column}" for column, expr in CAST_EXPRESSIONS.items()
    )
    return f"typed AS (SELECT * REPLACE ({NORMALIZED_STATUS} AS status, {casts}) FROM {source})"


def validated_cte(source: str) -> str:
    """Build the ``judged`` CTE, which adds match counts, ``fate`` and quarantine ``entries`` to typed events."""
    return f"""
    matched AS (
        SELECT *,
            (SELECT count(*) FROM properties_dim p WHERE p.property_id = e.property_id) AS properties,
            (SELECT count(*) FROM booking_channels_dim c WHERE c.channel_id = e.channel_id) AS channels
        FROM {source} e),
    judged AS (
        SELECT *,
            CASE WHEN {" OR ".join(VALIDATION_RULES.values())} THEN 'rule_broken'
                WHEN status IS NULL THEN 'dropped'
                WHEN properties + channels = 0 THEN 'unknown_both'
                WHEN properties = 0 THEN 'unknown_property'
                WHEN channels = 0 THEN 'unknown_channel'
                ELSE 'accepted' END AS fate,
            CASE WHEN fate IN ('accepted', 'dropped') THEN 0 WHEN fate = 'unknown_both' THEN 2 ELSE 1 END AS entries
        FROM matched)"""


def fact_rows_query(source: str, kept: str = "") -> str:
    """Build a query that maps accepted events in the validated ``source`` to fact rows, plus the ``kept`` columns."""
    return f"""
    SELECT booking_id, guest_id, p.* EXCLUDE (property_id), c.* EXCLUDE (channel_id), status AS booking_status,
        rooms AS num_rooms, adults AS num_adults, children AS num_children, room_type,
        checkin AS check_in_date, checkout AS check_out_date, amount AS total_amount, currency,
        {PAYMENT_NAME} AS payment_method, created_at AS booking_timestamp, {kept}
    FROM {source} JOIN properties_dim p USING (property_id) JOIN booking_channels_dim c USING (channel_id)
    WHERE fate = 'accepted'"""


def loaded_cte(
    source: str, per: str = "PARTITION BY batch_date", kept: str = ""
) -> str:
    """Build the ``loaded`` CTE, which maps raw events to fact rows and applies the circuit breaker per window."""
    return f"""{typed_cte(source)}, {validated_cte("typed")},
    passing AS (FROM judged QUALIFY 20 * sum(entries) OVER ({per}) <= count(*) OVER ({per})),
    loaded AS ({fact_rows_query("passing", kept)})"""


def latest_per_booking_query(source: str) -> str:
    """Build a query for the latest fact row of each booking in ``source``."""
    return f"""FROM {source} WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {LATEST_FIRST}) = 1"""


VALIDATED_RAW_CTES = f"{typed_cte('raw_bookings')}, {validated_cte('typed')}"

OUTCOME_CTES = f"""
    first_confirmations AS (
        FROM daily_bookings_fact WHERE {CONFIRMED} AND booking_id IS NOT NULL AND booking_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {EARLIEST_FIRST}) = 1),
    outcomes AS (
        SELECT *, (
            SELECT min(c.booking_timestamp) FROM daily_bookings_fact c
            WHERE c.booking_id = f.booking_id AND c.booking_timestamp >= f.booking_timestamp AND {CANCELLED}
        ) AS cancelled_at
        FROM first_confirmations f)"""
