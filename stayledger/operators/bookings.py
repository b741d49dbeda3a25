"""Reduce the event log to one row per booking.

Timestamp ties are broken by the remaining columns in ascending order, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.vocabulary import is_cancelled, is_confirmed, is_active
from stayledger.operators.joins import salted_join
from stayledger.operators.ordered import top_per_group
from stayledger.operators.skew import HotKeys
from stayledger.schemas import FACT

EVENT_COLUMNS = [name for name in FACT.names if name != "booking_id"]

_DEFAULT_TIE_ORDER = [name for name in EVENT_COLUMNS if name != "booking_timestamp"]
_STATUS_FIRST_TIE_ORDER = [
    "booking_status",
    *(name for name in _DEFAULT_TIE_ORDER if name != "booking_status"),
]


def get_timestamped_events(fact_df: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null booking id and timestamp."""
    return fact_df.filter(F.isnotnull("booking_id") & F.isnotnull("booking_timestamp"))


def get_latest_events(
    fact_df: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    *,
    extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` of the latest event for each combination of ``booking_id`` and ``extra_keys``.

    Events with a null timestamp are treated as the oldest.
    """
    keys = ["booking_id", *extra_keys]
    latest_first = [
        F.desc_nulls_last("booking_timestamp"),
        *_get_tie_breakers(_STATUS_FIRST_TIE_ORDER, columns),
    ]
    return top_per_group(
        fact_df.filter(F.isnotnull("booking_id")), keys, latest_first
    ).select(*keys, *columns)


def get_active_bookings(fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of each booking's latest event, keeping only bookings that are still active."""
    return (
        get_latest_events(fact_df, ["booking_status", *columns])
        .filter(is_active())
        .drop("booking_status")
    )


def get_first_confirmations(fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``booking_timestamp`` and ``columns`` of each booking's earliest confirmation."""
    earliest_first = [
        F.asc("booking_timestamp"),
        *_get_tie_breakers(_DEFAULT_TIE_ORDER, columns),
    ]
    earliest_df = top_per_group(
        get_timestamped_events(fact_df).filter(is_confirmed()),
        ["booking_id"],
        earliest_first,
    )
    return earliest_df.select("booking_id", "booking_timestamp", *columns)


def get_booking_outcomes(fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`get_first_confirmations` with ``cancelled_at``, the first cancellation at or after each, if any."""
    confirmations_df = get_first_confirmations(fact_df, columns)
    cancellations_df = (
        get_timestamped_events(fact_df)
        .filter(is_cancelled())
        .select("booking_id", F.col("booking_timestamp").alias("cancelled_at"))
    )
    joined_df = salted_join(
        cancellations_df,
        confirmations_df,
        HotKeys.find(cancellations_df, ["booking_id"]),
        "right",
    )
    valid_cancelled_at = F.when(
        F.col("cancelled_at") >= F.col("booking_timestamp"), F.col("cancelled_at")
    )
    return joined_df.groupBy(confirmations_df.columns).agg(
        F.min(valid_cancelled_at).alias("cancelled_at")
    )


def _get_tie_breakers(
    tie_order: Sequence[str], output_columns: Sequence[str]
) -> list[Column]:
    """Return sort expressions up to the last output column. Later columns cannot affect the result and are not read.

    Output columns that are not in the fact schema are used as the final tie-breakers.
    """
    tie_order = [
        *tie_order,
        *(name for name in output_columns if name not in FACT.names),
    ]
    last_output_idx = max(
        (tie_order.index(name) for name in output_columns if name in tie_order),
        default=-1,
    )
    return [F.asc_nulls_last(name) for name in tie_order[: last_output_idx + 1]]
