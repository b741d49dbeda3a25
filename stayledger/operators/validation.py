"""Data-quality rules and validation outcomes for typed booking events.

One outcome column, ``fate``, replaces separate filters for valid, invalid and orphaned rows: a single pass
with one join per dimension classifies every row.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.vocabulary import VALID_STATUSES
from stayledger.operators.dimensions import Dimensions

# The error rate above which the circuit breaker halts a load.
DEFAULT_THRESHOLD = 0.05
# The columns that the rules validate. All others reach the fact table unchecked.
CHECKED_COLUMNS = [
    "booking_id",
    "property_id",
    "channel_id",
    "status",
    "checkin",
    "checkout",
    "amount",
]

ACCEPTED = "accepted"
RULE_VIOLATED = "rule_broken"
DROPPED = "dropped"
UNKNOWN_PROPERTY = "unknown_property"
UNKNOWN_CHANNEL = "unknown_channel"
UNKNOWN_BOTH = "unknown_both"
MISSING_STATUS = "missing_status"


def rule_violations() -> dict[str, Column]:
    """Map each rule name to a non-null predicate that is true when a row violates the rule."""
    false_lit, true_lit = F.lit(False), F.lit(True)
    return {
        "missing_booking_id": F.coalesce(F.col("booking_id") == "", true_lit),
        **{
            f"missing_{name}": F.isnull(name)
            for name in ("property_id", "channel_id", "checkin", "checkout")
        },
        "bad_amount": F.coalesce(F.col("amount") < 0, true_lit),
        "bad_stay": F.coalesce(F.col("checkout") <= F.col("checkin"), false_lit),
        "bad_status": F.coalesce(~F.col("status").isin(VALID_STATUSES), false_lit),
    }


def outcome_from_values() -> Column:
    """Return the outcome of a row rejected by row-level checks, or null if it depends on the dimension lookups.

    A missing status violates no rule but is not valid either, so such a row is dropped: it reaches neither
    the fact table nor the quarantine, and does not count against the circuit breaker.
    """
    return F.when(reduce(or_, rule_violations().values()), RULE_VIOLATED).when(
        F.isnull("status"), DROPPED
    )


def validation_outcome() -> Column:
    """Return a row's validation outcome. Requires the ``property_matches`` and ``channel_matches`` columns."""
    unknown_property = F.col("property_matches") == 0
    unknown_channel = F.col("channel_matches") == 0
    return (
        outcome_from_values()
        .when(unknown_property & unknown_channel, UNKNOWN_BOTH)
        .when(unknown_property, UNKNOWN_PROPERTY)
        .when(unknown_channel, UNKNOWN_CHANNEL)
        .otherwise(ACCEPTED)
    )


def failure_causes(*, with_missing_status: bool = False) -> Column:
    """Return a validated row's failure reasons, sorted alphabetically and comma-separated, or ``none``.

    A missing status never causes a row to be quarantined, so it is listed only if ``with_missing_status`` is set.
    """
    conditions = rule_violations() | {
        UNKNOWN_PROPERTY: F.isnotnull("property_id") & (F.col("property_matches") == 0),
        UNKNOWN_CHANNEL: F.isnotnull("channel_id") & (F.col("channel_matches") == 0),
        MISSING_STATUS: F.isnull("status") & F.lit(with_missing_status),
    }
    reasons = F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
    return F.when(reasons == "", "none").otherwise(reasons)


def judge(typed_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Validate each row, adding its outcome (``fate``) and its ``quarantine_entries`` and ``fact_rows`` counts.

    An otherwise valid row is quarantined once per unknown id. An accepted row yields a fact row for each pair of
    matching dimension rows, so it fans out when a dimension has duplicate keys.
    """
    joined_df = dimensions.properties.count_matches(typed_df, "property_matches")
    joined_df = dimensions.channels.count_matches(joined_df, "channel_matches")
    outcome = F.col("fate")
    entry_count = (
        F.when(outcome.isin(ACCEPTED, DROPPED), 0)
        .when(outcome == UNKNOWN_BOTH, 2)
        .otherwise(1)
    )
    fact_count = F.when(
        outcome == ACCEPTED, F.col("property_matches") * F.col("channel_matches")
    ).otherwise(0)
    return joined_df.withColumn("fate", validation_outcome()).withColumns(
        {"quarantine_entries": entry_count, "fact_rows": fact_count}
    )


def quarantine_entries(validated_df: DataFrame) -> DataFrame:
    """Explode each validated row into one row per quarantine entry (zero, one or two)."""
    return validated_df.withColumn(
        "entry", F.explode(F.array_repeat(F.lit(True), F.col("quarantine_entries")))
    ).drop("entry")
