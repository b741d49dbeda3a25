"""Enrich typed booking events to produce fact table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.vocabulary import payment_name
from stayledger.operators.dimensions import Dimensions
from stayledger.operators.validation import ACCEPTED, validation_outcome
from stayledger.schemas import FACT

# Maps export column names to the fact table names that analysts use.
FACT_COLUMN_RENAMES = {
    "status": "booking_status",
    "rooms": "num_rooms",
    "adults": "num_adults",
    "children": "num_children",
    "checkin": "check_in_date",
    "checkout": "check_out_date",
    "amount": "total_amount",
    "created_at": "booking_timestamp",
}


def to_fact_rows(
    typed_df: DataFrame, dimensions: Dimensions, *extra_cols: str
) -> DataFrame:
    """Return fact rows for the accepted events, with ``extra_cols`` appended.

    The dimension joins also check referential integrity. Filtering on the validation outcome after the joins
    prevents predicate pushdown below the casts, where Spark would parse each value once per rule.
    """
    enriched_df = dimensions.properties.add_members(typed_df, "property_matches")
    enriched_df = dimensions.channels.add_members(enriched_df, "channel_matches")
    return (
        enriched_df.filter(validation_outcome() == ACCEPTED)
        .withColumn("payment_method", payment_name(F.col("payment_method")))
        .withColumnsRenamed(FACT_COLUMN_RENAMES)
        .select(*FACT.names, *extra_cols)
    )
