"""Canonical booking statuses and payment methods, with expressions to normalize and check them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that a load accepts.
VALID_STATUSES = ["CONFIRMED", "CANCELLED", "MODIFIED", "NO_SHOW"]
# Spellings that reports count as a cancellation; other loaders have written both to the fact table.
CANCELLED_STATUSES = ["CANCELLED", "CANCELED"]
# Statuses of active bookings, where the guest is still expected to arrive.
ACTIVE_STATUSES = ["CONFIRMED", "MODIFIED"]

# Maps exported payment codes to display names.
PAYMENT_NAMES = {
    "credit_card": "Credit Card",
    "debit_card": "Debit Card",
    "paypal": "PayPal",
    "bank_transfer": "Bank Transfer",
    "pay_at_hotel": "Pay at Hotel",
    "wallet": "Wallet",
}


def standard_status(raw_status: Column) -> Column:
    """Uppercase a raw status and replace underscores with spaces, except in ``NO_SHOW``. Whitespace is not trimmed."""
    normalized = F.upper(F.replace(raw_status, F.lit("_"), F.lit(" ")))
    return F.when(normalized == "NO SHOW", "NO_SHOW").otherwise(normalized)


def payment_name(code: Column) -> Column:
    """Map a payment code to its display name, leaving unknown values unchanged."""
    display_names = F.map_from_arrays(
        F.lit(list(PAYMENT_NAMES)), F.lit(list(PAYMENT_NAMES.values()))
    )
    return F.coalesce(F.try_element_at(display_names, code), code)


def normalized_fact_status() -> Column:
    """Trim and uppercase ``booking_status``, since other loaders have written inconsistent case and padding."""
    return F.upper(F.trim("booking_status"))


def is_confirmed() -> Column:
    """Return whether a fact row has a confirmed status."""
    return normalized_fact_status() == "CONFIRMED"


def is_cancelled() -> Column:
    """Return whether a fact row has a cancelled status."""
    return normalized_fact_status().isin(CANCELLED_STATUSES)


def is_active() -> Column:
    """Return whether a fact row has an active status (confirmed or modified)."""
    return normalized_fact_status().isin(ACTIVE_STATUSES)
