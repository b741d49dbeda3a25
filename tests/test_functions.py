"""Tests for status and payment standardisation, lead time buckets and percentage rounding."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import functions as F
from stayledger.functions.measures import lead_time_bucket, percent
from stayledger.functions.vocabulary import payment_name, standard_status
from stayledger.schemas import MONEY_TOTAL, build_schema
from stayledger.session import create_local_df
from tests.compare import evaluate_expression, collect_rows


def test_statuses_are_standardised_but_never_trimmed(spark):
    expected = {
        "no_show": "NO_SHOW",
        "No Show": "NO_SHOW",
        "no_show ": "NO SHOW ",
        "on_hold": "ON HOLD",
        None: None,
    }
    assert evaluate_expression(spark, standard_status, expected) == expected


def test_only_exact_payment_codes_map_to_display_names(spark):
    expected = {
        "pay_at_hotel": "Pay at Hotel",
        "paypal": "PayPal",
        "PAYPAL": "PAYPAL",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, payment_name, expected) == expected


def test_lead_time_buckets_include_upper_bound(spark):
    expected = {
        "-1": "checkin_before_booking_date",
        **dict.fromkeys(["0", "7"], "0_to_7_days"),
        **dict.fromkeys(["8", "30"], "8_to_30_days"),
        **dict.fromkeys(["31", "90"], "31_to_90_days"),
        **dict.fromkeys(["91", None], "over_90_days"),
    }
    assert (
        evaluate_expression(
            spark, lambda days: lead_time_bucket(days.cast("int")), expected
        )
        == expected
    )


def test_percent_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (1, 800),
        (-1, 800),
        (1, -800),
        (2, 3),
        (124_999_999_999, 10**14),
        (10**20, 3 * 10**20),
        (1, 0),
    ]
    records = [
        {"part": Decimal(numerator), "whole": Decimal(denominator)}
        for numerator, denominator in pairs
    ]
    df = create_local_df(
        spark, records, build_schema(part=MONEY_TOTAL, whole=MONEY_TOTAL)
    )
    for numerator, denominator, percentage in collect_rows(
        df.withColumn("share", percent(F.col("part"), F.col("whole")))
    ):
        assert percentage == (
            float(
                (100 * numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            if denominator
            else None
        )
