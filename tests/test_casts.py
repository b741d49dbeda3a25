"""Tests for parsing exported strings into typed values. All malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.functions.casts import compact_date, parse_as_type, parse_strict_integer
from stayledger.schemas import AMOUNT, BIGINT, TIMESTAMP_NTZ, DATE, DOUBLE, INT
from tests.compare import evaluate_expression

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "x",
    ".",
    "-",
    "+-1",
    "- 5",
    "1 2",
    "٣",
    "１",
    " 1",
    "\x011",
    "1\x7f",
    "0x1F",
]
EXPECTED_CASTS = {
    INT: {
        **{
            "3": 3,
            "3.7": 3,
            "-3.7": -3,
            ".5": 0,
            "5.": 5,
            "+007": 7,
            " \t12\r\n": 12,
            "0" * 60 + "1": 1,
        },
        **{"0." + "9" * 60: 0, "2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
        **dict.fromkeys(["2147483648", "1e3", "1,000", "1.2.3", "5L"]),
    },
    BIGINT: {
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775808": None,
    },
    AMOUNT: {
        **{
            "10.005": Decimal("10.01"),
            "-10.005": Decimal("-10.01"),
            "-0.004": 0,
            " 5. ": 5,
            ".5": Decimal("0.5"),
        },
        **{
            "1.5E2": 150,
            "1005e-3": Decimal("1.01"),
            "1e-99999999": 0,
            "0.004" + "9" * 60: 0,
        },
        **{
            "99999999.994": Decimal("99999999.99"),
            "100499999999999999e-17": 1,
            "0.0e99999999999": 0,
        },
        **{
            "0." + "0" * 49 + "1005e50": Decimal("1.01"),
            "5" + "0" * 57 + "e-60": Decimal("0.01"),
        },
        **dict.fromkeys(["1e2147483647", "1e10"]),
        **dict.fromkeys(
            [
                "99999999.995",
                "1e8",
                "1e99999999999",
                "$5",
                "1,000.00",
                "NaN",
                "Infinity",
                "1d",
                "1e",
            ]
        ),
    },
    DATE: {
        **{
            "2024-02-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            "9999-12-31": date.max,
        },
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-13-01",
                "2024-2-3",
                " 2024-02-03",
                "2024-02-03\n",
                "2024-02-03 10:00:00",
            ]
        ),
    },
    TIMESTAMP_NTZ: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
            ]
        ),
        **dict.fromkeys(
            ["2024-03-10 02:30:00Z", "2024-03-10 02:30:00.5", "2024-02-30 02:30:00"]
        ),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", EXPECTED_CASTS, ids=str)
def test_parses_strings_or_returns_null_regardless_of_ansi_mode(
    spark, configure, data_type, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = EXPECTED_CASTS[data_type] | dict.fromkeys(UNPARSEABLE_VALUES)
    assert (
        evaluate_expression(
            spark, lambda text: parse_as_type(text, data_type), expected
        )
        == expected
    )


def test_strict_integer_parsing_rejects_whitespace_and_decimals(spark):
    expected = {
        "+12": 12,
        "-0": 0,
        " 12": None,
        "12\n": None,
        "12.0": None,
        "2147483648": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: parse_strict_integer(text, INT), expected
        )
        == expected
    )


def test_batch_dates_require_exactly_eight_digits(spark):
    expected = {
        "20250301": date(2025, 3, 1),
        "20250230": None,
        "2025-03-01": None,
        "202503011": None,
        "": None,
    }
    assert evaluate_expression(spark, compact_date, expected) == expected


def test_unsupported_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="double"):
        parse_as_type(F.lit("1"), DOUBLE)
