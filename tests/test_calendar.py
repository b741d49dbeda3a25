"""Tests for date filters and date set helpers."""

from datetime import date

import pytest

from stayledger.operators.calendar import (
    collect_distinct_dates,
    is_in_dates,
    to_month_starts,
    include_adjacent_days,
)
from stayledger.schemas import DATE, build_schema
from stayledger.session import create_local_df

EDGE_CASE_DATES = {None, date.min, date(1582, 10, 10), date(2024, 2, 29), date.max}


@pytest.mark.parametrize(
    "chosen",
    [set(), {None}, {date(1582, 10, 10)}, EDGE_CASE_DATES - {None}, EDGE_CASE_DATES],
)
def test_date_filter_and_its_negation_are_complementary(spark, chosen):
    dates_df = create_local_df(
        spark, [{"day": day} for day in EDGE_CASE_DATES], build_schema(day=DATE)
    )
    assert (
        collect_distinct_dates(dates_df.filter(is_in_dates("day", chosen)), "day")
        == chosen
    )
    assert (
        collect_distinct_dates(dates_df.filter(~is_in_dates("day", chosen)), "day")
        == EDGE_CASE_DATES - chosen
    )


def test_to_month_starts_preserves_null():
    assert to_month_starts([None, date(2024, 2, 29), date(2024, 2, 1)]) == {
        None,
        date(2024, 2, 1),
    }


def test_adjacent_days_stay_within_supported_date_range():
    assert include_adjacent_days([date.min, date.max]) == {
        date.min,
        date(1, 1, 2),
        date(9999, 12, 30),
        date.max,
    }
