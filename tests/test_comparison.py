"""Tests for snapshot comparison, which follows ``intersectAll`` semantics with a bounded set of digests per task."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.comparison import count_unchanged
from stayledger.plans import queries
from stayledger.schemas import FACT
from tests.compare import get_physical_plan, collect_rows
from tests.rows import fact_event, make_fact_df, fact_row

ALL_NULL_ROW = dict.fromkeys(FACT.names)
# Synthetic pairs of distinct rows that would collide if their values were naively concatenated.
NEARLY_EQUAL_PAIRS = [
    (fact_row(city=None), fact_row(city="")),
    (fact_row(room_type=None), fact_row(room_type="-1")),
    (fact_row(city="a|b", country="c"), fact_row(city="a", country="b|c")),
    (fact_row(city="a", country=None), fact_row(city=None, country="a")),
    (fact_row(city="porto"), fact_row(city="porto ")),
    (fact_event("A", "2025-03-09 02:30:00"), fact_event("A", "2025-03-09 03:30:00")),
    (
        fact_event("A", "2025-03-01 10:00:00.000001"),
        fact_event("A", "2025-03-01 10:00:00.000002"),
    ),
]


def count_unchanged_by_currency(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return count_unchanged(before_df, after_df, "currency", ["booking_id"], 100)


@pytest.mark.parametrize("huge", [False, True])
def test_counts_only_identical_rows_including_duplicates(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    before_rows, after_rows = zip(*NEARLY_EQUAL_PAIRS, strict=True)
    before_df = make_fact_df(
        spark,
        [
            *before_rows,
            *[fact_row()] * 30,
            *[ALL_NULL_ROW] * 2,
            fact_row(currency="USD"),
        ],
    )
    after_df = make_fact_df(
        spark, [*after_rows, *[fact_row()] * 20, *[ALL_NULL_ROW] * 3]
    )
    assert dict(
        collect_rows(before_df.intersectAll(after_df).groupBy("currency").count())
    ) == {"EUR": 20, None: 2}
    assert dict(collect_rows(count_unchanged_by_currency(before_df, after_df))) == {
        "EUR": 20,
        None: 2,
        "USD": 0,
    }


def test_compares_strings_bytewise(spark):
    # Deliberately malformed: neither byte is valid UTF-8.
    cities = (F.unhex(F.lit(byte)).cast("string") for byte in ("E8", "E9"))
    before_df, after_df = (
        make_fact_df(spark, [fact_row()]).withColumn("city", city) for city in cities
    )
    assert collect_rows(count_unchanged_by_currency(before_df, after_df)) == [
        ("EUR", 0)
    ]


def test_comparison_with_empty_table_has_no_unchanged_rows(spark):
    empty_df = make_fact_df(spark, [])
    assert collect_rows(
        count_unchanged_by_currency(empty_df, make_fact_df(spark, [fact_row()]))
    ) == [("EUR", 0)]
    assert collect_rows(count_unchanged_by_currency(empty_df, empty_df)) == []


def test_duplicates_are_partially_aggregated_before_shuffle(spark, as_if_huge):
    duplicates_df = make_fact_df(spark, [fact_row()] * 30)
    assert re.search(
        r"Exchange .*_digest.*\n.*HashAggregate.*partial_count",
        get_physical_plan(count_unchanged_by_currency(duplicates_df, duplicates_df)),
    )
