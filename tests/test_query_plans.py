"""Tests for physical plan properties that determine how jobs perform on a large cluster."""

import re

import pytest
from stayledger.analytics.reports import STANDARD_REPORTS
from stayledger.operators.cleaning import cast_bookings
from stayledger.operators.enrichment import to_fact_rows
from stayledger.operators.validation import judge
from stayledger.sources.dataset import Dataset
from tests.compare import get_physical_plan

# The JVM does not JIT-compile methods above this bytecode size. Interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def data(spark, sample_dir, configure) -> Dataset:
    """Return the sample dataset with auto-broadcast disabled, since some tables are only small in tests."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return Dataset(spark, sample_dir)


def test_enrichment_does_not_shuffle_events(data):
    plan = get_physical_plan(
        to_fact_rows(cast_bookings(data.raw_bookings()), data.dimensions())
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_report_prunes_unused_columns(data, name):
    for read_schema in re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(STANDARD_REPORTS[name](data.fact())),
    ):
        assert read_schema.count(":") <= 5


@pytest.mark.parametrize(
    "analysis",
    [*STANDARD_REPORTS.values()],
)
def test_analysis_avoids_cartesian_joins_and_python_udfs(data, analysis):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(analysis(data.fact()))
    )
