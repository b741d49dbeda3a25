"""Helpers to collect Spark results and compare them with expected rows or DuckDB output."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.schemas import TEXT, build_schema
from stayledger.session import create_local_df

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as tuples, preserving row order. Arrow avoids converting timestamps to the system time zone."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect ``df`` as one dictionary per row."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return sorted(value for (value,) in collect_rows(df.select(column)))


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Map each text to the result of ``expression``. The shuffle forces evaluation in tasks, not in the optimizer."""
    df = create_local_df(
        spark, [{"text": text} for text in texts], build_schema(text=TEXT)
    ).repartition(1)
    return dict(collect_rows(df.withColumn("result", expression(F.col("text")))))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string, using the given ``explain`` mode."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered_by: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql``, and its row order on the ``ordered_by`` columns."""
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [column[:2] for column in run_sql(f"DESCRIBE {sql}", data_dir)]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual = collect_rows(df)
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual, expected)
    for index in map(df.columns.index, ordered_by):
        assert [row[index] for row in actual] == [
            row[index] for row in expected
        ], "wrong order"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
