"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fuelstats.queries import plain_sql
from tests.builders import settings

TABLES = (
    "ratings_raw",
    "rating_history",
    "rating_revisions",
    "rating_feed",
    "rating_files",
)


def run_plain_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(plain_sql.build_statement(query_name)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_plain_sql(
    df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``df`` matches the columns, types and rows of the query's reference SQL."""
    actual = df.toArrow()
    expected = run_plain_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows its Parquet scans read after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
