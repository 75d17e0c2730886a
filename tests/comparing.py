"""Helpers for comparing job results with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in an in-process DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order. Timestamps are timezone-aware."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return in_order(zip(*[column.to_pylist() for column in table.columns], strict=True))


def in_order(rows) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last, as they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        floats = [
            (index, value)
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]
        return non_floats, floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert rows match, including duplicates. If `expected` is a table, check column names too."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
