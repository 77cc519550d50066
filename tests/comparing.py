"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "readings",
    "summaries",
    "arrivals",
    "reading_lines",
    "lookups",
    "poll_log",
    "events",
)
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def read_table_rows(data_dir: str | Path, name: str, row_type: type) -> list:
    """Read an input table as named tuples."""
    return [
        row_type(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(data) if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that ``result_df`` matches the schema and rows of a DuckDB query, and return the row count."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        assert result_df.columns == expected.columns
        assert [
            DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
        ] == list(map(str, expected.types))
        rows = expected.fetchall()
    assert_same_rows(result_df, rows)
    return len(rows)


def _sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
