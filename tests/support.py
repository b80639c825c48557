"""Test helpers for comparing results and querying data folders with DuckDB."""

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

TABLES = (
    "payroll_raw",
    "payroll_feed",
    "export_lines",
    "wh_fact",
    "wh_changes",
    "wh_employee",
    "wh_agency",
    "wh_title",
    "wh_location",
    "wh_time",
)
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
        )
    return connection


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, ordered: bool = False
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} instead of {expected.columns}, {types}"
        assert_same_rows(df, expected.fetchall(), ordered)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def watching_writes(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the physical plan of every Parquet write within the context."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
