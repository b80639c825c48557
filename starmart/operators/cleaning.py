"""Row-level cleaning operators. All support streaming DataFrames, and only `dedupe_rows` shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from starmart.functions.cells import (
    MISSING_VALUE_MARKERS,
    parse_date,
    parse_hours,
    parse_money,
    parse_year,
    present,
)


def normalize_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    spellings: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with null in `columns`, which defaults to all string columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({column: present(column, spellings) for column in columns})


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop `columns`, ignoring any that do not exist."""
    return df.drop(*columns)


def fill_text(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Fill nulls in string columns with `value`."""
    return df.fillna(value, list(columns))


def fill_numeric(df: DataFrame, columns: Sequence[str], value: int = 0) -> DataFrame:
    """Fill nulls in numeric columns with `value`, preserving the column types."""
    return df.fillna(value, list(columns))


def clean_money(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse currency strings as amounts in cents; unparseable values become null."""
    return df.withColumns({column: parse_money(column) for column in columns})


def clean_hours(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as hours; unparseable values become null."""
    return df.withColumns({column: parse_hours(column) for column in columns})


def clean_years(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as years; unparseable values become null."""
    return df.withColumns({column: parse_year(column) for column in columns})


def clean_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse strings as dates, trying `formats` after the default ones; unparseable values become null."""
    return df.withColumns({column: parse_date(column, formats) for column in columns})


def filter_min_salary(df: DataFrame, column: str, minimum: int = 1) -> DataFrame:
    """Keep rows where the amount in `column` is at least `minimum`."""
    return df.where(col(column) >= minimum)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is not null."""
    return df.where(isnotnull(column))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Deduplicate the whole table on all columns, treating nulls as equal.

    Duplicates are dropped within each task before the shuffle, so a heavily duplicated row causes no partition skew.
    """
    return df.distinct()
