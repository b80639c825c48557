"""Cleaning rules that convert raw rows into payroll records, for both batch and streaming DataFrames.

Each function passes the columns named in `keep` through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators import cleaning
from starmart.operators.pay import add_derived_columns
from starmart.schema import (
    FILLED_TEXT_COLUMNS,
    HOUR_COLUMNS,
    MEASURES,
    MONEY_COLUMNS,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)

MINIMUM_SALARY = 1


def convert_raw_records(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw columns to their target types, fill missing values and drop the middle initial.

    A missing name, borough or title becomes 'Unknown'; missing or unparseable amounts and hours become 0; an
    unparseable date or year becomes null. Other text keeps its case and whitespace.
    """
    return (
        raw_df.transform(cleaning.normalize_missing, TEXT_COLUMNS)
        .transform(cleaning.fill_text, FILLED_TEXT_COLUMNS, UNKNOWN)
        .transform(cleaning.clean_money, MONEY_COLUMNS)
        .transform(cleaning.clean_hours, HOUR_COLUMNS)
        .transform(cleaning.fill_numeric, MEASURES)
        .transform(cleaning.clean_dates, ["agency_start_date"])
        .transform(cleaning.clean_years, ["fiscal_year"])
        .select(*keep, *RECORD_COLUMNS)
    )


def get_valid_records(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return converted rows with a base salary of at least `MINIMUM_SALARY`. Does not deduplicate or shuffle."""
    return cleaning.filter_min_salary(
        convert_raw_records(raw_df, keep), "base_salary", MINIMUM_SALARY
    )


def clean_payroll(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the valid records and add `total_compensation` and `has_overtime`.

    Deduplication runs after conversion, so rows that differ only in the middle initial or in currency
    formatting also count as duplicates. The `keep` columns are part of the deduplication key.
    """
    return add_derived_columns(cleaning.dedupe_rows(get_valid_records(raw_df, keep)))
