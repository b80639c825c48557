"""Build the full data quality report for an export as a single long-format table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from starmart.operators.cleaning import normalize_missing
from starmart.operators.profiling import (
    profile_columns,
    profile_duplicates_and_cardinality,
)

SALARY_COLUMN = "base_salary"
CATEGORY_COLUMNS = (
    "agency_name",
    "borough",
    "title_description",
    "leave_status",
    "pay_basis",
    "fiscal_year",
)


def profile_table(
    raw_df: DataFrame,
    salary_column: str = SALARY_COLUMN,
    category_columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Profile a table of string columns, returning one row per `section`, `column_name` and `metric`.

    The sections are 'basic' (rows, columns, duplicates), 'types', 'missing', 'salary' and 'unique'. Inferred
    types are reported in `metric_text` and numeric metrics in `metric_value`. The input is not deduplicated.

    The table is scanned twice: once for the additive aggregates and once for the duplicate and distinct counts.
    """
    normalized_df = normalize_missing(raw_df)
    all_columns = lit("*")
    column_name = col("column_name")
    count_metrics_df = _unpivot_metrics(
        profile_duplicates_and_cardinality(normalized_df, category_columns),
        _metric("basic", all_columns, "rows", col("row_count")),
        _metric("basic", all_columns, "columns", lit(len(normalized_df.columns))),
        _metric("basic", all_columns, "duplicates", col("duplicate_rows")),
        *(
            _metric("unique", lit(column), "distinct", col("distinct_values")[index])
            for index, column in enumerate(category_columns)
        ),
    )
    column_metrics_df = _unpivot_metrics(
        profile_columns(normalized_df, salary_column),
        _metric("types", column_name, "type", text=col("inferred_type")),
        _metric("missing", column_name, "count", col("missing_cells")),
        _metric("missing", column_name, "percent", col("missing_percent")),
        _metric("salary", column_name, "valid", col("valid_values")),
        _metric("salary", column_name, "bad", col("bad_values")),
        _metric("salary", column_name, "mean", col("mean_amount")),
        _metric("salary", column_name, "min", col("min_amount")),
        _metric("salary", column_name, "max", col("max_amount")),
    )
    return count_metrics_df.union(
        column_metrics_df.where(
            (col("section") != "salary") | (column_name == salary_column)
        )
    )


def _metric(
    section: str,
    column: Column,
    metric: str,
    value: Column | None = None,
    text: Column | None = None,
) -> Column:
    return struct(
        lit(section).alias("section"),
        column.alias("column_name"),
        lit(metric).alias("metric"),
        lit(value).cast("double").alias("metric_value"),
        lit(text).cast("string").alias("metric_text"),
    )


def _unpivot_metrics(stats_df: DataFrame, *metrics: Column) -> DataFrame:
    return stats_df.select(inline(array(*metrics)))
