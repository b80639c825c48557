"""Label columns for reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.labels import date_key, label, short_currency, whole_millions


def normalize_labels(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Trim, upper-case and rename each string column in `column_mapping`."""
    return df.select(
        *(
            (
                label(column).alias(column_mapping[column])
                if column in column_mapping
                else column
            )
            for column in df.columns
        )
    )


def add_date_key(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a non-null string key for a date column. Missing dates sort last."""
    return df.withColumn(output_column, date_key(col(column)))


def label_currency(report: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add an abbreviated currency label for charts, such as '$22.9B'."""
    return report.withColumn(output_column, short_currency(col(column)))


def label_millions(report: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add a label in whole millions for each amount column in `column_mapping`."""
    return report.withColumns(
        {name: whole_millions(col(column)) for column, name in column_mapping.items()}
    )
