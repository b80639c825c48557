"""Readers for the input tables in a data directory.

Each table is stored as `<name>.parquet`, which may be a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.schema import (
    CHANGES_SCHEMA,
    FEED_SCHEMA,
    HEADERS,
    LINE_ARCHIVE_SCHEMA,
    OPTIONAL_COLUMNS,
)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table from `folder`. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).where(lit(False)).select(*null_columns)


def select_export_columns(df: DataFrame) -> DataFrame:
    """Select the 16 export columns as strings, matching by column name or file header.

    Raises `ValueError` if any column other than the middle initial is missing.
    """
    if df.dtypes == [(column, "string") for column in HEADERS]:
        return df
    available_columns = set(df.columns)
    source_names = {
        column: column if column in available_columns else header
        for column, header in HEADERS.items()
    }
    missing = [
        column
        for column, source in source_names.items()
        if source not in available_columns
    ]
    missing_required = [column for column in missing if column not in OPTIONAL_COLUMNS]
    if missing_required:
        raise ValueError(
            f"The export lacks these columns: {', '.join(missing_required)}"
        )
    exprs = {
        column: lit(None) if column in missing else col(source)
        for column, source in source_names.items()
    }
    return df.select(
        *(expr.cast("string").alias(column) for column, expr in exprs.items())
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, `payroll_raw`: one row of raw strings per person, job and fiscal year."""
    return select_export_columns(read_table(spark, folder, "payroll_raw"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read `payroll_feed`: raw records with their delivery ID and arrival timestamp."""
    return read_table(spark, folder, "payroll_feed", FEED_SCHEMA)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read `wh_changes`: upserts and deletes of fact records."""
    return read_table(spark, folder, "wh_changes", CHANGES_SCHEMA)


def read_line_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read `export_lines`: CSV export files archived as one row per line."""
    return read_table(spark, folder, "export_lines", LINE_ARCHIVE_SCHEMA)
