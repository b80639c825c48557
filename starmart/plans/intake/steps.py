"""Entry points that run a single cleaning step in isolation to show its effect on an export."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import aggregates, cleaning
from starmart.plans.intake.records import convert_raw_records, get_valid_records
from starmart.schema import (
    EMPLOYEE,
    FILLED_TEXT_COLUMNS,
    HOUR_COLUMNS,
    MEASURES,
    MONEY_COLUMNS,
    OPTIONAL_COLUMNS,
    UNKNOWN,
)
from starmart.scratch import scratch_path
from starmart.sources import releases, tables
from starmart.star import Star


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all missing-value markers in the export with null."""
    return cleaning.normalize_missing(tables.read_export(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the middle initial from the export, since it does not identify an employee."""
    return cleaning.drop_columns(tables.read_export(spark, folder), OPTIONAL_COLUMNS)


def fill_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the export's missing names, boroughs and titles with 'Unknown'. Other missing values become null."""
    return cleaning.fill_text(
        normalize_missing(spark, folder), FILLED_TEXT_COLUMNS, UNKNOWN
    )


def fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six measures of each raw row as numbers, filling missing and unparseable values with 0."""
    measures_df = tables.read_export(spark, folder).select(*MEASURES)
    parsed_df = cleaning.clean_hours(
        cleaning.clean_money(measures_df, MONEY_COLUMNS), HOUR_COLUMNS
    )
    return cleaning.fill_numeric(parsed_df, MEASURES)


def filter_present(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with a non-missing base salary, even if it is unparseable."""
    return cleaning.filter_not_null(normalize_missing(spark, folder), "base_salary")


def filter_min_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converted rows that meet the minimum salary, before deduplication."""
    return get_valid_records(tables.read_export(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the converted rows without applying the minimum salary filter."""
    return cleaning.dedupe_rows(convert_raw_records(tables.read_export(spark, folder)))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (agency, title) pairs in the export's valid records."""
    valid_df = get_valid_records(tables.read_export(spark, folder))
    return aggregates.distinct_members(valid_df, ["agency_name", "title_description"])


def union_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct employees across the warehouse, the export and the feed."""
    source_dfs = (
        get_valid_records(read(spark, folder))
        for read in (tables.read_export, tables.read_feed)
    )
    return aggregates.union_members(
        [Star.open(spark, folder).members(EMPLOYEE), *source_dfs], EMPLOYEE.keys
    )


def write_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all raw rows to one table: overwrite it with the export, then append the feed."""
    target = target or scratch_path(spark, "raw")
    table_name = "all_raw_rows"
    releases.write_table(tables.read_export(spark, folder), target, table_name)
    return releases.write_table(
        tables.select_export_columns(tables.read_feed(spark, folder)),
        target,
        table_name,
        append=True,
    )
