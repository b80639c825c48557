"""Entry points for reading, staging and cleaning an export."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.intake import deliveries, diagnostics, records, staging
from starmart.schema import RAW_COLUMNS
from starmart.scratch import scratch_path
from starmart.sources import export_files
from starmart.sources.releases import write_table
from starmart.sources.tables import read_export, read_feed, read_line_archive


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archived export files and read them into one DataFrame of strings, regardless of file layout."""
    export_path = scratch_path(spark, "export-files")
    export_files.unpack_archive(read_line_archive(spark, folder), export_path)
    return export_files.scan_csv(spark, export_path).select(
        export_files.extract_file_id(), *RAW_COLUMNS
    )


def validate_export_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate each export file's header and lines, and quarantine malformed lines."""
    files = export_files.ExportFiles(read_line_archive(spark, folder), "file_id")
    staging.quarantine_lines(files, target or scratch_path(spark, "intake"))
    return files.summary()


def load_staging(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the export, normalizing missing values to null, and return the staged rows."""
    staged, _ = staging.load_staging(
        read_export(spark, folder), target or scratch_path(spark, "staging")
    )
    return staged


def clean_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed amount and frequency of each distinct currency string in the export."""
    return diagnostics.profile_money_strings(read_export(spark, folder))


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed date and frequency of each distinct start-date string in the export."""
    return diagnostics.profile_date_strings(read_export(spark, folder))


def clean_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the export to typed, deduplicated records with missing values filled and a valid salary."""
    return records.clean_payroll(read_export(spark, folder))


def rejected_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows whose salary is missing, unparseable or below 1, each with a rejection reason."""
    rejected = diagnostics.rejected_rows(read_export(spark, folder))
    return write_table(
        rejected,
        f"{target or scratch_path(spark, 'intake')}/quarantine",
        "rejected_rows",
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's duplicate records and the number of raw variants of each."""
    return diagnostics.duplicate_groups(read_export(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the export's row counts and gross pay across duplicate, salary-rejected and loaded rows."""
    return diagnostics.load_reconciliation(read_export(spark, folder))


def append_deliveries(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the cleaned feed into one table in monthly batches, and return a summary of each batch."""
    loaded_df = deliveries.append_deliveries(
        read_feed(spark, folder), target or scratch_path(spark, "deliveries")
    )
    return deliveries.summarize_batches(loaded_df)


def union_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct dimension values across all deliveries, with their first and last arrival dates."""
    return deliveries.summarize_delivered_members(read_feed(spark, folder))


def resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate deliveries resent under a new id, so that the sender can be notified."""
    return deliveries.find_duplicate_deliveries(read_feed(spark, folder))
