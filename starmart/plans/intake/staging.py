"""Stage raw source data so that downstream steps can be rerun or audited."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.cleaning import normalize_missing
from starmart.schema import RAW_COLUMNS, STAGING_TABLE
from starmart.scratch import scratch_scope
from starmart.session import map_concurrently
from starmart.sources.export_files import ExportFiles
from starmart.sources.releases import Release, write_table
from starmart.sources.tables import select_export_columns

REJECTED_LINES_TABLE = "rejected_lines"

log = logging.getLogger(__name__)


def build_staging_rows(raw_df: DataFrame) -> DataFrame:
    """Select the 16 raw columns as strings, unchanged except that missing values become null."""
    return normalize_missing(select_export_columns(raw_df), RAW_COLUMNS)


def load_staging(raw_df: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Overwrite the staging table under `target` and return the written table and its row count."""
    staged_df = write_table(build_staging_rows(raw_df), target, STAGING_TABLE)
    row_count = staged_df.count()
    log.info("Staged %d rows under %s", row_count, target)
    return staged_df, row_count


def stage_export_files(
    spark: SparkSession, path: str, target: str, multiline: bool = False
) -> DataFrame:
    """Overwrite the staging table under `target` with the records from the files at `path`, and return it.

    Each row includes its `source_file`. Rejected records are written in full to `REJECTED_LINES_TABLE`, which is
    overwritten in the same release. With `multiline`, quoted fields may contain line breaks.
    """
    release = Release.latest(spark, target)
    with scratch_scope(spark):
        files = ExportFiles.from_folder(spark, path, multiline=multiline)
        tables = {
            STAGING_TABLE: files.records(),
            REJECTED_LINES_TABLE: files.rejected_lines(),
        }
        map_concurrently(
            spark, lambda name: release.replace(name, tables[name]), tables
        )
    return release.publish().table(STAGING_TABLE)


def quarantine_lines(files: ExportFiles, target: str) -> DataFrame:
    """Overwrite the table of malformed lines (file, line number, reason and text) under `<target>/quarantine`."""
    return write_table(
        files.rejected_lines(), f"{target}/quarantine", REJECTED_LINES_TABLE
    )
