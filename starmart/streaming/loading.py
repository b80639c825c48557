"""Streaming ingestion of export files, raw records and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.intake.staging import REJECTED_LINES_TABLE
from starmart.plans.warehouse import corrections
from starmart.plans.warehouse.dimensions import extend_for_batch
from starmart.plans.warehouse.facts import assign_fact_key, build_fact
from starmart.plans.warehouse.layout import append_fact, create_fact
from starmart.plans.warehouse.maintenance import copy_dimensions
from starmart.schema import (
    CLEANED_COLUMNS,
    DIMENSIONS,
    FACT_TABLE,
    RAW_SCHEMA,
    STAGING_TABLE,
    to_ddl,
)
from starmart.session import run_concurrently
from starmart.sources.export_files import ExportFiles, read_text
from starmart.sources.releases import Release
from starmart.star import Star
from starmart.streaming.records import with_deduplication
from starmart.streaming.runtime import (
    MAX_BATCH_BYTES,
    batched_reader,
    create_tables,
    publish_batches,
)

CLEANED_TABLE = "cleaned_payroll"


def stage_files(
    spark: SparkSession,
    landing_path: str,
    target: str,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append each export file under `landing_path` to the staging table exactly once. Files must arrive complete.

    Malformed lines go to the rejected lines table in the same release. Both tables record the `source_file`.
    """
    schemas = {
        STAGING_TABLE: f"source_file string, {RAW_SCHEMA}",
        REJECTED_LINES_TABLE: "source_file string, line_no bigint, reason string, line_text string",
    }
    create_tables(spark, target, schemas)

    def stage_batch(release: Release, text_df: DataFrame) -> None:
        files = ExportFiles.from_text(text_df)
        run_concurrently(
            spark,
            lambda: release.append(STAGING_TABLE, files.records()),
            lambda: release.append(REJECTED_LINES_TABLE, files.rejected_lines()),
        )

    return publish_batches(
        read_text(batched_reader(spark, batch_bytes), landing_path),
        "append",
        stage_batch,
        target,
        every,
    )


def store_cleaned_records(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate a stream of raw rows, and append the records to `CLEANED_TABLE`."""
    create_tables(feed.sparkSession, target, {CLEANED_TABLE: to_ddl(CLEANED_COLUMNS)})

    def append_batch(release: Release, records: DataFrame) -> None:
        release.append(CLEANED_TABLE, records)

    return publish_batches(
        feed, "append", with_deduplication(append_batch), target, every
    )


def load_warehouse(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally load a stream of raw rows into an initially empty warehouse at `target`.

    Each micro-batch publishes its new dimension members and fact rows in one release, so no fact row is visible
    before the members it references. Existing ids never change.
    """
    spark = feed.sparkSession
    release = Release.latest(spark, target)
    if not release.number:
        for dimension in DIMENSIONS:
            release.create(dimension.table, to_ddl(dimension.columns))
        create_fact(release)
        release.notes.update(last_id=0, last_id_as_of=1)
        release.publish()
    elif "last_id" not in release.notes:
        raise ValueError(
            f"{target} was loaded by another job, so the stream would not recognise its records"
        )

    def load_batch(release: Release, new_records: DataFrame) -> None:
        # The id in the release metadata avoids a fact table scan, unless another job has published since.
        is_last_id_current = release.notes["last_id_as_of"] == release.number
        last_id = (
            release.notes["last_id"]
            if is_last_id_current
            else corrections.get_max_used_id(release)
        )
        records = assign_fact_key(new_records, after=last_id)
        members = extend_for_batch(release, records)
        append_fact(release, build_fact(records, members))
        release.notes.update(
            last_id=last_id + records.count(), last_id_as_of=release.number + 1
        )

    return publish_batches(
        feed, "append", with_deduplication(load_batch), target, every
    )


def merge_changes(
    changes: DataFrame, star: Star, target: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of possibly out-of-order corrections into a copy of the star at `target`.

    After each micro-batch, the fact table and the yearly totals table reflect all changes received so far.
    """
    spark = changes.sparkSession
    release = Release.latest(spark, target)
    if FACT_TABLE not in release.tables:
        run_concurrently(
            spark,
            lambda: copy_dimensions(star, release),
            lambda: corrections.copy_fact(star.fact, release),
        )
        corrections.initialize_totals(release)
        release.publish()
    return publish_batches(changes, "append", corrections.merge_changes, target, every)
