"""Entry points that replay a data folder's tables through the streaming jobs and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.corrections import TOTALS_TABLE
from starmart.schema import AGENCY, RAW_COLUMNS, STAGING_TABLE
from starmart.scratch import scratch_path
from starmart.sources.export_files import extract_file_id
from starmart.sources.releases import read_published_table
from starmart.sources.tables import read_changes, read_feed, read_line_archive
from starmart.star import Star
from starmart.streaming import figures, loading
from starmart.streaming.replay import replay_files, replay_table


def stream_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage export files as they land, each exactly once across restarts."""
    target = scratch_path(spark, "staging")
    replay_files(
        read_line_archive(spark, folder),
        lambda landing_path: loading.stage_files(spark, landing_path, target),
    )
    return read_published_table(spark, target, STAGING_TABLE).select(
        extract_file_id(), *RAW_COLUMNS
    )


def stream_clean_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate and store the incoming feed. Duplicates are dropped however late they arrive."""
    target = scratch_path(spark, "cleaned")
    replay_table(
        read_feed(spark, folder),
        "delivery_id",
        lambda feed: loading.store_cleaned_records(feed, target),
    )
    return read_published_table(spark, target, loading.CLEANED_TABLE)


def stream_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply corrections to a copy of the fact table as they arrive, and return its yearly totals."""
    target = scratch_path(spark, "corrected")
    star = Star.open(spark, folder)
    replay_table(
        read_changes(spark, folder),
        "change_id",
        lambda changes: loading.merge_changes(changes, star, target),
    )
    return read_published_table(spark, target, TOTALS_TABLE)


def stream_yearly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain pay totals per fiscal year and borough from the incoming feed."""
    target = scratch_path(spark, "totals")
    replay_table(
        read_feed(spark, folder),
        "delivery_id",
        lambda feed: figures.yearly_payroll(feed, target),
    )
    return read_published_table(spark, target, figures.YEARLY_PAYROLL_TABLE)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the incoming feed by issue date: volume, late arrivals, missing values and salary quality."""
    target = scratch_path(spark, "health")
    replay_table(
        read_feed(spark, folder),
        "delivery_id",
        lambda feed: figures.feed_health(feed, target),
    )
    return read_published_table(spark, target, figures.FEED_HEALTH_TABLE)


def stream_top_overtime_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top ten agencies by overtime pay as fact rows are loaded."""
    target = scratch_path(spark, "ranking")
    star = Star.open(spark, folder)
    replay_table(
        star.fact.select("payroll_id", AGENCY.id, "total_ot_paid"),
        "payroll_id",
        lambda fact: figures.top_overtime_agencies(fact, star.members(AGENCY), target),
    )
    return read_published_table(spark, target, figures.OVERTIME_RANKING_TABLE)
