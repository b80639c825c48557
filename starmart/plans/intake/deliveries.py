"""Batch jobs for the delivery feed, whose raw rows include a `delivery_id` and a `received_at` timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    trunc,
)

from starmart.functions.digests import content_fingerprint
from starmart.functions.pay import gross_pay
from starmart.operators.aggregates import group_sum
from starmart.plans.intake.records import clean_payroll, get_valid_records
from starmart.schema import RAW_COLUMNS, SINGLE_KEY_DIMENSIONS
from starmart.scratch import materialize, scratch_scope
from starmart.sources.releases import Release

DELIVERED_TABLE = "delivered_payroll"


def append_deliveries(feed: DataFrame, target: str) -> DataFrame:
    """Load the feed by arrival month: the first month overwrites `DELIVERED_TABLE` and later months append.

    Rows are deduplicated within each `batch_month`, not across months. All months are cleaned in a single
    pass, so the feed is read only once, and are published together. Returns the published table.
    """
    release = Release.latest(feed.sparkSession, target)
    feed_with_month = feed.withColumn(
        "batch_month", trunc(to_date("received_at"), "month")
    )
    with scratch_scope(feed.sparkSession):
        cleaned = materialize(
            clean_payroll(feed_with_month, keep=["batch_month"]), "batch_month"
        )
        months = sorted(
            row.batch_month
            for row in cleaned.select("batch_month").distinct().collect()
        )
        first_batch, *later_batches = [
            cleaned.where(col("batch_month") == month) for month in months
        ] or [cleaned]
        release.replace(DELIVERED_TABLE, first_batch)
        for batch in later_batches:
            release.append(DELIVERED_TABLE, batch)
    return release.publish().table(DELIVERED_TABLE)


def summarize_batches(loaded_df: DataFrame) -> DataFrame:
    """Return the row count, gross pay and cumulative row count for each batch month."""
    monthly_totals = group_sum(
        loaded_df, ["batch_month"], batch_rows=lit(1), gross_pay=gross_pay()
    )
    # The unpartitioned window is safe because it holds only one row per calendar month.
    return monthly_totals.withColumn(
        "total_rows", F.sum("batch_rows").over(Window.orderBy("batch_month"))
    )


def summarize_delivered_members(feed: DataFrame) -> DataFrame:
    """Return the delivery count and first and last arrival dates of each agency, title, borough and year."""
    dimension_values = get_valid_records(
        feed, keep=["delivery_id", "received_at"]
    ).select(
        "delivery_id",
        to_date("received_at").alias("day"),
        *(
            col(dimension.keys[0]).cast("string").alias(dimension.name)
            for dimension in SINGLE_KEY_DIMENSIONS
        ),
    )
    members = dimension_values.unpivot(
        ["delivery_id", "day"], None, "dimension", "member_value"
    )
    return members.groupBy("dimension", "member_value").agg(
        count_distinct("delivery_id").alias("deliveries"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def find_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries whose raw rows exactly match an earlier delivery, identified by `original_id`."""
    fingerprints = materialize(
        feed.groupBy("delivery_id").agg(
            content_fingerprint(RAW_COLUMNS).alias("content"),
            count("*").alias("row_count"),
            F.min("received_at").alias("received_at"),
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min(struct("received_at", "delivery_id")).alias("original")
    )
    return (
        fingerprints.join(materialize(originals), "content")
        .where("delivery_id != original.delivery_id")
        .selectExpr(
            "delivery_id",
            "original.delivery_id AS original_id",
            "row_count",
            "datediff(date(received_at), date(original.received_at)) AS days_later",
        )
    )
