"""Streaming jobs that maintain small aggregate tables. Each micro-batch overwrites the whole table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, row_number, to_date
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.cells import parse_money
from starmart.functions.labels import label
from starmart.functions.pay import gross_pay
from starmart.operators.aggregates import group_sum
from starmart.operators.cleaning import normalize_missing
from starmart.operators.ranking import descending_rank_order
from starmart.plans.intake.records import get_valid_records
from starmart.plans.reports.spending import rank_agencies_by_overtime
from starmart.schema import AGENCY, FACT_TABLE, LOCATION, MONEY_TOTAL_TYPE, RAW_COLUMNS
from starmart.scratch import materialize
from starmart.sources.releases import Release
from starmart.star import Star
from starmart.streaming.records import with_deduplication
from starmart.streaming.runtime import create_tables, publish_batches

YEARLY_PAYROLL_TABLE = "yearly_payroll"
FEED_HEALTH_TABLE = "feed_health"
OVERTIME_RANKING_TABLE = "top_overtime_agencies"


def yearly_payroll(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain record counts and pay totals per fiscal year and borough. Duplicate records are counted once."""
    measures = {
        "fact_rows": lit(1),
        "total_salary": "regular_gross_paid",
        "gross_pay": gross_pay(),
    }

    def compute_totals(records: DataFrame) -> DataFrame:
        return group_sum(
            records, ["fiscal_year", label("borough").alias(LOCATION.label)], **measures
        )

    def merge_totals(release: Release, records: DataFrame) -> None:
        combined = release.table(YEARLY_PAYROLL_TABLE).unionByName(
            compute_totals(records)
        )
        release.replace(
            YEARLY_PAYROLL_TABLE,
            group_sum(combined, ["fiscal_year", LOCATION.label], *measures),
        )

    create_tables(
        feed.sparkSession,
        target,
        {YEARLY_PAYROLL_TABLE: compute_totals(get_valid_records(feed)).schema},
    )
    return publish_batches(
        feed, "append", with_deduplication(merge_totals), target, every
    )


def feed_health(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain metrics on volume, late arrivals, missing values and salary quality per issue date.

    No watermark is set, so late data always updates its date. The state holds one row per date.
    """
    row_metrics = normalize_missing(feed, RAW_COLUMNS).select(
        to_date("issued_at").alias("issue_day"),
        expr("received_at > issued_at + INTERVAL 24 HOURS").alias("is_late"),
        expr(" + ".join(f"int({column} IS NULL)" for column in RAW_COLUMNS)).alias(
            "missing"
        ),
        "base_salary",
        parse_money("base_salary").alias("salary"),
    )
    daily_metrics = row_metrics.groupBy("issue_day").agg(
        count("*").alias("row_count"),
        count_if("is_late").alias("late_rows"),
        F.sum("missing").alias("missing_cells"),
        count("salary").alias("valid_salaries"),
        (count("base_salary") - count("salary")).alias("bad_salaries"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )

    def overwrite_metrics(release: Release, metrics: DataFrame) -> None:
        release.replace(FEED_HEALTH_TABLE, metrics)

    create_tables(feed.sparkSession, target, {FEED_HEALTH_TABLE: daily_metrics.schema})
    return publish_batches(daily_metrics, "complete", overwrite_metrics, target, every)


def top_overtime_agencies(
    fact: DataFrame,
    agencies: DataFrame,
    target: str,
    every: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the top `k` agencies by overtime pay from a stream of fact rows.

    The state holds one sum per agency id. None is evicted, as negative amounts can move any agency into the top `k`.
    """

    def update_ranking(release: Release, sums: DataFrame) -> None:
        top_k = rank_agencies_by_overtime(
            Star.of({FACT_TABLE: materialize(sums), AGENCY.table: agencies}), k
        )
        rank = row_number().over(
            Window.orderBy(*descending_rank_order("overtime_cost", AGENCY.label))
        )
        release.replace(OVERTIME_RANKING_TABLE, top_k.select(rank.alias("place"), "*"))

    ranking_schema = (
        f"place int, {AGENCY.label} string, overtime_cost {MONEY_TOTAL_TYPE}"
    )
    create_tables(fact.sparkSession, target, {OVERTIME_RANKING_TABLE: ranking_schema})
    return publish_batches(
        group_sum(fact, [AGENCY.id], total_ot_paid="total_ot_paid"),
        "complete",
        update_ranking,
        target,
        every,
    )
