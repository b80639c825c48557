"""Spending by agency and year. Window functions run on pre-aggregated totals, with one row per agency and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping_id, lag, lit, rank, when

from starmart.functions.exact import ratio
from starmart.functions.pay import gross_pay, has_overtime, total_compensation
from starmart.operators.aggregates import EXACT_MEAN
from starmart.operators.ranking import descending_rank_order, top_k_per_group
from starmart.plans.reports.spending import mean_salaries
from starmart.schema import AGENCY, LOCATION, TIME, TITLE
from starmart.star import Star


def agency_year_pay(star: Star) -> DataFrame:
    """Return `fact_rows`, `gross_pay` and `prior_gross` (previous year's pay, if any) per agency and non-null year."""
    totals = star.totals([TIME, AGENCY], fact_rows=lit(1), gross_pay=gross_pay()).where(
        "fiscal_year IS NOT NULL"
    )
    agency_window = Window.partitionBy(AGENCY.label).orderBy("fiscal_year")
    is_consecutive_year = lag("fiscal_year").over(agency_window) + 1 == col(
        "fiscal_year"
    )
    return totals.withColumn(
        "prior_gross", when(is_consecutive_year, lag("gross_pay").over(agency_window))
    )


def agency_year_growth(star: Star) -> DataFrame:
    """Return each agency's yearly pay with its share of the year's total, rank and year-over-year growth."""
    pay = col("gross_pay")
    prior_pay = col("prior_gross")
    year_window = Window.partitionBy("fiscal_year")
    return agency_year_pay(star).select(
        "fiscal_year",
        AGENCY.label,
        pay,
        ratio(pay, F.sum(pay).over(year_window)).alias("year_share"),
        rank().over(year_window.orderBy(pay.desc())).alias("year_rank"),
        prior_pay,
        when(prior_pay > 0, ratio(pay - prior_pay, prior_pay)).alias("growth"),
    )


def spend_cube(star: Star) -> DataFrame:
    """Return totals for every grouping set of year, agency and borough.

    `rolled_up` is a bitmask of the rolled-up dimensions (year = 4, agency = 2, borough = 1) that distinguishes
    subtotals from real nulls. The cube runs on pre-aggregated totals rather than on the fact rows.
    """
    dimensions = [TIME, AGENCY, LOCATION]
    measures = {
        "fact_rows": lit(1),
        "gross_pay": gross_pay(),
        "total_compensation": total_compensation(),
    }
    labels = [dimension.label for dimension in dimensions]
    cube = star.totals(dimensions, **measures).cube(*labels)
    totals = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("rolled_up", *labels, *measures)


def overtime_burden(star: Star) -> DataFrame:
    """Return overtime cost and share by year and agency, and count rows with inconsistent overtime hours and pay."""
    totals = star.totals(
        [TIME, AGENCY],
        fact_rows=lit(1),
        overtime_rows=has_overtime().cast("int"),
        overtime_cost="total_ot_paid",
        gross_pay=gross_pay(),
        paid_without_hours=expr("int(total_ot_paid > 0 AND ot_hours <= 0)"),
        hours_without_pay=expr("int(ot_hours > 0 AND total_ot_paid <= 0)"),
    )
    share = when(col("gross_pay") > 0, ratio(col("overtime_cost"), col("gross_pay")))
    return totals.select(
        "fiscal_year",
        AGENCY.label,
        "fact_rows",
        "overtime_rows",
        "overtime_cost",
        share.alias("overtime_share"),
        "paid_without_hours",
        "hours_without_pay",
    )


def top_titles_per_agency(star: Star, k: int = 10) -> DataFrame:
    """Return each agency's top `k` job titles by mean base salary."""
    means = mean_salaries(star, [AGENCY, TITLE])
    top_titles = top_k_per_group(
        means, [AGENCY.label], descending_rank_order(EXACT_MEAN, TITLE.label), k
    )
    return top_titles.select(
        AGENCY.label,
        "place",
        TITLE.label,
        col("row_count").alias("fact_rows"),
        "avg_salary",
    )
