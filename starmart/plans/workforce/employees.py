"""Employee-level rollups of the fact table, excluding rows with an unknown year or employee, or a redacted name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lead,
    lit,
    struct,
    when,
)

from starmart.functions.labels import label
from starmart.functions.pay import gross_pay, has_employee_name
from starmart.operators.aggregates import group_sum
from starmart.schema import AGENCY, EMPLOYEE, MONEY_TOTAL_TYPE, TIME, TITLE
from starmart.star import Star


def employee_years(star: Star) -> DataFrame:
    """Return one row per employee and fiscal year with totals, primary job attributes and the start date.

    The primary job is the record with the highest regular gross pay, with ties broken by lowest `payroll_id`. The
    result is partitioned by employee, so windows over an employee's years need no further shuffle.
    """
    # Structs compare field by field, and the bitwise complement reverses the order of the ids.
    job = expr(
        "struct(regular_gross_paid, ~payroll_id AS earliness, base_salary, title_id, pay_basis, leave_status)"
    )
    agency_totals = _aggregate_by_employee_year_agency(
        star,
        count("*").alias("rows"),
        F.sum(gross_pay()).alias("gross"),
        F.max(job).alias("job"),
    )
    yearly_totals = agency_totals.groupBy(
        "employee_id", "fiscal_year", "agency_start_date"
    ).agg(
        F.sum("rows").alias("fact_rows"),
        F.sum("gross").cast(MONEY_TOTAL_TYPE).alias("gross_pay"),
        count_distinct(AGENCY.label).cast("int").alias("agencies"),
        F.max(struct("job", AGENCY.label)).alias("main"),
    )
    return star.with_labels(
        yearly_totals.select("*", "main.job.*"), [TITLE], "left"
    ).select(
        "employee_id",
        "fiscal_year",
        "fact_rows",
        "gross_pay",
        "agencies",
        "base_salary",
        f"main.{AGENCY.label}",
        TITLE.label,
        label("pay_basis").alias("cleaned_basis"),
        label("leave_status").alias("cleaned_status"),
        "agency_start_date",
    )


def employee_agency_pay(star: Star, amount: Column | str) -> DataFrame:
    """Sum `amount` as `pay` per employee, fiscal year and agency, including the employee's name."""
    agency_totals = _aggregate_by_employee_year_agency(
        star, F.sum(amount).alias("pay")
    ).where("has_agency")
    return group_sum(
        agency_totals,
        ["employee_id", "last_name", "first_name", "fiscal_year", AGENCY.label],
        "pay",
    )


def employee_year_pay(star: Star) -> DataFrame:
    """Compute only the `gross_pay` of `employee_years`, avoiding the cost of selecting the primary job."""
    agency_totals = _aggregate_by_employee_year_agency(
        star, F.sum(gross_pay()).alias("gross")
    )
    return group_sum(agency_totals, ["employee_id", "fiscal_year"], gross_pay="gross")


def previous_year(*columns: str) -> Column:
    """Return a struct of the employee's `columns` in the previous fiscal year, or null if there is no such row."""
    return _adjacent_year(-1, columns)


def next_year(*columns: str) -> Column:
    """Return a struct of the employee's `columns` in the next fiscal year, or null if there is no such row."""
    return _adjacent_year(1, columns)


def _adjacent_year(offset: int, columns: tuple[str, ...]) -> Column:
    employee_window = Window.partitionBy("employee_id").orderBy("fiscal_year")
    is_adjacent = lead("fiscal_year", offset).over(employee_window) - offset == col(
        "fiscal_year"
    )
    return when(is_adjacent, lead(struct(*columns), offset).over(employee_window))


def _aggregate_by_employee_year_agency(star: Star, *aggregates: Column) -> DataFrame:
    """Aggregate by employee, year and agency id, then join the dimensions; `has_agency` is null if unmatched.

    Pre-aggregating avoids join skew: even an employee id with a third of all rows is reduced to a few rows.
    """
    return (
        star.fact.groupBy(EMPLOYEE.id, TIME.id, AGENCY.id)
        .agg(*aggregates)
        .join(star.members(TIME).where("fiscal_year IS NOT NULL"), TIME.id)
        .join(
            star.labels(AGENCY).withColumn("has_agency", lit(True)), AGENCY.id, "left"
        )
        .repartition(EMPLOYEE.id)
        .join(star.members(EMPLOYEE).where(has_employee_name()), EMPLOYEE.id)
    )
