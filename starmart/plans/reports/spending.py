"""The seven standard spending reports.

All reports group by label, so values that differ only in case or surrounding spaces are grouped together.
Amounts are summed and ranked exactly and cast to double only for output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.pay import gross_pay
from starmart.operators.aggregates import EXACT_MEAN, group_mean, group_sum, pivot_fill
from starmart.operators.labels import label_millions, normalize_labels
from starmart.operators.ranking import sort_report, top_k
from starmart.schema import AGENCY, LOCATION, TIME, TITLE, Dimension
from starmart.star import Star


def yearly_payroll(star: Star) -> DataFrame:
    """Return gross pay per fiscal year, sorted by year."""
    totals = star.totals([TIME], yearly_payroll=gross_pay())
    return _cast_to_double(sort_report(totals, "fiscal_year"), "yearly_payroll")


def top_agencies(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` agencies by regular gross pay."""
    totals = star.totals([AGENCY], total_salary="regular_gross_paid")
    return _cast_to_double(
        top_k(totals, "total_salary", AGENCY.label, k), "total_salary"
    )


def payroll_by_borough(star: Star) -> DataFrame:
    """Return regular gross pay per borough, including 'UNKNOWN', in descending order."""
    totals = star.totals([LOCATION], total_salary="regular_gross_paid")
    return _cast_to_double(
        sort_report(totals, "total_salary", descending=True, ties=[LOCATION.label]),
        "total_salary",
    )


def top_titles(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` job titles by mean base salary across all pay bases."""
    return top_k(mean_salaries(star, [TITLE]), EXACT_MEAN, TITLE.label, k).select(
        TITLE.label, "avg_salary"
    )


def top_overtime_agencies(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` agencies by overtime pay."""
    return _cast_to_double(rank_agencies_by_overtime(star, k), "overtime_cost")


def salary_by_pay_basis(star: Star) -> DataFrame:
    """Return the mean base salary per pay basis, in descending order. Rates are not converted between bases."""
    sums = group_sum(star.fact, ["pay_basis"], salaries="base_salary", rows=lit(1))
    normalized = normalize_labels(sums, {"pay_basis": "cleaned_basis"})
    means = group_mean(
        normalized, ["cleaned_basis"], "salaries", "average_salary", rows="rows"
    )
    ordered = sort_report(means, EXACT_MEAN, descending=True, ties=["cleaned_basis"])
    return ordered.select("cleaned_basis", "average_salary")


def borough_year_payroll(star: Star) -> DataFrame:
    """Return regular gross pay per fiscal year and borough."""
    return _cast_to_double(
        star.totals([TIME, LOCATION], total_salary="regular_gross_paid"), "total_salary"
    )


def borough_year_matrix(star: Star, years: Sequence[int]) -> DataFrame:
    """Pivot each borough's regular gross pay into `pay_<year>` columns, with `text_<year>` labels in millions."""
    matrix = pivot_fill(
        borough_year_payroll(star), LOCATION.label, "fiscal_year", "total_salary", years
    )
    matrix = matrix.toDF(LOCATION.label, *(f"pay_{year}" for year in years))
    return sort_report(
        label_millions(matrix, {f"pay_{year}": f"text_{year}" for year in years}),
        LOCATION.label,
    )


def rank_agencies_by_overtime(star: Star, k: int) -> DataFrame:
    """Return the rows of `top_overtime_agencies` with exact amounts."""
    return top_k(
        star.totals([AGENCY], overtime_cost="total_ot_paid"),
        "overtime_cost",
        AGENCY.label,
        k,
    )


def mean_salaries(star: Star, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the `group_mean` of base salary as `avg_salary`, grouped by the labels of `dimensions`."""
    sums = star.member_sums(dimensions, salaries="base_salary", rows=lit(1))
    return group_mean(
        sums,
        [dimension.label for dimension in dimensions],
        "salaries",
        "avg_salary",
        rows="rows",
    )


def _cast_to_double(report: DataFrame, column: str) -> DataFrame:
    return report.withColumn(column, col(column).cast("double"))
