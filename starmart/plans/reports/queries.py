"""Entry points for the reports. `folder` is the warehouse directory; see `Star.open`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.reports import agencies, estimates, pack, salaries, spending
from starmart.scratch import scratch_path
from starmart.sources.releases import write_table
from starmart.sources.tables import read_export
from starmart.star import Star

MATRIX_YEARS = (2014, 2015, 2016, 2017)


def yearly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Return total pay per fiscal year."""
    return spending.yearly_payroll(Star.open(spark, folder))


def top_agencies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` agencies by regular gross pay."""
    return spending.top_agencies(Star.open(spark, folder), k)


def payroll_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular gross pay per work borough."""
    return spending.payroll_by_borough(Star.open(spark, folder))


def top_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` job titles by mean base salary."""
    return spending.top_titles(Star.open(spark, folder), k)


def top_overtime_agencies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` agencies by overtime pay."""
    return spending.top_overtime_agencies(Star.open(spark, folder), k)


def salary_by_pay_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean base salary per pay basis."""
    return spending.salary_by_pay_basis(Star.open(spark, folder))


def borough_year_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular gross pay per fiscal year and borough."""
    return spending.borough_year_payroll(Star.open(spark, folder))


def borough_year_matrix(
    spark: SparkSession, folder: str, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Pivot each borough's regular gross pay by fiscal year, with labels in whole millions."""
    return spending.borough_year_matrix(Star.open(spark, folder), years)


def report_pack(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run the seven spending reports and save them under `target`, sorted and labelled for charts."""
    return pack.report_pack(
        Star.open(spark, folder), target or scratch_path(spark, "reports")
    )


def export_to_reports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Profile the export, load it into a new warehouse and save the seven reports, all under `target`."""
    return pack.export_to_reports(
        read_export(spark, folder), target or scratch_path(spark, "run")
    )


def agency_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agency's yearly pay with its share, rank and year-over-year growth."""
    return agencies.agency_year_growth(Star.open(spark, folder))


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return pay for every combination of year, agency and borough, with all subtotals."""
    return agencies.spend_cube(Star.open(spark, folder))


def overtime_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Return overtime cost and share by year and agency, and count rows with inconsistent overtime hours and pay."""
    return agencies.overtime_burden(Star.open(spark, folder))


def top_titles_per_agency(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return each agency's top `k` job titles by mean base salary."""
    return agencies.top_titles_per_agency(Star.open(spark, folder), k)


def annualized_title_salary(
    spark: SparkSession,
    folder: str,
    units_per_year: Mapping[str, int] = salaries.PAY_PERIODS_PER_YEAR,
) -> DataFrame:
    """Return the mean salary per job title, annualizing daily, hourly and term rates before averaging."""
    return salaries.annualized_title_salary(Star.open(spark, folder), units_per_year)


def salary_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact salary percentiles per job title and pay basis."""
    return salaries.salary_percentiles(Star.open(spark, folder))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose base salary is an outlier for their job title and pay basis."""
    return salaries.salary_outliers(Star.open(spark, folder))


def slipped_decimal_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return salary outliers likely caused by a misplaced decimal point, each with a suggested correction."""
    return salaries.find_misplaced_decimal_points(Star.open(spark, folder))


def approx_headcount_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write compact headcount summaries per agency and year, and use them to estimate headcount at every grain."""
    summaries = estimates.headcount_summaries(Star.open(spark, folder))
    stored = write_table(
        summaries, target or scratch_path(spark, "summaries"), "headcount_summaries"
    )
    return estimates.headcount_rollup(stored)


def approx_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate gross pay quantiles per fiscal year and borough."""
    return estimates.pay_quantiles(Star.open(spark, folder))


def stratified_audit_sample(
    spark: SparkSession, folder: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample for manual audit, stratified by agency and year, with sampling weights."""
    return estimates.stratified_audit_sample(Star.open(spark, folder), size, seed)
