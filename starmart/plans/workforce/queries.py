"""Entry points for the workforce reports. `folder` holds the warehouse; see `Star.open`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.workforce import careers, earnings, employees
from starmart.star import Star


def employee_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per employee and fiscal year, with total pay and the primary job."""
    return _load_employee_years(spark, folder).drop("agency_start_date")


def employee_raises(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each employee's year-over-year change in base salary."""
    return careers.employee_raises(_load_employee_years(spark, folder))


def headcount_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each agency's yearly change in headcount and pay into stays, arrivals and departures."""
    return careers.headcount_flows(_load_employee_years(spark, folder))


def agency_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count transfers between each pair of agencies, with the total change in gross pay."""
    return careers.agency_transfers(_load_employee_years(spark, folder))


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's job spells: runs of consecutive years in the same agency and title."""
    return careers.position_history(_load_employee_years(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the yearly retention rate of each hire-year cohort."""
    return careers.cohort_retention(_load_employee_years(spark, folder))


def career_path_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fewest observed title changes from each title to the top decile of titles by mean salary."""
    return careers.career_path_distances(_load_employee_years(spark, folder))


def top_earners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` employees by gross pay per agency and fiscal year."""
    return earnings.top_earners(Star.open(spark, folder), k)


def overtime_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each agency's overtime pay is among its employees."""
    return earnings.overtime_concentration(Star.open(spark, folder))


def pay_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pay inequality across employees for each fiscal year."""
    return earnings.pay_inequality(Star.open(spark, folder))


def tenure_pay_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean salary and gross pay by five-year tenure band."""
    return earnings.tenure_pay_bands(_load_employee_years(spark, folder))


def _load_employee_years(spark: SparkSession, folder: str) -> DataFrame:
    return employees.employee_years(Star.open(spark, folder))
