"""Payroll metric definitions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from starmart.schema import UNKNOWN


def gross_pay() -> Column:
    """Return the sum of regular gross pay, overtime pay and other pay."""
    return expr("regular_gross_paid + total_ot_paid + total_other_pay")


def total_compensation() -> Column:
    """Return the sum of base salary, overtime pay and other pay."""
    return expr("base_salary + total_ot_paid + total_other_pay")


def has_overtime() -> Column:
    """Return whether overtime hours were worked, regardless of overtime pay."""
    return expr("ot_hours > 0")


def has_employee_name() -> Column:
    """Return false for the placeholder employee that represents everyone whose name is redacted."""
    return (col("last_name") != UNKNOWN) | (col("first_name") != UNKNOWN)


def start_year() -> Column:
    """Return the fiscal year of the start date. Fiscal year Y ends on June 30 of Y."""
    return expr("year(agency_start_date) + int(month(agency_start_date) >= 7)")


def years_of_service() -> Column:
    """Return completed years from the start date to the fiscal year end, or null if the start is unknown or later."""
    years = col("fiscal_year") - start_year()
    return when(years >= 0, years)
