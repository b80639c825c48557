"""Reports on the distribution of pay across employees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor

from starmart.functions.exact import ratio
from starmart.functions.pay import gross_pay, years_of_service
from starmart.operators.distribution import (
    build_cumulative_distribution,
    gini,
    min_rows_for_half_total,
    top_share,
)
from starmart.operators.ranking import descending_rank_order, top_k_per_group
from starmart.plans.workforce.employees import employee_agency_pay, employee_year_pay
from starmart.schema import AGENCY
from starmart.star import Star

_AGENCY_YEAR_KEYS = ("fiscal_year", AGENCY.label)


def top_earners(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` employees by gross pay per agency and fiscal year."""
    top_k = top_k_per_group(
        employee_agency_pay(star, gross_pay()),
        _AGENCY_YEAR_KEYS,
        descending_rank_order("pay", "employee_id"),
        k,
    )
    return top_k.select(
        *_AGENCY_YEAR_KEYS,
        "place",
        "employee_id",
        "last_name",
        "first_name",
        top_k.pay.alias("gross_pay")
    )


def overtime_concentration(star: Star) -> DataFrame:
    """Compute the top decile's share of overtime pay and the fewest earners covering half, per year and agency."""
    overtime_star = star.with_fact(star.fact.where("total_ot_paid != 0"))
    earners = employee_agency_pay(overtime_star, "total_ot_paid").where("pay > 0")
    return (
        build_cumulative_distribution(earners, _AGENCY_YEAR_KEYS, "pay")
        .groupBy(*_AGENCY_YEAR_KEYS)
        .agg(
            F.max("group_rows").alias("earners"),
            F.max("group_amount").alias("overtime_cost"),
            top_share(one_in=10).alias("top_tenth_share"),
            min_rows_for_half_total().alias("earners_for_half"),
        )
    )


def pay_inequality(star: Star) -> DataFrame:
    """Compute each year's Gini coefficient and top 1% pay share among employees with positive pay."""
    return (
        build_cumulative_distribution(
            employee_year_pay(star).where("gross_pay > 0"), ["fiscal_year"], "gross_pay"
        )
        .groupBy("fiscal_year")
        .agg(
            F.max("group_rows").alias("employees"),
            F.max("group_amount").alias("gross_pay"),
            gini().alias("gini"),
            top_share(one_in=100).alias("top_percent_share"),
        )
    )


def tenure_pay_bands(employee_years: DataFrame, band_years: int = 5) -> DataFrame:
    """Compute mean salary and gross pay per fiscal year, pay basis and tenure band of `band_years` years."""
    tenure_band = (
        (floor(years_of_service() / band_years) * band_years)
        .cast("int")
        .alias("tenure_from")
    )
    employee_count = count("*")
    return employee_years.groupBy("fiscal_year", "cleaned_basis", tenure_band).agg(
        employee_count.alias("employees"),
        ratio(F.sum("base_salary"), employee_count).alias("avg_salary"),
        ratio(F.sum("gross_pay"), employee_count).alias("avg_gross"),
    )
