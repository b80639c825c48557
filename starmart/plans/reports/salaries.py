"""What job titles pay: yearly rates, exact salary bands and the records far outside them."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from starmart.functions.exact import ratio
from starmart.functions.labels import label
from starmart.operators.distribution import build_cumulative_distribution, percentile
from starmart.operators.joins import join_null_safe
from starmart.operators.labels import normalize_labels
from starmart.schema import MONEY_TYPE, TITLE
from starmart.scratch import materialize
from starmart.star import Star

# How many units of each pay basis make a working year.
PAY_PERIODS_PER_YEAR = {"PER ANNUM": 1, "PER TERM": 2, "PER DAY": 260, "PER HOUR": 2080}

JOB_KEYS = (TITLE.label, "cleaned_basis")


def annualized_title_salary(
    star: Star, units_per_year: Mapping[str, int] = PAY_PERIODS_PER_YEAR
) -> DataFrame:
    """Per title, the plain mean base salary and the mean yearly rate of the rows with a known pay basis."""
    sums = star.member_sums(
        [TITLE], by=["pay_basis"], salaries="base_salary", rows=lit(1)
    )
    factors = create_map(
        *(lit(part) for entry in units_per_year.items() for part in entry)
    )
    factor = try_element_at(factors, label("pay_basis"))
    rows = F.sum("rows")
    rated_rows = F.sum(when(factor.isNotNull(), col("rows")).otherwise(0))
    return sums.groupBy(TITLE.label).agg(
        rows.alias("fact_rows"),
        ratio(F.sum("salaries"), rows).alias("avg_salary"),
        rated_rows.alias("rated_rows"),
        ratio(F.sum(col("salaries") * factor), rated_rows).alias("avg_yearly_rate"),
    )


def salary_percentiles(
    star: Star, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Exact percentiles `p<percent>` of base salary per title and pay basis; each is a salary that occurs."""
    salaries = star.member_sums([TITLE], by=["pay_basis", "base_salary"], rows=lit(1))
    ladder = build_cumulative_distribution(
        normalize_labels(salaries, {"pay_basis": "cleaned_basis"}),
        JOB_KEYS,
        "base_salary",
        "rows",
    )
    return ladder.groupBy(*JOB_KEYS).agg(
        F.max("group_rows").alias("fact_rows"),
        *(percentile(percent).alias(f"p{percent}") for percent in percents),
    )


def salary_outliers(star: Star, spreads: int = 3, minimum_rows: int = 20) -> DataFrame:
    """The records more than `spreads` interquartile ranges outside the middle half of their title and basis.

    Groups with fewer than `minimum_rows` rows are not tested. Copies of a record appear once.
    """
    salary = col("base_salary")
    margin = expr("p75 - p25") * spreads
    direction = when(salary < col("p25") - margin, "low").when(
        salary > col("p75") + margin, "high"
    )
    judged = _with_job_quartiles(star, minimum_rows).withColumn("direction", direction)
    return judged.where("direction IS NOT NULL").distinct()


def find_misplaced_decimal_points(
    star: Star, times: int = 3, minimum_rows: int = 20
) -> DataFrame:
    """The salaries that a decimal point moved by one or two places would explain.

    Such a salary is over `times` the top of the middle half of its job's salaries, or as far under the bottom.
    `suggested_salary` is the amount so moved. It lies within a fifth of that middle half.
    """
    salary = col("base_salary")
    candidates = (
        (salary * Decimal(10) ** places).try_cast(MONEY_TYPE)
        for places in (-1, 1, -2, 2)
    )
    low = expr("p25 * 0.8")
    high = expr("p75 * 1.2")
    suggestion = coalesce(
        *(when(amount.between(low, high), amount) for amount in candidates)
    )
    far_out = _with_job_quartiles(star, minimum_rows).where(
        (salary * times < col("p25")) | (salary > col("p75") * times)
    )
    return (
        far_out.withColumn("suggested_salary", suggestion)
        .where("suggested_salary IS NOT NULL")
        .distinct()
    )


def _with_job_quartiles(star: Star, minimum_rows: int) -> DataFrame:
    """The salary of each fact row beside the quartiles of its job, if that has `minimum_rows` rows."""
    bands = salary_percentiles(star, (25, 75)).where(col("fact_rows") >= minimum_rows)
    # Stored under the fact's own key, the bands have a known size and meet the fact in a single join.
    bands = materialize(bands.join(star.labels(TITLE), TITLE.label))
    records = star.fact.withColumn("cleaned_basis", label("pay_basis"))
    banded = join_null_safe(records, bands, [TITLE.id, "cleaned_basis"])
    return banded.select("payroll_id", *JOB_KEYS, "base_salary", "p25", "p75")
