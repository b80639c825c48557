"""Entry points for small example reports. Each demonstrates one reporting operator as a template for new reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.pay import gross_pay
from starmart.operators import aggregates, labels, ranking
from starmart.plans.reports.queries import MATRIX_YEARS
from starmart.schema import AGENCY, TIME, TITLE
from starmart.star import Star

_NORMALIZED_COLUMNS = {"pay_basis": "cleaned_basis", "leave_status": "cleaned_status"}


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each fact row's pay basis and leave status for reporting."""
    return labels.normalize_labels(
        Star.open(spark, folder).fact.select("payroll_id", *_NORMALIZED_COLUMNS),
        _NORMALIZED_COLUMNS,
    )


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross pay per pay basis and leave status."""
    fact = labels.normalize_labels(Star.open(spark, folder).fact, _NORMALIZED_COLUMNS)
    return aggregates.group_sum(
        fact, list(_NORMALIZED_COLUMNS.values()), gross_pay=gross_pay()
    )


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean regular gross pay per leave status."""
    fact = labels.normalize_labels(Star.open(spark, folder).fact, _NORMALIZED_COLUMNS)
    means = aggregates.group_mean(
        fact, ["cleaned_status"], "regular_gross_paid", "avg_regular_pay"
    )
    return means.drop(aggregates.EXACT_MEAN)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all agencies sorted by gross pay in descending order."""
    totals = Star.open(spark, folder).totals([AGENCY], gross_pay=gross_pay())
    return ranking.sort_report(
        totals, "gross_pay", descending=True, ties=[AGENCY.label]
    )


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` job titles by total gross pay."""
    return ranking.top_k(
        Star.open(spark, folder).totals([TITLE], gross_pay=gross_pay()),
        "gross_pay",
        TITLE.label,
        k,
    )


def label_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross pay per job title with an abbreviated currency label for charts."""
    totals = Star.open(spark, folder).totals([TITLE], gross_pay=gross_pay())
    return labels.label_currency(totals, "gross_pay", "amount_text")


def pivot_fill(
    spark: SparkSession, folder: str, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Pivot each agency's gross pay by fiscal year, filling missing combinations with 0."""
    totals = Star.open(spark, folder).totals([AGENCY, TIME], gross_pay=gross_pay())
    matrix = aggregates.pivot_fill(
        totals, AGENCY.label, "fiscal_year", "gross_pay", years
    )
    return matrix.toDF(AGENCY.label, *(f"pay_{year}" for year in years))


def label_millions(
    spark: SparkSession, folder: str, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Return the agency-by-year pivot table with heat map labels in whole millions."""
    return labels.label_millions(
        pivot_fill(spark, folder, years),
        {f"pay_{year}": f"text_{year}" for year in years},
    )
