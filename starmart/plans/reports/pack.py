"""Publish the seven spending reports with a common, chart-ready schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.aggregates import densify_matrix, group_sum, union_all
from starmart.operators.labels import label_currency, label_millions
from starmart.operators.numbering import assign_sequential_ids
from starmart.operators.ranking import sort_report
from starmart.plans.profiling.health_report import profile_table
from starmart.plans.reports import spending
from starmart.plans.warehouse.load import build_warehouse
from starmart.plans.warehouse.relational import database_star
from starmart.schema import (
    FACT_TABLE,
    LOCATION,
    MONEY_COLUMNS,
    SINGLE_KEY_DIMENSIONS,
    STAGING_TABLE,
)
from starmart.scratch import materialize, scratch_scope
from starmart.session import map_concurrently, run_concurrently
from starmart.sources.database import open_database
from starmart.sources.releases import Release, write_table
from starmart.star import Star

HEAT_MAP_REPORT = "borough_year_payroll"


def report_pack(star: Star, output: str) -> DataFrame:
    """Publish each report as a table under `output`, overwriting the previous run, and return their union.

    The columns are `report`, `place` (row position within the report), `fiscal_year` and `label` (null where
    not applicable), `amount`, and its abbreviated form `amount_text`.
    """
    spark = star.fact.sparkSession
    release = Release.latest(spark, output)
    with scratch_scope(spark):
        # Five reports need only sums, so they share a single scan of the fact table.
        measures = ("regular_gross_paid", "total_ot_paid", "total_other_pay")
        summed = star.with_fact(
            materialize(
                group_sum(star.fact, ["time_id", "agency_id", "location_id"], *measures)
            )
        )
        reports = {
            "yearly_payroll": lambda: spending.yearly_payroll(summed),
            "top_agencies": lambda: spending.top_agencies(summed),
            "payroll_by_borough": lambda: spending.payroll_by_borough(summed),
            "top_titles": lambda: spending.top_titles(star),
            "top_overtime_agencies": lambda: spending.top_overtime_agencies(summed),
            "salary_by_pay_basis": lambda: spending.salary_by_pay_basis(star),
            HEAT_MAP_REPORT: lambda: _build_heat_map(summed),
        }
        map_concurrently(
            spark,
            lambda name: release.replace(name, _to_chart_rows(name, reports[name]())),
            reports,
        )
    return union_all(map(release.publish().table, reports))


def report_from_database(
    spark: SparkSession,
    url: str,
    output: str,
    user: str | None = None,
    password: str | None = None,
    connections: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run `report_pack` on the warehouse in the database at `url`, without modifying the database.

    Required columns are fetched once, so all reports use the same rows. Spark does the grouping and sorting, so
    the database's collation rules for case and padding do not apply. See `open_database` for defaults.
    """
    credentials = {
        name: value
        for name, value in (("user", user), ("password", password))
        if value is not None
    }
    with scratch_scope(spark), open_database(
        spark, url, {**(properties or {}), **credentials}, connections
    ) as source:
        star = database_star(source)
        foreign_keys = (dimension.id for dimension in SINGLE_KEY_DIMENSIONS)
        tables = {
            dimension.table: star.members(dimension)
            for dimension in SINGLE_KEY_DIMENSIONS
        }
        tables[FACT_TABLE] = star.fact.select(
            *foreign_keys, *MONEY_COLUMNS, "pay_basis"
        )
        # Read the tables sequentially to stay within the `connections` limit.
        return report_pack(
            Star.of({name: materialize(table) for name, table in tables.items()}),
            output,
        )


def export_to_reports(raw: DataFrame, target: str) -> DataFrame:
    """Run the full pipeline on a raw export and return the reports in the `report_pack` schema.

    Writes the `profile`, `warehouse` and `reports` folders under `target`. Raises `ValueError` before
    writing anything if the export is missing a required column.
    """
    release = build_warehouse(raw, f"{target}/warehouse")
    # The staging table has the same values as the source, but is columnar and needs no parsing.
    _, reports = run_concurrently(
        release.spark,
        lambda: write_table(
            profile_table(release.table(STAGING_TABLE)),
            f"{target}/profile",
            "health_report",
        ),
        lambda: report_pack(Star.stored_in(release), f"{target}/reports"),
    )
    return reports


def _build_heat_map(star: Star) -> DataFrame:
    cells = densify_matrix(
        spending.borough_year_payroll(star),
        [LOCATION.label],
        "fiscal_year",
        "total_salary",
    )
    return sort_report(cells, LOCATION.label, ties=["fiscal_year"])


def _to_chart_rows(name: str, sorted_report: DataFrame) -> DataFrame:
    """Convert a sorted report to the common schema. Its last column must be the amount."""
    *keys, amount_column = sorted_report.columns
    year = col("fiscal_year") if "fiscal_year" in keys else lit(None)
    label = next((col(key) for key in keys if key != "fiscal_year"), lit(None))
    rows = assign_sequential_ids(sorted_report, "place").select(
        lit(name).alias("report"),
        col("place").cast("int"),
        year.cast("int").alias("fiscal_year"),
        label.cast("string").alias("label"),
        col(amount_column).alias("amount"),
    )
    if name == HEAT_MAP_REPORT:
        return label_millions(rows, {"amount": "amount_text"})
    return label_currency(rows, "amount", "amount_text")
