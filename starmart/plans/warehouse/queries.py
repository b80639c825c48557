"""Entry points for building, maintaining and auditing the warehouse.

Jobs that modify a warehouse work on a copy at `target`; the tables in `folder` are treated as read-only.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators import audits
from starmart.operators.aggregates import union_all
from starmart.operators.labels import add_date_key
from starmart.operators.pay import add_gross_pay
from starmart.plans.intake.records import clean_payroll, get_valid_records
from starmart.plans.warehouse import (
    catalog,
    constraints,
    corrections,
    dimensions,
    maintenance,
    recovery,
)
from starmart.schema import (
    AGENCY,
    CLEANED_COLUMNS,
    DIMENSIONS,
    EMPLOYEE,
    FACT_BASE_COLUMNS,
    FACT_KEYS,
    FACT_TABLE,
    LENGTH_LIMITS,
    SINGLE_KEY_DIMENSIONS,
    TIME,
    Dimension,
)
from starmart.scratch import scratch_path
from starmart.sources.database import open_database
from starmart.sources.export_files import unpack_archive
from starmart.sources.releases import Release
from starmart.sources.tables import read_changes, read_export, read_line_archive
from starmart.star import FOLDER_NAMES, Star

PAY_BY_LEAVE_STATUS_SQL = """
SELECT fiscal_year,
       upper(trim(leave_status)) AS cleaned_status,
       count(*) AS fact_rows,
       count(DISTINCT employee_id) AS employees,
       CAST(sum(regular_gross_paid + total_ot_paid + total_other_pay) AS DECIMAL(38, 2)) AS gross_pay
FROM fact_payroll JOIN dim_time USING (time_id)
GROUP BY ALL
"""


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the agency, title, borough and year dimensions from the export, with ids 1..N in sorted order."""
    combinations = dimensions.materialize_member_combinations(
        read_export(spark, folder)
    )
    return dimensions.union_dimensions(
        dimensions.build_dimensions(combinations, SINGLE_KEY_DIMENSIONS)
    )


def build_employee_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the employee dimension from the export, with ids 1..N ordered by last name, first name and start date."""
    return dimensions.build_dimensions(
        get_valid_records(read_export(spark, folder)), [EMPLOYEE]
    )[EMPLOYEE]


def extend_dimensions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the export's new agencies, titles, boroughs and years to the dimensions, preserving existing ids."""
    combinations = dimensions.materialize_member_combinations(
        read_export(spark, folder)
    )
    return dimensions.union_dimensions(
        _copy_and_extend_dimensions(
            spark, folder, target, combinations, SINGLE_KEY_DIMENSIONS
        )
    )


def extend_employee_dimension(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the export's new employees to the employee dimension, preserving existing ids."""
    return _copy_and_extend_dimensions(
        spark, folder, target, get_valid_records(read_export(spark, folder)), [EMPLOYEE]
    )[EMPLOYEE]


def reload_fiscal_years(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_open_year: int = 2017,
) -> DataFrame:
    """Overwrite the warehouse's open fiscal years with the export's records, leaving closed years unchanged."""
    release = maintenance.copy_warehouse(
        Star.open(spark, folder), target or scratch_path(spark, "warehouse")
    )
    return maintenance.reload_fiscal_years(
        release, read_export(spark, folder), first_open_year
    )


def merge_fact_changes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the corrections into the fact table as upserts and deletes by id, and return the updated table."""
    release = _open_latest_release(spark, target)
    changes = read_changes(spark, folder)
    if FACT_TABLE in release.tables:
        corrections.merge_changes(release, changes)
    else:
        corrections.copy_fact(Star.open(spark, folder).fact, release, changes)
    return release.publish().table(FACT_TABLE).select(*FACT_BASE_COLUMNS)


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what the corrections would change per fiscal year and agency, before they are merged."""
    return corrections.correction_impact(
        Star.open(spark, folder), read_changes(spark, folder)
    )


def conform_dimensions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate members that differ only in case or leading/trailing spaces, and remap the fact table's keys."""
    return maintenance.conform_dimensions(
        Star.open(spark, folder), _open_latest_release(spark, target)
    )


def enforce_star_constraints(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a warehouse that meets its primary key, foreign key and length constraints; quarantine violations."""
    return constraints.enforce_constraints(
        Star.open(spark, folder), target or scratch_path(spark, "warehouse")
    )


def recover_employee_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Recover null or orphaned employee ids by matching against the export, and write the repaired fact table."""
    star = Star.open(spark, folder)
    raw = read_export(spark, folder)
    return recovery.recover_employee_keys(
        star, raw, _open_latest_release(spark, target)
    )


def export_warehouse_diff(
    spark: SparkSession, folder: str, year: int = 2017
) -> DataFrame:
    """Find the employees whose pay for a restated year differs between the warehouse and the export."""
    return maintenance.export_warehouse_diff(
        Star.open(spark, folder), read_export(spark, folder), year
    )


def query_warehouse(
    spark: SparkSession, folder: str, sql: str = PAY_BY_LEAVE_STATUS_SQL
) -> DataFrame:
    """Run a SQL query against the star schema. The default reports pay per fiscal year and leave status."""
    return catalog.query_warehouse(Star.open(spark, folder), sql)


def create_star_tables(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and populate the six catalog tables, confirm that creation is idempotent, and describe them."""
    database = database or f"starmart_{uuid.uuid4().hex}"
    target = target or scratch_path(spark, "catalog")
    catalog.create_star_tables(spark, database, target)
    catalog.insert_star(Star.open(spark, folder), database)
    catalog.create_star_tables(spark, database, target)
    return catalog.describe_star_tables(spark, database)


def audit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count the string values that exceed the warehouse's declared length limits."""
    star = Star.open(spark, folder)
    return union_all(
        audits.audit_lengths(star.table(name), limits).select(
            lit(FOLDER_NAMES[name]).alias("table_name"), "*"
        )
        for name, limits in LENGTH_LIMITS.items()
    )


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the fact table's five foreign keys for nulls, orphans and unreferenced dimension members."""
    star = Star.open(spark, folder)
    return audits.audit_foreign_keys(
        star.fact, {dimension.id: star.members(dimension) for dimension in DIMENSIONS}
    )


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the six primary keys for nulls and duplicates, and find rows duplicated under different ids."""
    star = Star.open(spark, folder)
    star = star.with_fact(star.fact.select(*FACT_BASE_COLUMNS))
    return audits.audit_primary_keys(
        {folder_name: star.table(name) for name, folder_name in FOLDER_NAMES.items()}
    )


def _open_latest_release(spark: SparkSession, target: str | None) -> Release:
    return Release.latest(spark, target or scratch_path(spark, "warehouse"))


def _copy_and_extend_dimensions(
    spark: SparkSession,
    folder: str,
    target: str | None,
    records: DataFrame,
    requested_dimensions: Sequence[Dimension],
) -> dimensions.Members:
    release = _open_latest_release(spark, target)
    missing_dimensions = [
        dimension
        for dimension in requested_dimensions
        if dimension.table not in release.tables
    ]
    maintenance.copy_dimensions(Star.open(spark, folder), release, missing_dimensions)
    high_water_marks = dimensions.extend_dimensions(
        release, records, requested_dimensions
    )
    release.publish()
    return {
        dimension: release.table(dimension.table).withColumn(
            "is_new", col(dimension.id) > high_water_mark
        )
        for dimension, high_water_mark in high_water_marks.items()
    }
