"""Entry points that run a single step of a warehouse load in isolation."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import joins, labels, numbering, pay
from starmart.operators.aggregates import distinct_members
from starmart.plans.intake.records import clean_payroll, get_valid_records
from starmart.plans.warehouse import dimensions, facts, load, relational
from starmart.schema import (
    AGENCY,
    EMPLOYEE,
    FACT_BASE_COLUMNS,
    FACT_TABLE,
    MEMBER_COLUMNS,
    STAR_TABLES,
    TITLE,
)
from starmart.scratch import materialize, scratch_path
from starmart.sources.database import open_database
from starmart.sources.releases import Release
from starmart.sources.tables import read_export, read_feed
from starmart.star import Star


def add_total_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Add total compensation (base salary + overtime + other pay) to the fact rows."""
    return pay.add_total_compensation(_read_base_fact(spark, folder))


def add_gross_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Add gross pay (regular gross + overtime + other pay) to the fact rows."""
    return pay.add_gross_pay(_read_base_fact(spark, folder))


def add_overtime_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Add a flag indicating whether each fact row has overtime hours."""
    return pay.add_overtime_flag(_read_base_fact(spark, folder))


def add_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add each employee's start date as a string key, using 'NaT' for missing dates."""
    return labels.add_date_key(
        Star.open(spark, folder).members(EMPLOYEE),
        "agency_start_date",
        "start_date_key",
    )


def build_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the title dimension from the export."""
    return numbering.build_dimension(
        get_valid_records(read_export(spark, folder)), "title_description", TITLE.id
    )


def build_composite_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the employee dimension from the feed."""
    return numbering.build_composite_dimension(
        get_valid_records(read_feed(spark, folder)), EMPLOYEE.keys, EMPLOYEE.id
    )


def write_dimensions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Atomically publish the export's five dimensions under `<target>/dimensions` and return their row counts."""
    member_values = materialize(
        get_valid_records(read_export(spark, folder)).select(*MEMBER_COLUMNS)
    )
    release = Release.latest(
        spark, f"{target or scratch_path(spark, 'members')}/dimensions"
    )
    dimensions.write_dimensions(release, dimensions.build_dimensions(member_values))
    return load.load_summary(
        {name: release.table(name) for name in sorted(release.publish().tables)}
    )


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add the warehouse's agency id to each cleaned export record, or null if there is no match."""
    agencies = joins.dedupe_dimension(
        Star.open(spark, folder).members(AGENCY), AGENCY.keys, AGENCY.id
    )
    return joins.lookup_key(
        clean_payroll(read_export(spark, folder)), agencies, "agency_name", AGENCY.id
    )


def lookup_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add the warehouse's employee id to each cleaned export record, or null if there is no match."""
    employees = joins.dedupe_dimension(
        Star.open(spark, folder).members(EMPLOYEE), EMPLOYEE.keys, EMPLOYEE.id
    )
    return joins.lookup_composite_key(
        clean_payroll(read_export(spark, folder)), employees, EMPLOYEE.keys, EMPLOYEE.id
    )


def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact rows from the export using the warehouse's existing dimensions, without extending them."""
    records = clean_payroll(read_export(spark, folder))
    return facts.project_fact(
        facts.lookup_stored_keys(records, Star.open(spark, folder))
    )


def assign_fact_key(spark: SparkSession, folder: str) -> DataFrame:
    """Map each existing fact id (`stored_id`) to a gap-free sequential `payroll_id`, preserving order."""
    stored_ids = distinct_members(_read_base_fact(spark, folder), ["payroll_id"]).toDF(
        "stored_id"
    )
    return facts.assign_fact_key(stored_ids, order=["stored_id"])


def join_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Join the agency name onto the fact rows, dropping rows with no matching agency."""
    return joins.join_dimension(
        _read_base_fact(spark, folder),
        Star.open(spark, folder).members(AGENCY),
        AGENCY.id,
    )


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    star = Star.open(spark, folder)
    return load.load_summary({name: star.table(name) for name in STAR_TABLES})


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, employee and agency counts and total pay per fiscal year, for reconciling two loads."""
    return facts.control_totals(Star.open(spark, folder))


def write_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Write the fact rows to a new table in the database at `url`, and return the database's row count and total."""
    with open_database(spark, url) as database:
        database.write_jdbc(Star.open(spark, folder).fact, FACT_TABLE, "errorifexists")
        return relational.database_summary(database, [FACT_TABLE])


def read_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy the employee dimension to the database at `url` and read it back in parallel."""
    with open_database(spark, url) as database:
        query = f"SELECT * FROM {EMPLOYEE.table}"
        return relational.ask_database(
            database, Star.open(spark, folder), [EMPLOYEE.table], query, EMPLOYEE.id
        )


def _read_base_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Star.open(spark, folder).fact.select(*FACT_BASE_COLUMNS)
