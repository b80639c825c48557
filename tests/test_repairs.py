"""Tests for constraint enforcement and employee key recovery. All people are fictional; violations are deliberate."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from starmart.operators.skew import repeat_rows
from starmart.plans.warehouse import queries
from starmart.plans.warehouse.constraints import quarantine_table_name
from starmart.plans.warehouse.corrections import get_max_used_id
from starmart.plans.warehouse.recovery import recover_employee_keys
from starmart.schema import AGENCY, FACT_TABLE
from starmart.sources.releases import Release, read_published_table
from starmart.sources.tables import read_export
from starmart.star import Star
from tests.made_up import fact_row, make_dataframe, raw_row
from tests.support import assert_same_rows

START_DATE = date(2011, 7, 4)


def test_quarantines_rows_by_first_violation_and_publishes_valid_warehouse(
    spark, folder_of, tmp_path
):
    padded, too_long = "é" * 50 + "  ", "x" * 256
    folder = folder_of(
        wh_employee=[(1, "ASH", "KIM", START_DATE)],
        wh_agency=[
            (1, "PARKS"),
            (1, "WATER"),
            (2, too_long),
            (3, None),
            (None, "FIRE"),
        ],
        wh_title=[(1, "CLERK")],
        wh_location=[(1, "NORTH")],
        wh_time=[(1, 2017)],
        wh_fact=[
            *[fact_row(1, pay_basis=padded)] * 3,
            fact_row(2, agency_id=None, pay_basis=None),
            *[fact_row(3, pay_basis=f" {padded}", title_id=9)] * 2,
            fact_row(4, agency_id=2, title_id=9),
            fact_row(5, agency_id=2),
        ],
    )
    outcomes = queries.enforce_star_constraints(spark, folder, str(tmp_path))
    expected = [
        (1, "kept", 1),
        (1, "repeated_id", 2),
        (2, "kept", 1),
        (3, "too_long", 1),
        (3, "repeated_id", 1),
    ]
    expected += [(4, "orphan", 1), (5, "rejected_member", 1)]
    assert_same_rows(
        outcomes.where("table_name = 'wh_fact'").drop("table_name"), expected
    )

    release = Release.latest(spark, tmp_path)
    assert_same_rows(
        release.table(FACT_TABLE).select("payroll_id", "pay_basis"),
        [(1, "é" * 50), (2, None)],
    )
    duplicates = (
        release.table(quarantine_table_name(FACT_TABLE))
        .where("payroll_id = 1")
        .drop("outcome")
    )
    assert_same_rows(
        duplicates, Star.open(spark, folder).fact.where("payroll_id = 1").limit(2)
    )
    quarantined_agencies = [
        (1, "WATER", "repeated_id"),
        (2, too_long, "too_long"),
        (None, "FIRE", "null_id"),
    ]
    assert_same_rows(
        release.table(quarantine_table_name(AGENCY.table)), quarantined_agencies
    )
    assert get_max_used_id(release) == 5

    rerun = queries.enforce_star_constraints(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(rerun, outcomes.where("outcome = 'kept'"))


def test_repeat_rows_spreads_skewed_row_across_partitions(spark):
    counts = make_dataframe(
        spark,
        "name string, times bigint",
        [("none", 0), ("one", 1), ("even", 20), ("hot", 1005)],
    )
    repeated = repeat_rows(counts, "times", per_piece=10)
    assert_same_rows(repeated, [("one",), *[("even",)] * 20, *[("hot",)] * 1005])
    assert (
        repeated.select("name", spark_partition_id())
        .distinct()
        .where("name = 'hot'")
        .count()
        == 4
    )


def test_recovers_employee_key_only_for_unique_candidate_in_dimension(
    spark, folder_of, tmp_path
):
    def make_orphan_row(payroll_id: int, salary: int, **overrides) -> dict:
        return fact_row(
            payroll_id,
            base_salary=salary,
            regular_gross_paid=48000,
            **{"employee_id": None} | overrides,
        )

    folder = folder_of(
        wh_employee=[
            (7, "ASH", "KIM", START_DATE),
            (3, "ASH", "KIM", START_DATE),
            (5, "Unknown", "KIM", None),
        ],
        wh_agency=[(1, " Parks"), (2, None)],
        wh_title=[(1, "clerk ")],
        wh_time=[(1, 2017)],
        payroll_raw=[
            raw_row(base_salary="10"),
            raw_row(base_salary="$10.00", borough="SOUTH"),
            raw_row(base_salary="20"),
            raw_row(base_salary="20", last_name="Ash"),
            raw_row(base_salary="30", last_name="ASH "),
            raw_row(base_salary="40", last_name="N/A", agency_start_date=None),
            raw_row(base_salary="50", agency_name=None),
        ],
        wh_fact=[
            *[make_orphan_row(1, 10)] * 2,
            make_orphan_row(2, 20),
            make_orphan_row(3, 30, employee_id=99),
            make_orphan_row(4, 40, employee_id=99),
            make_orphan_row(5, 50, agency_id=2),
            make_orphan_row(6, 10, time_id=9),
            make_orphan_row(7, 10, employee_id=7),
        ],
    )
    recovered = [(1, 1, "recovered", 3), (4, 1, "recovered", 5)]
    unresolved = [
        (2, 2, "ambiguous", None),
        (3, 1, "no_member", None),
        (5, 0, "no_match", None),
        (6, 0, "no_match", None),
    ]
    assert_same_rows(
        queries.recover_employee_keys(spark, folder, str(tmp_path)),
        recovered + unresolved,
    )

    star = Star.open(spark, folder)
    repaired = read_published_table(spark, tmp_path, FACT_TABLE)
    expected_keys = [
        (1, 3),
        (1, 3),
        (2, None),
        (3, 99),
        (4, 5),
        (5, None),
        (6, None),
        (7, 7),
    ]
    assert_same_rows(repaired.select("payroll_id", "employee_id"), expected_keys)
    assert_same_rows(repaired.drop("employee_id"), star.fact.drop("employee_id"))
    rerun = recover_employee_keys(
        star.with_fact(repaired),
        read_export(spark, folder),
        Release.latest(spark, tmp_path),
    )
    assert_same_rows(rerun, unresolved)
