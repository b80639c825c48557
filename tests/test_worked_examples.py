"""Test audits, diagnostics and reports on a small synthetic dataset. All expected values were calculated by hand."""

from datetime import date, datetime

import pytest

from starmart.registry import named_queries
from tests.made_up import change_row, fact_row, feed_row, raw_row, write_folder
from tests.support import assert_same_rows

KIM = ("ASH", "KIM", date(2011, 7, 4))
JO = ("ELM", "JO", date(2012, 6, 30))
KIM_AT_FIRE = fact_row(
    2, time_id=2, agency_id=3, base_salary=200, regular_gross_paid=140, total_ot_paid=10
)
TABLES = {
    "wh_time": [(1, 2016), (2, 2017)],
    "wh_agency": [(1, "PARKS"), (2, "Parks "), (3, "FIRE"), (4, "FIRE")],
    "wh_title": [(1, "CLERK"), (2, "AIDE")],
    "wh_location": [(1, "NORTH"), (2, "é" * 100 + "  "), (3, " " + "x" * 100)],
    "wh_employee": [(1, *KIM), (2, *JO)],
    # The gross pay of these rows is 100, 150, 150, 50 and 7, respectively.
    "wh_fact": [
        fact_row(1, regular_gross_paid=80, total_ot_paid=20, ot_hours=2),
        KIM_AT_FIRE,
        KIM_AT_FIRE,
        fact_row(
            3,
            employee_id=2,
            time_id=2,
            agency_id=2,
            base_salary=1,
            total_other_pay=50,
            ot_hours=1,
        )
        | {"pay_basis": " per day"},
        fact_row(
            4,
            employee_id=None,
            agency_id=9,
            title_id=2,
            regular_gross_paid=7,
            pay_basis=None,
        ),
    ],
    "wh_changes": [
        change_row(1, 5, 2),
        change_row(2, 1, 2, regular_gross_paid=999),
        change_row(3, 1, 1, time_id=2, regular_gross_paid=30),
    ],
    # The gross pay of each of these rows is 48,000.
    "payroll_raw": [
        raw_row(),
        raw_row(),
        raw_row(base_salary="50000"),
        raw_row(last_name="FIR", borough="SOUTH"),
        raw_row(fiscal_year="2016", base_salary="N/A", borough="NULL"),
        raw_row(fiscal_year="2016", base_salary="(5)", borough=None),
        raw_row(fiscal_year="2016", base_salary="$0.994"),
        raw_row(fiscal_year="2016", base_salary="$0.995"),
    ],
    "payroll_feed": [
        feed_row(),
        feed_row(),
        feed_row(
            delivery_id=2, received_at=datetime(2023, 8, 2, 23), agency_name="N/A"
        ),
        feed_row(
            delivery_id=3,
            received_at=datetime(2023, 9, 3),
            agency_name="FIRE",
            base_salary="0",
        ),
    ],
}
JULY, AUGUST = date(2023, 7, 1), date(2023, 8, 2)

EXPECTED_ROWS = {
    "audit_lengths": [
        ("wh_agency", "agency_name", 255, 4, 0, 5),
        ("wh_title", "title_description", 255, 2, 0, 5),
        ("wh_location", "borough", 100, 3, 1, 101),
        ("wh_employee", "last_name", 100, 2, 0, 3),
        ("wh_employee", "first_name", 100, 2, 0, 3),
        ("wh_fact", "pay_basis", 50, 4, 0, 9),
        ("wh_fact", "leave_status", 100, 5, 0, 6),
    ],
    "audit_foreign_keys": [
        ("employee_id", 1, 0, 0, 4, 0),
        ("agency_id", 0, 1, 1, 4, 1),
        ("title_id", 0, 0, 0, 5, 0),
        ("location_id", 0, 0, 0, 5, 2),
        ("time_id", 0, 0, 0, 5, 0),
    ],
    "audit_primary_keys": [
        ("wh_fact", 5, 0, 1, 1, 0),
        ("wh_employee", 2, 0, 0, 0, 0),
        ("wh_agency", 4, 0, 0, 0, 1),
        ("wh_title", 2, 0, 0, 0, 0),
        ("wh_location", 3, 0, 0, 0, 0),
        ("wh_time", 2, 0, 0, 0, 0),
    ],
    "overtime_burden": [
        (2016, "PARKS", 1, 1, 20, 0.2, 0, 0),
        (2017, "FIRE", 2, 0, 20, 20 / 300, 2, 0),
        (2017, "PARKS", 1, 1, 0, 0.0, 0, 1),
    ],
    "agency_year_growth": [
        (2016, "PARKS", 100, 1.0, 1, None, None),
        (2017, "FIRE", 300, 6 / 7, 1, None, None),
        (2017, "PARKS", 50, 1 / 7, 2, 100, -0.5),
    ],
    "annualized_title_salary": [
        ("CLERK", 4, 501 / 4, 4, 760 / 4),
        ("AIDE", 1, 100.0, 0, None),
    ],
    "agency_transfers": [("PARKS", "FIRE", 1, 1.0, 200)],
    "top_earners": [
        (2016, "PARKS", 1, 1, "ASH", "KIM", 100),
        (2017, "FIRE", 1, 1, "ASH", "KIM", 300),
        (2017, "PARKS", 1, 2, "ELM", "JO", 50),
    ],
    "tenure_pay_bands": [
        (2016, "PER ANNUM", 0, 1, 100.0, 100.0),
        (2017, "PER ANNUM", 5, 1, 200.0, 300.0),
        (2017, "PER DAY", 5, 1, 1.0, 50.0),
    ],
    "export_warehouse_diff": [
        (*KIM, "changed", 2, 1, 300, 48_000),
        (*JO, "only_stored", 1, 0, 50, None),
        ("FIR", *KIM[1:], "only_export", 0, 1, None, 48_000),
    ],
    "load_reconciliation": [
        (2016, 4, 1, 2, 1, 192_000, 48_000, 96_000, 48_000),
        (2017, 4, 2, 0, 2, 192_000, 96_000, 0, 96_000),
    ],
    "union_members": [
        ("agency", "PARKS", 1, JULY, JULY),
        ("agency", None, 1, AUGUST, AUGUST),
        ("title", "CLERK", 2, JULY, AUGUST),
        ("location", "NORTH", 2, JULY, AUGUST),
        ("time", "2017", 2, JULY, AUGUST),
    ],
    "correction_impact": [
        (2016, "PARKS", 1, 0, -100),
        (2017, "FIRE", 1, 0, -150),
        (2017, "PARKS", 0, 1, 30),
    ],
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    folder = write_folder(tmp_path_factory.mktemp("city"), **TABLES)
    return lambda name: named_queries()[name](spark, folder)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(answer, name):
    assert_same_rows(answer(name), EXPECTED_ROWS[name])


def test_spend_cube(answer):
    north_borough_rows = [
        (0, 2016, "PARKS", 1, 100, 120),
        (0, 2017, "FIRE", 2, 300, 420),
        (0, 2017, "PARKS", 1, 50, 51),
        (2, 2016, None, 1, 100, 120),
        (2, 2017, None, 3, 350, 471),
        (4, None, "FIRE", 2, 300, 420),
        (4, None, "PARKS", 2, 150, 171),
        (6, None, None, 4, 450, 591),
    ]
    expected = [
        (grouping_id + borough_grouping_bit, year, agency, borough, *measures)
        for grouping_id, year, agency, *measures in north_borough_rows
        for borough_grouping_bit, borough in enumerate(["NORTH", None])
    ]
    assert_same_rows(answer("spend_cube"), expected)


def test_profile_by_year(answer):
    expected = [
        (2016, "borough", 4, 2, 1, 0.5, None, None),
        (2017, "borough", 4, 0, 2, 0.0, 1, 0.5),
    ]
    assert_same_rows(
        answer("profile_by_year").where("column_name = 'borough'"), expected
    )


def test_duplicate_groups(answer):
    groups_df = answer("duplicate_groups").select(
        "fiscal_year", "borough", "base_salary", "copies", "raw_forms"
    )
    assert_same_rows(
        groups_df, [(2016, "Unknown", 0, 2, 2), (2017, "NORTH", 50_000, 3, 2)]
    )


def test_rejected_rows(answer):
    expected = [
        ("N/A", "NULL", "missing"),
        ("(5)", None, "bad"),
        ("$0.994", "NORTH", "below_minimum"),
    ]
    assert_same_rows(
        answer("rejected_rows").select("base_salary", "borough", "reason"), expected
    )
