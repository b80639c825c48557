"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from starmart.plans.intake import queries as intake
from starmart.plans.reports import queries as reports
from starmart.plans.workforce import queries as workforce
from tests.made_up import fact_row, feed_row
from tests.support import assert_same_rows, rows

DIMENSION_ROWS = {
    "wh_time": [(year, year) for year in range(2014, 2019)],
    "wh_agency": [(1, "PARKS"), (2, "Parks "), (3, "FIRE")],
    "wh_title": [(1, "AIDE"), (2, "CLERK"), (3, "CHIEF")],
    "wh_employee": [
        (1, "ASH", "KIM", date(2013, 7, 1)),
        (2, "ELM", "JO", date(2014, 6, 30)),
    ],
}


def careers():
    """Return tables for two employees: one has a gap year and later transfers; the other leaves in the second year."""
    positions = [
        (1, 2014, 1, 1),
        (1, 2015, 2, 1),
        (1, 2017, 1, 1),
        (1, 2018, 3, 2),
        (2, 2014, 3, 2),
        (2, 2015, 3, 3),
    ]
    return DIMENSION_ROWS | {
        "wh_fact": [
            fact_row(
                n,
                employee_id=employee,
                time_id=year,
                agency_id=agency,
                title_id=title,
                base_salary=100 * title,
                regular_gross_paid=10 * title,
                leave_status="CEASED" if title == 3 else "ACTIVE",
            )
            for n, (employee, year, agency, title) in enumerate(positions)
        ]
    }


def test_position_history_splits_on_gap_years_but_not_spelling_variants(
    spark, folder_of
):
    assert sorted(rows(workforce.position_history(spark, folder_of(**careers())))) == [
        (1, 1, "PARKS", "AIDE", 2014, 2015, 20, False),
        (1, 2, "PARKS", "AIDE", 2017, 2017, 10, False),
        (1, 3, "FIRE", "CLERK", 2018, 2018, 20, True),
        (2, 1, "FIRE", "CLERK", 2014, 2014, 20, False),
        (2, 2, "FIRE", "CHIEF", 2015, 2015, 30, False),
    ]


def test_headcount_flows_skip_years_without_previous_year(spark, folder_of):
    assert sorted(rows(workforce.headcount_flows(spark, folder_of(**careers())))) == [
        (2015, "FIRE", 1, 0, 0, 10, 0, 0),
        (2015, "PARKS", 1, 0, 0, 0, 0, 0),
        (2018, "FIRE", 0, 1, 0, 0, 20, 0),
        (2018, "PARKS", 0, 0, 1, 0, 0, 10),
    ]


def test_cohorts_use_july_to_june_fiscal_year(spark, folder_of):
    expected = [
        (2014, 2014, 2, 2, 1.0),
        *((2014, year, 2, 1, 0.5) for year in (2015, 2017, 2018)),
    ]
    assert_same_rows(
        workforce.cohort_retention(spark, folder_of(**careers())), expected
    )


def test_career_paths_combine_title_transitions_across_employees(spark, folder_of):
    expected = [("CHIEF", 0, "CHIEF"), ("CLERK", 1, "CHIEF"), ("AIDE", 2, "CHIEF")]
    assert_same_rows(
        workforce.career_path_distances(spark, folder_of(**careers())), expected
    )


def test_equal_means_tie_despite_floating_point_error(spark, folder_of):
    fact = [
        fact_row(n, title_id=title, base_salary="0.10")
        for n, title in enumerate([1, 1, 1, 2])
    ]
    ranking = reports.top_titles(spark, folder_of(wh_fact=fact, **DIMENSION_ROWS))
    assert [row.cleaned_title for row in ranking.collect()] == ["AIDE", "CLERK"]


def test_only_power_of_ten_errors_are_flagged_as_misplaced_decimal_points(
    spark, folder_of
):
    salaries = ["5123.40", "5012300", "150000", *range(49_000, 52_000, 100)]
    folder = folder_of(
        wh_fact=[fact_row(n, base_salary=salary) for n, salary in enumerate(salaries)],
        **DIMENSION_ROWS,
    )
    outliers = reports.salary_outliers(spark, folder).select("payroll_id", "direction")
    assert_same_rows(outliers, [(0, "low"), (1, "high"), (2, "high")])
    decimal_errors = reports.slipped_decimal_points(spark, folder).select(
        "payroll_id", "suggested_salary"
    )
    assert_same_rows(decimal_errors, [(0, Decimal(51234)), (1, Decimal(50123))])


def test_left_shifted_decimal_points_are_detected_in_wide_salary_range(
    spark, folder_of
):
    salaries = [5000, 500, 20_000, *range(35_000, 65_001, 1000)]
    folder = folder_of(
        wh_fact=[fact_row(n, base_salary=salary) for n, salary in enumerate(salaries)],
        **DIMENSION_ROWS,
    )
    assert rows(reports.salary_outliers(spark, folder)) == []
    decimal_errors = reports.slipped_decimal_points(spark, folder).select(
        "payroll_id", "suggested_salary"
    )
    assert_same_rows(decimal_errors, [(0, 50_000), (1, 50_000)])


def test_delivery_is_duplicate_only_if_all_rows_match(spark, folder_of):
    names_by_delivery = {9: "AB", 2: "BA", 3: "ABB", 4: "A"}
    feed = [
        feed_row(
            delivery_id=delivery, received_at=datetime(2023, 7, day), last_name=name
        )
        for day, (delivery, names) in enumerate(names_by_delivery.items(), start=1)
        for name in names
    ]
    assert rows(intake.resent_deliveries(spark, folder_of(payroll_feed=feed))) == [
        (2, 9, 2, 1)
    ]
