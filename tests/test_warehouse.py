"""Test loads, restarts and maintenance of a persisted warehouse, using synthetic records."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.plans.intake import queries as intake
from starmart.plans.intake.deliveries import DELIVERED_TABLE
from starmart.plans.intake.records import clean_payroll
from starmart.plans.warehouse import corrections, maintenance, queries
from starmart.plans.warehouse.dimensions import extend_dimensions
from starmart.schema import AGENCY, CHANGES_SCHEMA, DIMENSIONS, FACT_TABLE, RAW_SCHEMA
from starmart.sources.releases import NUM_BUCKETS, Release, read_published_table
from starmart.sources.tables import read_export
from starmart.star import Star
from starmart.statements import statement
from tests.made_up import change_row, fact_row, feed_row, make_dataframe, raw_row
from tests.support import assert_same_rows, get_final_plan, rows


def test_new_surrogate_key_does_not_collide_with_orphaned_foreign_key(spark, folder_of):
    folder = folder_of(
        wh_time=[(1, 2016)],
        wh_agency=[(1, "FIRE")],
        wh_fact=[fact_row(1, time_id=2, agency_id=2, regular_gross_paid=5)],
        payroll_raw=[raw_row()],
    )
    assert_same_rows(
        queries.reload_fiscal_years(spark, folder),
        [(None, None, 1, 0, 5), (2017, "PARKS", 0, 1, 48000)],
    )


def test_bucketing_years_limits_partition_count_and_supports_pruning_and_reload(
    spark, folder_of, tmp_path
):
    years = [(n, 1418 + n) for n in range(600)]
    folder = folder_of(
        wh_time=years,
        wh_fact=[fact_row(n, time_id=n) for n, _ in years],
        payroll_raw=[raw_row()],
    )
    queries.reload_fiscal_years(spark, folder, str(tmp_path))
    assert len({path.name for path in tmp_path.rglob("bucket=*")}) == NUM_BUCKETS
    fact_df = Star.open(spark, tmp_path).fact
    assert_same_rows(
        fact_df["payroll_id", "time_id"], [*((n, n) for n in range(599)), (600, 599)]
    )
    assert re.search(
        r"PartitionFilters: \[\(bucket#\d+ <=> 6\)",
        get_final_plan(fact_df.where("time_id = 70")),
    )


def test_reload_does_not_reuse_ids_of_deleted_or_overwritten_records(
    spark, folder_of, tmp_path
):
    def reload_year(*raw_rows):
        maintenance.reload_fiscal_years(
            release, make_dataframe(spark, RAW_SCHEMA, list(raw_rows)), 2017
        )

    def apply_changes(*changes):
        corrections.merge_changes(
            release, make_dataframe(spark, CHANGES_SCHEMA, list(changes))
        )

    source_star = Star.open(
        spark, folder_of(wh_time=[(1, 2016)], wh_fact=[fact_row(1), fact_row(2)])
    )
    release = maintenance.copy_warehouse(source_star, tmp_path)
    apply_changes(change_row(1, 1, 2))
    reload_year(raw_row())
    apply_changes(change_row(2, 2, 2, base_salary=22))
    assert_same_rows(
        release.table(FACT_TABLE)["payroll_id", "base_salary"],
        [(1, 100), (2, 22), (3, 50_000)],
    )
    reload_year()
    reload_year(raw_row())
    assert_same_rows(release.table(FACT_TABLE).select("payroll_id"), [(1,), (2,), (4,)])


def test_successive_exports_extend_dimensions_in_same_target(
    spark, folder_of, tmp_path
):
    for name in ("BIRCH", "CEDAR"):
        existing_tables = {
            "wh_agency": [(1, "ASH")],
            "wh_employee": [(1, "ASH", "KIM", None)],
        }
        folder = folder_of(
            **existing_tables, payroll_raw=[raw_row(last_name=name, agency_name=name)]
        )
        agencies_df = queries.extend_dimensions(spark, folder, str(tmp_path)).where(
            "dimension = 'agency'"
        )
        employees_df = queries.extend_employee_dimension(spark, folder, str(tmp_path))
    for members_df in (
        agencies_df.drop("dimension"),
        employees_df["employee_id", "last_name", "is_new"],
    ):
        assert_same_rows(
            members_df, [(1, "ASH", False), (2, "BIRCH", False), (3, "CEDAR", True)]
        )


def test_extend_dimensions_is_idempotent(spark, odd_folder, tmp_path):
    release = Release.latest(spark, tmp_path)
    cleaned_df = clean_payroll(read_export(spark, odd_folder))
    maintenance.copy_dimensions(Star.open(spark, odd_folder), release)
    extend_dimensions(release, cleaned_df)
    first_run_tables = {name: rows(release.table(name)) for name in release.tables}
    extend_dimensions(release, cleaned_df)
    for name, members in first_run_tables.items():
        assert_same_rows(release.table(name), members)


def test_conform_dimensions_deduplicates_members_and_preserves_orphaned_keys(
    spark, folder_of, tmp_path
):
    folder = folder_of(
        wh_agency=[(5, "Parks "), (2, "PARKS"), (3, "PARKS\t"), (8, None), (7, None)],
        wh_fact=[
            fact_row(n, agency_id=agency_id)
            for n, agency_id in enumerate([5, 2, 3, 8, None, 99])
        ],
    )
    queries.conform_dimensions(spark, folder, str(tmp_path))
    star = Star.open(spark, tmp_path)
    assert_same_rows(star.members(AGENCY), [(2, "PARKS"), (3, "PARKS\t"), (7, None)])
    assert_same_rows(
        star.fact.select("payroll_id", "agency_id"), enumerate([2, 2, 3, 7, None, 99])
    )


def test_stale_change_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, folder_of, tmp_path
):
    fact_rows = [
        fact_row(1),
        fact_row(1),
        fact_row(2, time_id=None),
        fact_row(3, time_id=None),
        fact_row(4, time_id=2),
    ]
    initial_changes = [
        change_row(1, 9, 1, base_salary=11),
        change_row(2, 9, 2),
        change_row(3, 1, 5),
    ]
    late_changes = [
        change_row(4, 1, 1),
        change_row(5, 1, 2, base_salary=22),
        change_row(6, 1, 5, base_salary=55),
    ]
    queries.merge_fact_changes(
        spark, folder_of(wh_fact=fact_rows, wh_changes=initial_changes), str(tmp_path)
    )
    assert len(list((tmp_path / FACT_TABLE).rglob("write=*"))) == 1
    for batch in (late_changes, initial_changes):
        merged_df = queries.merge_fact_changes(
            spark, folder_of(wh_changes=batch), str(tmp_path)
        )
    assert_same_rows(
        merged_df.select("payroll_id", "base_salary"),
        [(1, 11), (3, 100), (4, 100), (5, 55)],
    )


def test_failure_between_monthly_writes_preserves_published_deliveries(
    spark, folder_of, tmp_path, monkeypatch
):
    def fail_append(release, name, df):
        raise OSError("made-up crash")

    folder = folder_of(
        payroll_feed=[feed_row(), feed_row(received_at=datetime(2023, 8, 1))]
    )
    intake.append_deliveries(spark, folder, str(tmp_path))
    monkeypatch.setattr(Release, "append", fail_append)
    with pytest.raises(OSError, match="made-up crash"):
        intake.append_deliveries(spark, folder, str(tmp_path))
    assert read_published_table(spark, tmp_path, DELIVERED_TABLE).count() == 2


def test_staging_and_delivery_loads_overwrite_existing_target(
    spark, odd_folder, folder_of, tmp_path
):
    replacement_folder = folder_of(
        payroll_raw=[raw_row()] * 2, payroll_feed=[feed_row(base_salary="0")]
    )
    for folder in (odd_folder, replacement_folder):
        staged_df = intake.load_staging(spark, folder, str(tmp_path))
        monthly_df = intake.append_deliveries(spark, folder, str(tmp_path))
    assert (staged_df.count(), monthly_df.count()) == (2, 0)


def test_quarantined_lines_match_the_summary(spark, odd_folder, tmp_path):
    summary_df = intake.validate_export_files(spark, odd_folder, str(tmp_path))
    counts_by_reason = dict(
        rows(
            read_published_table(spark, tmp_path / "quarantine", "rejected_lines")
            .groupBy("reason")
            .count()
        )
    )
    assert rows(summary_df.agg(F.sum("misquoted_lines"), F.sum("long_lines"))) == [
        (counts_by_reason["misquoted"], counts_by_reason["long"])
    ]
