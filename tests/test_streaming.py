"""Test streaming jobs across restarts and failures, using synthetic deliveries."""

import os
import re
from datetime import date, datetime

import pytest

from starmart.plans.reports.spending import yearly_payroll
from starmart.plans.warehouse import corrections
from starmart.plans.warehouse.maintenance import compact_tables
from starmart.schema import (
    FACT_BASE_COLUMNS,
    FEED_SCHEMA,
    HEADERS,
    RAW_SCHEMA,
    STAGING_TABLE,
)
from starmart.sources.releases import Release
from starmart.sources.tables import read_changes
from starmart.star import Star
from starmart.statements import statement
from starmart.streaming import figures, loading
from starmart.streaming.records import SEEN_TABLE
from starmart.streaming.replay import replay_table
from starmart.streaming.runtime import read_landing
from tests.made_up import (
    SCHEMAS,
    change_row,
    csv_line,
    fact_row,
    feed_row,
    make_dataframe,
    raw_row,
    write_file,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, landing, target):
    """Return a helper that writes the rows, if any, to one landing file and runs the job on all available input."""

    def write_and_run(job, *feed_rows):
        if feed_rows:
            write_file(
                landing / f"{len(os.listdir(landing))}.parquet",
                "payroll_feed",
                list(feed_rows),
            )
        job(read_landing(spark, landing, FEED_SCHEMA), target).awaitTermination()

    return write_and_run


def test_deduplicates_across_restarts_regardless_of_arrival_time(
    spark, deliver, target
):
    deliver(
        loading.store_cleaned_records,
        feed_row(),
        feed_row(last_name="ELM", issued_at=None),
    )
    duplicate = feed_row(
        delivery_id=2,
        received_at=datetime(2030, 1, 1),
        mid_init="Z",
        base_salary="5e4",
        ot_hours="-0",
    )
    deliver(
        loading.store_cleaned_records,
        duplicate,
        feed_row(last_name="FIR", issued_at=datetime(1999, 1, 1)),
    )
    release = Release.latest(spark, target)
    assert_same_rows(
        release.table(loading.CLEANED_TABLE).select("last_name"),
        [("ASH",), ("ELM",), ("FIR",)],
    )
    assert [len(digest) for digest in rows(release.table(SEEN_TABLE))] == [2, 2, 2]


def test_backlog_is_processed_in_multiple_stateless_batches(spark, landing, target):
    for batch_id in range(4):
        write_file(
            landing / f"{batch_id}.parquet",
            "payroll_feed",
            [feed_row()] * 500 + [feed_row(last_name=str(batch_id))],
        )
    query = loading.store_cleaned_records(
        read_landing(spark, landing, FEED_SCHEMA, batch_bytes=1), target
    )
    query.awaitTermination()
    cleaned_df = Release.latest(spark, target).table(loading.CLEANED_TABLE)
    assert sorted(name for (name,) in rows(cleaned_df.select("last_name"))) == [
        *"0123",
        "ASH",
    ]
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 4


def test_stream_raises_when_existing_target_has_no_checkpoint(spark, deliver, target):
    Release(spark, target, notes={"last_batch": 0}).publish()
    with pytest.raises(ValueError, match="lost its checkpoint"):
        deliver(loading.store_cleaned_records)


def test_yearly_totals_are_updated_after_each_batch(spark, deliver, target):
    def read_totals():
        return Release.latest(spark, target).table(figures.YEARLY_PAYROLL_TABLE)

    deliver(figures.yearly_payroll, feed_row())
    assert rows(read_totals()) == [(2017, "NORTH", 1, 48000, 48000)]
    deliver(
        figures.yearly_payroll,
        feed_row(),
        feed_row(borough="north ", total_ot_paid="$5"),
    )
    assert rows(read_totals()) == [(2017, "NORTH", 2, 96000, 96005)]


def test_late_arriving_rows_update_daily_feed_health(spark, deliver, target):
    deliver(figures.feed_health, feed_row(), feed_row(issued_at=datetime(2024, 1, 1)))
    deliver(
        figures.feed_health,
        feed_row(received_at=datetime(2024, 2, 1), base_salary="oops", borough="N/A"),
    )
    daily_metrics = rows(Release.latest(spark, target).table(figures.FEED_HEALTH_TABLE))
    assert (date(2023, 7, 1), 2, 1, 1, 1, 1, 50000, 50000) in daily_metrics


def test_negative_overtime_adjustment_promotes_unranked_agency_into_top_k(
    spark, landing, target
):
    agencies_df = make_dataframe(
        spark, SCHEMAS["wh_agency"], [(1, "PARKS"), (2, "FIRE"), (3, "parks")]
    )
    top_agencies = []
    for batch_id, overtime_by_agency in enumerate([{1: 9, 2: 5}, {3: -7}]):
        fact_rows = [
            fact_row(agency_id, agency_id=agency_id, total_ot_paid=pay)
            for agency_id, pay in overtime_by_agency.items()
        ]
        write_file(landing / f"{batch_id}.parquet", "wh_fact", fact_rows)
        stream_df = read_landing(spark, landing, SCHEMAS["wh_fact"])
        figures.top_overtime_agencies(
            stream_df, agencies_df, target, k=1
        ).awaitTermination()
        top_agencies += rows(
            Release.latest(spark, target).table(figures.OVERTIME_RANKING_TABLE)
        )
    assert top_agencies == [(1, "PARKS", 9), (1, "FIRE", 5)]


def test_each_file_is_staged_once_regardless_of_modification_time(
    spark, landing, target
):
    csv_text = "\n".join(
        [csv_line(HEADERS.values()), csv_line(raw_row().values()), '"broken']
    )
    (landing / "new.csv").write_text(csv_text)
    loading.stage_files(spark, landing, target).awaitTermination()
    (landing / "old.csv").write_text(csv_text)
    os.utime(landing / "old.csv", (10**9, 10**9))
    query = loading.stage_files(spark, landing, target, every="1 second")
    query.processAllAvailable()
    query.stop()

    release = Release.latest(spark, target)
    assert_same_rows(
        release.table(STAGING_TABLE).drop("source_file"),
        [tuple(raw_row().values())] * 2,
    )
    assert_same_rows(
        release.table("rejected_lines").drop("source_file"),
        [(3, "misquoted", '"broken')] * 2,
    )


def test_single_delete_propagates_to_fact_table_and_reports(
    spark, folder_of, landing, target
):
    fact_rows = [fact_row(n, regular_gross_paid=10) for n in range(100)]
    source_star = Star.open(spark, folder_of(wh_time=[(1, 2017)], wh_fact=fact_rows))
    write_file(landing / "0.parquet", "wh_changes", [change_row(1, 1, 7)])
    loading.merge_changes(
        read_landing(spark, landing, SCHEMAS["wh_changes"]), source_star, target
    ).awaitTermination()
    merged_star = Star.open(spark, target)
    assert merged_star.fact.count() == 99 and rows(yearly_payroll(merged_star)) == [
        (2017, 990)
    ]


def test_changes_in_reverse_order_give_the_same_fact_and_totals(
    spark, odd_folder, target
):
    star = Star.open(spark, odd_folder)
    changes_df = read_changes(spark, odd_folder)
    replay_table(
        changes_df.withColumn("arrival", -changes_df.change_id),
        "arrival",
        lambda stream_df: loading.merge_changes(
            stream_df.drop("arrival"), star, target
        ),
    )
    release = Release.latest(spark, target)
    fact_df = Star.open(spark, target).fact.select(*FACT_BASE_COLUMNS)
    assert_matches_sql(fact_df, odd_folder, statement("merge_fact_changes"))
    assert_matches_sql(
        release.table(corrections.TOTALS_TABLE),
        odd_folder,
        statement("stream_merge_changes"),
    )
