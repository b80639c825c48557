"""End-to-end CLI tests on a ten-row export with manually calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from starmart import cli
from starmart.registry import named_queries
from starmart.schema import AGENCY, EMPLOYEE, FACT_KEYS, HEADERS, LOCATION, TIME, TITLE
from starmart.sources.database import Database, open_database
from starmart.star import Star
from tests.made_up import change_row, csv_line, feed_row, raw_row, write_file
from tests.support import assert_same_rows, rows

# Synthetic data. Line 2 duplicates line 1, line 3 duplicates it after cleaning, and the last three fail salary validation.
EXPORT_CSV = """\
2014,ASH,KIM,A,07/04/2011,PARKS,QUEENS,CLERK,ACTIVE,"$50,000.00",per Annum,1800,"$48,000.00",10,$500.00,$250.00
2014,ASH,KIM,A,07/04/2011,PARKS,QUEENS,CLERK,ACTIVE,"$50,000.00",per Annum,1800,"$48,000.00",10,$500.00,$250.00
2014,ASH,KIM,B,07/04/2011,PARKS,QUEENS,CLERK,ACTIVE,50000,per Annum,1800,"$48,000.00",10,$500.00,$250.00
2015,ASH,KIM,A,07/04/2011,Parks ,Queens,Clerk,ACTIVE,"$52,000.00", per Annum,1800,"$52,000.00",0,$100.00,-$50.00
2015,NULL,,,13/45/2001,FIRE,,,CEASED,$1.00,per Hour,,oops,,,
2015,BIRCH,LEE,,12/31/9999,FIRE,BRONX,"CHIEF ""A"", DEPUTY",ACTIVE,"$200,000.00",per Annum,2000,"$2,500,000.00",\
-2,$-40.00,$0.00
2014,CEDAR,SAM,,01/15/2000,FIRE,BRONX,AIDE,ON LEAVE,$20.00,,100,"$2,500.00",1,$30.00,$0.00
2016,DALE,PAT,,01/15/2000,WATER,BRONX,AIDE,ACTIVE,$0.99,per Hour,1,$900.00,0,$0.00,$0.00
2016,ELM,JO,,01/15/2000,WATER,BRONX,AIDE,ACTIVE,abc,per Hour,1,$900.00,0,$0.00,$0.00
2016,FIR,AL,,,WATER,N/A,AIDE,ACTIVE,,per Hour,1,$900.00,0,$0.00,$0.00
"""


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Provide a CLI runner that uses the test SparkSession and returns the full result when `save` is true."""

    def run(*args, save=True):
        result_path = str(tmp_path_factory.mktemp("command") / "result")
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(cli, "build_session", lambda: spark)
            cli.main([*map(str, args), *(["--save", result_path] if save else [])])
        return spark.read.parquet(result_path) if save else None

    return run


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "payroll.csv"
    path.write_text(f"{csv_line(HEADERS.values())}\n{EXPORT_CSV}")
    return path


@pytest.fixture(scope="module")
def finished_run(command, export, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run") / "not yet there"
    command("run", export, output_dir)
    return output_dir


def test_health_report(command, export, finished_run):
    saved_df = command("show", finished_run / "profile", "health_report")
    assert_same_rows(command("profile", export), saved_df)
    metrics = {row[:3]: row[3] for row in rows(saved_df)}
    assert len(metrics) == 62
    assert [
        metrics["basic", "*", metric] for metric in ("rows", "columns", "duplicates")
    ] == [10, 16, 1]
    salary_stats = [
        metrics["salary", "base_salary", metric]
        for metric in ("valid", "bad", "mean", "min", "max")
    ]
    assert salary_stats == [8, 1, 50252.75, 0.99, 200000]
    assert (
        metrics["missing", "mid_init", "percent"],
        metrics["unique", "agency_name", "distinct"],
    ) == (60, 4)


def test_run_builds_dimension_and_fact_tables(spark, finished_run):
    star = Star.open(spark, finished_run / "warehouse")
    expected_members = {
        AGENCY: ["FIRE", "PARKS", "Parks "],
        TITLE: ["AIDE", 'CHIEF "A", DEPUTY', "CLERK", "Clerk", "Unknown"],
        LOCATION: ["BRONX", "QUEENS", "Queens", "Unknown"],
        TIME: [2014, 2015],
    }
    for dimension, values in expected_members.items():
        assert_same_rows(star.members(dimension), enumerate(values, start=1))
    assert sorted(rows(star.members(EMPLOYEE))) == [
        (1, "ASH", "KIM", date(2011, 7, 4)),
        (2, "BIRCH", "LEE", None),
        (3, "CEDAR", "SAM", date(2000, 1, 15)),
        (4, "Unknown", "Unknown", None),
    ]
    assert sorted(
        rows(star.fact.select(*FACT_KEYS, "total_compensation", "has_overtime"))
    ) == [
        (1, 2, 3, 2, 1, 50750, True),
        (1, 3, 4, 3, 2, 52050, False),
        (2, 1, 2, 1, 2, 199960, False),
        (3, 1, 1, 1, 1, 50, True),
        (4, 1, 5, 4, 2, 1, False),
    ]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("yearly_payroll", [(2014, 51280, "$51K"), (2015, 2552010, "$2.6M")]),
        ("top_agencies", [("FIRE", 2502500, "$2.5M"), ("PARKS", 100000, "$100K")]),
        (
            "payroll_by_borough",
            [
                ("BRONX", 2502500, "$2.5M"),
                ("QUEENS", 100000, "$100K"),
                ("UNKNOWN", 0, "$0"),
            ],
        ),
        (
            "top_titles",
            [
                ('CHIEF "A", DEPUTY', 2e5, "$200K"),
                ("CLERK", 51000, "$51K"),
                ("AIDE", 20, "$20"),
                ("UNKNOWN", 1, "$1"),
            ],
        ),
        ("top_overtime_agencies", [("PARKS", 600, "$600"), ("FIRE", -10, "$-10")]),
        (
            "salary_by_pay_basis",
            [("PER ANNUM", 302000 / 3, "$101K"), (20, "$20"), ("PER HOUR", 1, "$1")],
        ),
        (
            "borough_year_payroll",
            [
                (2014, "BRONX", 2500, "$0M"),
                (2015, "BRONX", 2500000, "$2M"),
                (2014, "QUEENS", 48000, "$0M"),
                (2015, "QUEENS", 52000, "$0M"),
                (2014, "UNKNOWN", 0, "$0M"),
                (2015, "UNKNOWN", 0, "$0M"),
            ],
        ),
    ],
)
def test_saved_report(command, finished_run, name, expected):
    saved_df = (
        command("show", finished_run / "reports", name)
        .orderBy("place")
        .drop("report", "place")
    )
    assert [
        tuple(value for value in row if value is not None) for row in rows(saved_df)
    ] == expected


def test_stored_warehouse_supports_sql_named_queries_and_jdbc_export(
    spark, command, finished_run
):
    warehouse = finished_run / "warehouse"
    assert rows(
        command(
            "sql",
            warehouse,
            "SELECT count(*) FROM fact_payroll JOIN dim_time USING (time_id)",
        )
    ) == [(5,)]
    assert command("query", "employee_raises", warehouse).first().raise_share == 0.04
    reports_df = command("report", warehouse, finished_run / "reports")
    assert reports_df.count() == 22
    (finished_run / "jdbc.toml").write_text("fetchsize = 2")
    options = ("--properties", finished_run / "jdbc.toml", "--connections", 2)
    with open_database(spark) as database:
        assert ("fact_payroll", 5, Decimal(2603290)) in rows(
            command("to-database", warehouse, database.url)
        )
        with pytest.MonkeyPatch.context() as read_only_patch:
            read_only_patch.delattr(Database, "write_jdbc")
            read_only_patch.delattr(Database, "_transaction")
            assert_same_rows(
                command(
                    "report-database", database.url, finished_run / "served", *options
                ),
                reports_df,
            )


def test_load_reload_correct_and_conform_warehouse(
    spark, command, export, tmp_path, capsys
):
    warehouse = tmp_path / "warehouse"
    assert dict(rows(command("load", export, warehouse)))["staging_payroll"] == 10
    write_file(
        tmp_path / "restated.parquet",
        "payroll_raw",
        [raw_row(fiscal_year="2015", agency_name="parks")],
    )
    command("reload", tmp_path / "restated.parquet", warehouse, 2015)
    write_file(
        tmp_path / "changes.parquet",
        "wh_changes",
        [change_row(1, 0, 99, regular_gross_paid=7)],
    )
    command("correct", tmp_path / "changes.parquet", warehouse)
    assert ("agency", 2, "PARKS", 2, 1, 2) in rows(command("conform", warehouse))
    assert_same_rows(
        command("query", "top_agencies", warehouse),
        [("PARKS", 96000.0), ("FIRE", 2507.0)],
    )
    assert dict(rows(command("status", warehouse)))["dim_agency"] == 2
    assert "Release 4, finished" in capsys.readouterr().out
    command("unused", warehouse, save=False)
    unused_paths = capsys.readouterr().out.splitlines()
    active_files = Star.open(spark, warehouse).fact.inputFiles()
    assert unused_paths and not any(
        path in file for path in unused_paths for file in active_files
    )


def test_missing_required_column_fails_before_writing(command, tmp_path):
    (tmp_path / "payroll.csv").write_text(
        csv_line([header for header in HEADERS.values() if header != "Base Salary"])
    )
    with pytest.raises(ValueError, match="base_salary"):
        command("run", tmp_path / "payroll.csv", tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_multiline_option_allows_newlines_in_quoted_fields(command, tmp_path):
    title = 'top\nmiddle,"7"\nend'
    record = csv_line(raw_row(title_description=title).values(), quote_all=True)
    (tmp_path / "payroll.csv").write_text(f"{csv_line(HEADERS.values())}\n{record}\n")
    command(
        "load",
        tmp_path / "payroll.csv",
        tmp_path / "warehouse",
        "--format",
        "multiline-csv",
    )
    assert rows(command("show", tmp_path / "warehouse", TITLE.table)) == [(1, title)]
    staged_df = command(
        "stage", tmp_path / "payroll.csv", tmp_path / "staged", "--multiline"
    )
    assert staged_df.first().title_description == title


def test_recovers_missing_employee_and_quarantines_orphan(command, tmp_path):
    export, changes, warehouse = (
        tmp_path / name for name in ("export.parquet", "changes.parquet", "warehouse")
    )
    write_file(export, "payroll_raw", [raw_row()])
    missing_employee_change = change_row(
        1, 0, 1, employee_id=8, base_salary=50000, regular_gross_paid=48000
    )
    write_file(
        changes,
        "wh_changes",
        [missing_employee_change, change_row(2, 0, 2, title_id=9)],
    )
    command("load", export, warehouse)
    command("correct", changes, warehouse)
    assert rows(command("recover", export, warehouse)) == [(1, 1, "recovered", 1)]
    outcomes_df = command("enforce", warehouse, tmp_path / "strict").where(
        "table_name = 'wh_fact'"
    )
    assert_same_rows(outcomes_df, [("wh_fact", "kept", 1), ("wh_fact", "orphan", 1)])


def test_watch_commands_ingest_files_and_feed(command, export, tmp_path):
    command("watch-files", export.parent, tmp_path / "staged", save=False)
    assert dict(rows(command("status", tmp_path / "staged"))) == {
        "staging_payroll": 10,
        "rejected_lines": 0,
    }
    write_file(tmp_path / "landing" / "delivery.parquet", "payroll_feed", [feed_row()])
    command(
        "watch-feed", "health", tmp_path / "landing", tmp_path / "health", save=False
    )
    assert rows(command("status", tmp_path / "health")) == [("feed_health", 1)]


def test_list_prints_all_named_queries(command, capsys):
    command("list", save=False)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
