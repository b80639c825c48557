"""Tests for CSV files with newlines in quoted fields. The data is synthetic; malformed records are deliberate."""

import csv
import random

import pytest

from starmart.plans.intake.staging import REJECTED_LINES_TABLE, stage_export_files
from starmart.session import temporary_settings
from starmart.sources.export_files import ExportFiles, read_text
from starmart.sources.releases import read_published_table
from starmart.sources.spanning_lines import join_multiline_records
from tests.made_up import csv_line, make_dataframe
from tests.support import assert_same_rows


def reference_parse_records(lines: list[str]) -> list[tuple[int, str]]:
    """Return (starting line number, raw text) for each record found by the standard library's CSV reader."""
    reader = csv.reader(f"{line}\n" for line in lines)
    records = []
    lines_read = 0
    for _ in reader:
        records.append((lines_read + 1, "\n".join(lines[lines_read : reader.line_num])))
        lines_read = reader.line_num
    return records


@pytest.mark.parametrize("stretch_lines", [1, 7, 1000])
def test_record_boundaries_match_csv_reader_on_random_text(spark, stretch_lines):
    rng = random.Random(stretch_lines)
    files = {
        f"{n}.csv": [
            "".join(rng.choices('"",,a ', k=rng.randrange(6))) for _ in range(n)
        ]
        for n in range(1, 90)
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    df = make_dataframe(
        spark,
        "source_file string, line_no bigint, line_text string",
        rng.sample(lines, len(lines)),
    )
    expected = [
        (name, *record)
        for name, texts in files.items()
        for record in reference_parse_records(texts)
    ]
    assert_same_rows(join_multiline_records(df, stretch_lines), expected)


def test_embedded_newlines_are_preserved_across_file_splits(spark, tmp_path):
    notes = ["a\r\nb", "\n", 'Name,Pay\n"x",1\n\n', "\rélm\r", "long\n" * 3000, "plain"]
    data = [(note, str(number)) for number, note in enumerate(notes * 2)]
    records = ["Name,Pay", *(csv_line(row, quote_all=True) for row in data)]
    (tmp_path / "notes.csv").write_bytes("\r\n".join(records).encode())
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, small_splits_conf):
        assert (
            read_text(spark.read, tmp_path).select("block_start").distinct().count() > 5
        )
        files = ExportFiles.from_folder(
            spark, tmp_path, {"name": "Name", "pay": "Pay"}, multiline=True
        )
    assert_same_rows(files.records().drop("source_file"), data)


def test_staging_rejects_whole_records_and_overwrites_previous_run(spark, tmp_path):
    source = tmp_path / "export.csv"
    target = str(tmp_path / "staged")
    source.write_text(
        '"Desk\nNote",Last Name\n-,"O\nAK"\n"a\nb",c,d\n\n5" nail,ELM\n-,ASH\n"short\n"\n-,"open\n-,FIR'
    )
    for _ in range(2):
        staged = stage_export_files(spark, source, target, multiline=True)
    assert_same_rows(staged.select("last_name"), [("O\nAK",), ("ASH",), (None,)])
    rejected = [
        (5, "long", '"a\nb",c,d'),
        (8, "misquoted", '5" nail,ELM'),
        (12, "misquoted", '-,"open\n-,FIR'),
    ]
    assert_same_rows(
        read_published_table(spark, target, REJECTED_LINES_TABLE).drop("source_file"),
        rejected,
    )
