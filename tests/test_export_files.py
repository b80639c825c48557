"""Tests for reading CSV exports. The data is synthetic and includes intentionally malformed lines."""

import gzip

import pytest

from starmart.schema import LINE_ARCHIVE_SCHEMA
from starmart.session import temporary_settings
from starmart.sources.export_files import (
    ExportFiles,
    extract_file_id,
    read_text,
    scan_csv,
    unpack_archive,
)
from starmart.sources.tables import select_export_columns
from tests.made_up import make_dataframe, raw_row
from tests.support import assert_same_rows, rows

HEADERS = {"name": "Name", "pay": "Pay"}


def test_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        'Name,Pay\n ash ,"1,5"\n"b ""x"", c",N/A\n"NULL",""\nName,Pay\n\n \nshort'
    )
    (tmp_path / "windows.csv").write_bytes('﻿"Pay",Note,Name\r\n2,-,élm\r\n'.encode())
    (tmp_path / "bare.csv").write_text("Name,Pay\n")
    (tmp_path / "nothing.csv").write_text("")
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "packed.csv.gz").write_bytes(
        gzip.compress(b"name,Pay\nfir,3\n")
    )
    expected = [
        (" ash ", "1,5"),
        ('b "x", c', None),
        (None, None),
        ("Name", "Pay"),
        (" ", None),
        ("short", None),
    ]
    assert_same_rows(
        scan_csv(spark, tmp_path, HEADERS).drop("source_file"),
        [*expected, ("élm", "2"), (None, "3")],
    )


def test_preserves_header_and_line_numbers_across_file_splits(spark, tmp_path):
    malformed_lines = {2: 'a"b,1', 777: "a,1,", 1500: '"a"b,1', 3000: '"open,1'}
    for name in ("one.csv", "two.csv"):
        lines = [
            "Pay,Name",
            *(
                malformed_lines.get(line_no, f"{line_no},{name}")
                for line_no in range(2, 3001)
            ),
        ]
        (tmp_path / name).write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "7000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, small_split_conf):
        assert (
            read_text(spark.read, tmp_path).select("block_start").distinct().count() > 3
        )
        files = ExportFiles.from_folder(spark, tmp_path, HEADERS)
    rejected = [
        (line_no, "long" if line_no == 777 else "misquoted", text)
        for line_no, text in malformed_lines.items()
    ]
    assert_same_rows(files.rejected_lines().drop("source_file"), 2 * rejected)
    accepted = [
        (name, str(n))
        for name in ("one.csv", "two.csv")
        for n in range(2, 3001)
        if n not in malformed_lines
    ]
    assert_same_rows(files.records().drop("source_file"), accepted)


def test_handles_very_long_lines(spark, tmp_path):
    long_text = 'said "so", ' * 20_000
    (tmp_path / "long.csv").write_text(
        'Name,Pay\n"' + long_text.replace('"', '""') + '",1\n' + "," * 50_000
    )
    files = ExportFiles.from_folder(spark, tmp_path, HEADERS)
    assert rows(files.records().drop("source_file")) == [(long_text, "1")]
    assert rows(files.rejected_lines().select("line_no", "reason")) == [(3, "long")]


def test_unpack_archive_writes_one_file_per_id_and_preserves_line_numbers(
    spark, tmp_path
):
    lines = [
        (1, 26, "a,b,c"),
        *((1, n, f"a,{n}") for n in range(25, 1, -1)),
        (1, 1, "Name,Pay"),
    ]
    unpack_archive(
        make_dataframe(
            spark, LINE_ARCHIVE_SCHEMA, [*lines, (2, 2, "b"), (2, 1, "Name")]
        ),
        str(tmp_path / "files"),
    )
    assert [path.read_text() for path in tmp_path.glob("files/file_id=2/part-*")] == [
        "Name\nb\n"
    ]
    assert len(list(tmp_path.glob("files/file_id=1/part-*"))) == 1
    files = ExportFiles.from_folder(spark, tmp_path / "files", HEADERS)
    records_df = files.records().select(extract_file_id(), *HEADERS)
    assert_same_rows(
        records_df, [*((1, "a", str(n)) for n in range(2, 26)), (2, "b", None)]
    )
    assert rows(files.rejected_lines().select(extract_file_id(), "line_no")) == [
        (1, 26)
    ]


def test_only_middle_initial_column_is_optional(spark):
    raw_df = make_dataframe(
        spark, ", ".join(f"{column} string" for column in raw_row()), [raw_row()]
    )
    renamed_df = raw_df.drop("mid_init").withColumnRenamed(
        "borough", "Work Location Borough"
    )
    assert select_export_columns(renamed_df).first().asDict() == raw_row(mid_init=None)
    with pytest.raises(ValueError, match="borough, ot_hours"):
        select_export_columns(raw_df.drop("ot_hours", "borough"))
