"""Read CSV export files that each have their own header.

Spark's CSV reader applies one column order to all files, drops extra fields and tolerates malformed quoting.
This module instead reads the files as splittable text and validates each line against its file's header.
By default each line is one record, so a missing quote invalidates only that line. Files with line breaks in
quoted fields must be read with `multiline`; otherwise the continuation lines are parsed as separate records.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_instr,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starmart.functions.quoting import (
    is_well_quoted,
    record_pattern,
    split_fields,
    unquote,
)
from starmart.operators.cleaning import normalize_missing
from starmart.schema import HEADERS
from starmart.scratch import materialize
from starmart.sources.folders import ALL_FILES_OPTIONS
from starmart.sources.spanning_lines import join_multiline_records

LINE_KINDS = ("empty", "misquoted", "long", "short", "complete")


class ExportFiles:
    """A set of export files, given as a DataFrame with a file column, a 1-based `line_no` and `line_text`."""

    def __init__(
        self,
        lines_df: DataFrame,
        file_column: str,
        headers: Mapping[str, str] = HEADERS,
    ):
        self.lines = lines_df
        self.file_column = file_column
        self.headers = headers
        known_headers = lit(list(headers.values()))
        header_lines_df = lines_df.where("line_no = 1")
        headers_df = header_lines_df.select(
            file_column, transform(split_fields("line_text"), unquote).alias("names")
        )
        # One row per file. Materialized so Spark knows its size and can broadcast it instead of shuffling the lines.
        self.layouts = materialize(
            headers_df.select(
                file_column,
                size("names").alias("width"),
                record_pattern(size("names")).alias("line_pattern"),
                transform(
                    known_headers,
                    lambda name: array_position("names", name).cast("int") - 1,
                ).alias("places"),
                size(
                    F.filter("names", lambda name: ~array_contains(known_headers, name))
                ).alias("unknown_headers"),
            )
        )

    @classmethod
    def from_text(
        cls,
        df: DataFrame,
        headers: Mapping[str, str] = HEADERS,
        multiline: bool = False,
    ) -> "ExportFiles":
        """Create an instance from the output of `read_text`, identifying files by `source_file`.

        With `multiline`, quoted fields may contain line breaks, and each record takes the number of its first line.
        """
        lines_df = (
            join_multiline_records(_number_lines(df))
            if multiline
            else _number_lines(df)
        )
        text_without_cr = expr(
            r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
        )
        return cls(
            lines_df.withColumn("line_text", text_without_cr), "source_file", headers
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        path: str,
        headers: Mapping[str, str] = HEADERS,
        multiline: bool = False,
    ) -> "ExportFiles":
        """Read the files at `path` recursively; see `from_text`."""
        return cls.from_text(read_text(spark.read, path), headers, multiline)

    def records(self) -> DataFrame:
        """Return one row per valid line: the file column and the fields as strings, with null for missing values."""
        valid_df = self._body().where((col("line_text") != "") & _matches_header())
        fields_df = valid_df.withColumn("fields", split_fields("line_text")).selectExpr(
            self.file_column,
            *(
                f"get(fields, places[{index}]) AS `{column}`"
                for index, column in enumerate(self.headers)
            ),
        )
        unquoted_df = fields_df.withColumns(
            {column: unquote(col(column)) for column in self.headers}
        )
        return normalize_missing(unquoted_df, list(self.headers))

    def absent_columns(self) -> list[str]:
        """Return the expected columns that are missing from every file."""
        present = self.layouts.selectExpr(
            *(f"any(places[{index}] >= 0)" for index in range(len(self.headers)))
        ).first()
        return [
            column
            for column, is_present in zip(self.headers, present)
            if not is_present
        ]

    def rejected_lines(self) -> DataFrame:
        """Return the malformed lines with a rejection `reason`: 'misquoted' or 'long' (too many fields)."""
        rejected_df = self._body().where(~_matches_header())
        return rejected_df.select(
            self.file_column,
            "line_no",
            _rejection_reason().alias("reason"),
            "line_text",
        )

    def summary(self) -> DataFrame:
        """Return per-file counts of missing headers, unknown headers and data lines of each of `LINE_KINDS`."""
        line_kind = (
            when(col("line_text") == "", "empty")
            .when(~_matches_header(), _rejection_reason())
            .when(size(split_fields("line_text")) < col("width"), "short")
            .otherwise("complete")
        )
        # Grouping directly by the join key would prevent skew join optimization for very large files.
        by_file = (
            self._body()
            .withColumn("kind", line_kind)
            .groupBy(struct(self.file_column).alias("file"))
        )
        counts_df = by_file.agg(
            *(count_if(col("kind") == name).alias(name) for name in LINE_KINDS)
        )
        return self.layouts.join(
            counts_df.select("file.*", *LINE_KINDS), self.file_column, "left"
        ).select(
            self.file_column,
            expr("size(filter(places, place -> place < 0))").alias("absent_headers"),
            "unknown_headers",
            *(zeroifnull(name).alias(f"{name}_lines") for name in LINE_KINDS),
        )

    def _body(self) -> DataFrame:
        return self.lines.where("line_no > 1").join(self.layouts, self.file_column)


def scan_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Read the valid records from the CSV files at `path`. `headers` maps each output column to its file header."""
    return ExportFiles.from_folder(spark, path, headers).records()


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from `path` recursively, in batch or streaming mode, with their source file and block offset."""
    text_df = reader.options(**ALL_FILES_OPTIONS).text(str(path), lineSep="\n")
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def unpack_archive(lines_df: DataFrame, folder: str, *partition_by: str) -> None:
    """Restore archived lines as one file per `file_id`, under `<folder>/file_id=<id>/`.

    Each file is written by one task, whose sort may spill to disk. `partition_by` adds partitions above `file_id`.
    """
    partition_columns = [*partition_by, "file_id"]
    sorted_df = lines_df.repartition("file_id").sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    ).text(folder)


def extract_file_id() -> Column:
    """Extract `file_id` from the `source_file` path of an unpacked file. The result is null for other files."""
    return (
        regexp_extract("source_file", r"/file_id=(-?\d+)/", 1)
        .try_cast("bigint")
        .alias("file_id")
    )


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, using per-block offsets to avoid moving a file into one partition."""
    indexed_df = materialize(text_df.withColumn("mark", monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy("source_file", "block_start").agg(
        F.max("mark").alias("last"), count("*").alias("lines")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    offsets_df = materialize(
        blocks_df.select(
            "source_file", "block_start", (running_count - col("last")).alias("shift")
        )
    )
    joined_df = indexed_df.join(offsets_df, ["source_file", "block_start"])
    return joined_df.selectExpr("source_file", "mark + shift AS line_no", "line_text")


def _matches_header() -> Column:
    # Unlike `rlike`, `regexp_instr` recompiles a non-literal pattern only when its value changes.
    return regexp_instr("line_text", "line_pattern") > 0


def _rejection_reason() -> Column:
    return when(is_well_quoted(col("line_text")), "long").otherwise("misquoted")
