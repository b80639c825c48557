"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in a single task.

Whether a line ends inside quotes depends only on its text and on whether it starts inside quotes. Each chunk of a
file is therefore evaluated for both initial states, and a pass over one summary row per chunk resolves the actual one.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from starmart.functions.quoting import ends_inside_quotes
from starmart.scratch import materialize

CHUNK_LINES = 100_000


def join_multiline_records(
    lines_df: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Merge lines (`source_file`, `line_no`, `line_text`) into records, each numbered by its first line.

    A field with no closing quote extends to the next quote or the end of the file. `chunk_lines` sets the
    chunk size and does not affect the result.
    """
    join_keys = ["source_file", "line_no"]
    fragments_df = materialize(_find_multiline_fragments(lines_df, chunk_lines))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines_df.join(fragments_df, join_keys)
        .groupBy("source_file", "first_line")
        .agg(array_join(sorted_lines, "\n"))
    )
    return materialize(
        lines_df.join(fragments_df, join_keys, "anti")
        .select(*join_keys, "line_text")
        .union(merged_df)
    )


def _find_multiline_fragments(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Return the lines that belong to multiline records, each with the `first_line` of its record."""
    chunk_keys = ["source_file", "stretch"]
    text = col("line_text")
    line_no = col("line_no")
    transitions_df = lines_df.select(
        "source_file",
        expr(f"line_no div {chunk_lines} AS stretch"),
        line_no,
        ends_inside_quotes(text).alias("open_from_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("open_from_inside"),
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(line_no)
    record_end_exprs = {
        f"end_from_{state}": F.max(when(~col(f"open_from_{state}"), line_no)).over(
            chunk_window
        )
        for state in ("outside", "inside")
    }
    line_states_df = materialize(
        _compose_transitions(transitions_df, chunk_window).withColumns(record_end_exprs)
    )

    state_columns = ("open_from_outside", "open_from_inside", *record_end_exprs)
    chunks_df = line_states_df.groupBy(*chunk_keys).agg(
        *(max_by(name, line_no).alias(name) for name in state_columns)
    )
    file_window = Window.partitionBy("source_file").orderBy("stretch")
    initial_states_df = (
        _compose_transitions(chunks_df, file_window)
        .withColumn(
            "begins_inside", lag("open_from_outside", default=False).over(file_window)
        )
        .withColumn(
            "earlier_end",
            F.max(_last_record_end()).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*chunk_keys, "begins_inside", "earlier_end")
    )

    first_line = coalesce(_last_record_end(), "earlier_end", lit(0)) + 1
    unterminated_df = line_states_df.join(
        materialize(initial_states_df), chunk_keys
    ).where(first_line <= line_no)
    line_numbers = when(line_no == first_line, array(line_no, line_no + 1)).otherwise(
        array(line_no + 1)
    )
    return unterminated_df.select(
        "source_file",
        first_line.alias("first_line"),
        explode(line_numbers).alias("line_no"),
    )


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A transition preserves, flips or resets the state, so only the last reset and the flips after it matter.
    """
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    flips = col("flips")
    flips_df = transitions_df.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside.cast("int") - flips),
        ignorenulls=True,
    ).over(window)

    def get_end_state(initial_state: int) -> Column:
        return (coalesce(last_reset, lit(initial_state)) + flips) % 2 == 1

    return flips_df.withColumns(
        {"open_from_outside": get_end_state(0), "open_from_inside": get_end_state(1)}
    ).drop("flips")


def _last_record_end() -> Column:
    """Return the latest line in the chunk that ends a record, given the actual initial state, or null if none has."""
    return when(col("begins_inside"), col("end_from_inside")).otherwise(
        col("end_from_outside")
    )
