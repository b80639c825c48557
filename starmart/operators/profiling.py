"""Exact data quality metrics for string columns whose missing values are already normalized to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from starmart.functions.cells import number_kind, parse_money
from starmart.functions.digests import row_digest
from starmart.functions.exact import divide_half_even


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `id_columns`, `column_name` and `cell`."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "cell")


def profile_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_columns(df: DataFrame, amount_column: str | None = None) -> DataFrame:
    """Return one row per column with the `profile_types` and `profile_nulls` metrics, computed in a single scan.

    If `amount_column` is given, every row also includes its `profile_amounts` metrics from the same scan.
    """
    columns = df.columns
    number_kinds = [
        number_kind(column).alias(f"kind_{index}")
        for index, column in enumerate(columns)
    ]
    counts = aggregate_per_column(
        df.select(
            *number_kinds, *(_cell_and_amount(amount_column) if amount_column else ())
        ),
        {
            column: expr(
                f"struct(count(*) AS row_count, count(kind_{index}) AS present_cells,"
                f" count_if(kind_{index} = 2) AS integer_cells, count_if(kind_{index} > 0) AS number_cells)"
            )
            for index, column in enumerate(columns)
        },
        *(_amount_aggregates() if amount_column else ()),
    )
    inferred_type = expr(
        """CASE WHEN present_cells > 0 AND integer_cells = present_cells THEN 'bigint'
                WHEN number_cells = present_cells THEN 'double'
                ELSE 'string' END"""
    )
    return _with_missing_stats(counts).withColumn("inferred_type", inferred_type)


def profile_types(df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type (bigint, double or string) and return it with the supporting counts."""
    return profile_columns(df).select(
        "column_name", "present_cells", "integer_cells", "number_cells", "inferred_type"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return `missing_cells` and `missing_percent` (one decimal place, null for empty input) per column."""
    counts = {
        column: F.struct(
            count("*").alias("row_count"), count(column).alias("present_cells")
        )
        for column in df.columns
    }
    return _with_missing_stats(aggregate_per_column(df, counts)).select(
        "column_name", "missing_cells", "missing_percent"
    )


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `duplicate_rows`.

    Three identical rows count as two duplicates. Only row digests are shuffled.
    """
    digest_counts = df.groupBy(*row_digest(df.columns)).count()
    row_count = zeroifnull(F.sum("count"))
    return digest_counts.agg(
        row_count.alias("row_count"), (row_count - count("*")).alias("duplicate_rows")
    )


def profile_amounts(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the `profile_numeric` and `profile_bad_values` metrics, computed in one scan."""
    return df.select(*_cell_and_amount(column)).agg(*_amount_aggregates())


def profile_numeric(df: DataFrame, column: str) -> DataFrame:
    """Return the count, mean (rounded to cents), min and max of parseable amounts. The mean is 0 if there are none."""
    return profile_amounts(df, column).drop("bad_values")


def profile_bad_values(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with `bad_values`, the number of non-null values that fail to parse as amounts."""
    return profile_amounts(df, column).select("bad_values")


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of non-null `distinct_values` per column, sensitive to case and whitespace."""
    values = (
        df.select(posexplode(array(*columns)).alias("place", "cell"))
        .where("cell IS NOT NULL")
        .distinct()
    )
    counts = {
        column: expr(f"struct(count_if(place = {index}) AS distinct_values)")
        for index, column in enumerate(columns)
    }
    return aggregate_per_column(values, counts)


def profile_duplicates_and_cardinality(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute `profile_duplicates` and the cardinality of each of `columns` (`distinct_values`) in a single scan."""
    entries = [
        F.struct(lit(None).cast("string").alias("cell"), *row_digest(df.columns))
    ]
    placeholder_digest = [
        lit(0).cast("bigint").alias(field) for field in ("high", "low")
    ]
    entries += [
        F.struct(col(column).alias("cell"), *placeholder_digest) for column in columns
    ]
    entries_df = df.select(posexplode(array(*entries))).select("pos", "col.*")
    entries_df = entries_df.groupBy(*entries_df.columns).count()
    row_count = expr("zeroifnull(sum(count) FILTER (WHERE pos = 0))")
    distinct_counts = (
        expr(f"count_if(pos = {index + 1} AND cell IS NOT NULL)")
        for index in range(len(columns))
    )
    duplicate_count = row_count - expr("count_if(pos = 0)")
    return entries_df.agg(
        row_count.alias("row_count"),
        duplicate_count.alias("duplicate_rows"),
        array(*distinct_counts).alias("distinct_values"),
    )


def profile_by_period(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Return completeness, cardinality and drift from the previous period, per integer `period` and column.

    Values are pre-aggregated by period, so the window that finds a value's previous period holds only
    one row per period, even if the whole column has the same value.
    """
    unpivoted = unpivot_columns(df.withColumn("period", period), columns, ["period"])
    value_counts = unpivoted.groupBy("period", "column_name", "cell").count()
    last_seen = lag("period").over(
        Window.partitionBy("column_name", "cell").orderBy("period")
    )
    value_counts = value_counts.withColumn(
        "is_new", ~last_seen.eqNullSafe(col("period") - 1)
    )
    period_stats = value_counts.groupBy("period", "column_name").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(cell IS NULL, count, 0))").alias("missing_cells"),
        count("cell").alias("distinct_values"),
        expr("count_if(is_new AND cell IS NOT NULL)").alias("new_values"),
    )

    period_window = Window.partitionBy("column_name").orderBy("period")
    is_consecutive = lag("period").over(period_window) == col("period") - 1
    missing_share = col("missing_cells") / col("row_count")
    return period_stats.select(
        "period",
        "column_name",
        "row_count",
        "missing_cells",
        "distinct_values",
        missing_share.alias("missing_share"),
        when(is_consecutive, col("new_values")).alias("new_values"),
        when(is_consecutive, lag(missing_share).over(period_window)).alias(
            "prior_missing_share"
        ),
    )


def aggregate_per_column(
    df: DataFrame, column_aggs: dict[str, Column], *shared_aggs: Column
) -> DataFrame:
    """Compute a struct of aggregates for each column in a single pass, and return one row per `column_name`.

    Unlike unpivoting and grouping, this does not multiply the input rows and still returns a row per column
    for empty input. Any `shared_aggs` are repeated in every row.
    """
    entries = (
        part for name, struct in column_aggs.items() for part in (lit(name), struct)
    )
    aggregated = df.agg(create_map(*entries).alias("figures"), *shared_aggs)
    exploded = aggregated.select(
        explode("figures").alias("column_name", "figure"), *aggregated.columns[1:]
    )
    return exploded.select("column_name", "figure.*", *aggregated.columns[1:])


def _cell_and_amount(column: str) -> list[Column]:
    return [col(column).alias("cell"), parse_money(column).alias("amount")]


def _amount_aggregates() -> list[Column]:
    valid_count = count("amount")
    return [
        valid_count.alias("valid_values"),
        (count("cell") - valid_count).alias("bad_values"),
        zeroifnull(divide_half_even(F.sum("amount"), valid_count, 2)).alias(
            "mean_amount"
        ),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ]


def _with_missing_stats(counts: DataFrame) -> DataFrame:
    missing_count = expr("row_count - present_cells")
    missing_percent = divide_half_even(missing_count * 100, col("row_count"), 1)
    return counts.withColumns(
        {"missing_cells": missing_count, "missing_percent": missing_percent}
    )
