"""Grouping and set operators. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct

from starmart.functions.exact import mean_sort_key, ratio

EXACT_MEAN = "exact_mean"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def group_sum(
    df: DataFrame, keys: Sequence[Column | str], *columns: str, **measures: Column | str
) -> DataFrame:
    """Sum `columns` and the named `measures` per group. Decimal sums are widened to precision 38."""
    measures = {column: column for column in columns} | measures
    sums = df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    decimal_casts = {
        field.name: col(field.name).cast(f"decimal(38,{field.dataType.scale})")
        for field in sums.schema
        if field.name in measures and getattr(field.dataType, "precision", 38) < 38
    }
    return sums.withColumns(decimal_casts) if decimal_casts else sums


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    Grouping by a struct hides this side's existing partitioning from the planner, which preserves its shuffle.
    """
    grouped = df.groupBy(struct(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, col(key)[key])


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str,
    rows: str | None = None,
) -> DataFrame:
    """Compute each group's `row_count`, mean of `measure` (named `alias`) and `EXACT_MEAN` sort key.

    If the input is pre-aggregated, `rows` names the column holding the row count of each partial sum.
    """
    sums = group_sum(df, keys, row_count=rows or lit(1), total=measure)
    total = col("total")
    row_count = col("row_count")
    return sums.select(
        *keys,
        row_count,
        ratio(total, row_count).alias(alias),
        mean_sort_key(total, row_count).alias(EXACT_MEAN),
    )


def pivot_fill(
    df: DataFrame,
    row_key: str,
    column_key: str,
    measure: str,
    pivot_values: Sequence,
    fill_value: int = 0,
) -> DataFrame:
    """Pivot to one row per `row_key` and one column of sums per pivot value, replacing nulls with `fill_value`."""
    pivoted = (
        df.groupBy(row_key).pivot(column_key, list(pivot_values)).agg(F.sum(measure))
    )
    return pivoted.fillna(fill_value, pivoted.columns[1:])


def densify_matrix(
    cells: DataFrame, row_keys: Sequence[str], column_key: str, measure: str
) -> DataFrame:
    """Expand a sparse matrix to every combination of its rows and columns, filling missing cells with 0.

    The distinct values of `column_key` are collected into one array, so it must have low cardinality, such as years.
    """
    axis = cells.agg(collect_set(struct(column_key))).scalar()
    grid = (
        cells.select(*row_keys)
        .distinct()
        .withColumn("axis", axis)
        .select(*row_keys, inline("axis"))
    )
    filled = cells.select(*row_keys, column_key, measure).unionByName(
        grid.withColumn(measure, lit(0))
    )
    return group_sum(filled, [*row_keys, column_key], **{measure: measure})


def distinct_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys`, treating null as a value."""
    return df.select(*keys).distinct()


def union_members(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys` across several DataFrames."""
    return distinct_members(union_all(df.select(*keys) for df in dfs), keys)
