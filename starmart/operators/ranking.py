"""Sorting and top-k with explicit tie-breaking and null ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def descending_rank_order(measure: str, tie_breaker: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then `tie_breaker` ascending, with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tie_breaker)]


def sort_report(
    df: DataFrame, by: str, descending: bool = False, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by one column, then ascending by `ties`. Nulls come last."""
    primary_order = desc_nulls_last(by) if descending else asc_nulls_last(by)
    return df.orderBy(primary_order, *map(asc_nulls_last, ties))


def top_k(df: DataFrame, measure: str, tie_breaker: str, k: int = 10) -> DataFrame:
    """Return the top `k` rows by `measure`, with ties ordered by `tie_breaker`. Each task emits at most `k` rows."""
    return df.orderBy(*descending_rank_order(measure, tie_breaker)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in the `place` column.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), each task keeps only its local top
    `k` per group before the shuffle, so a large group is never sent to a single task in full.
    """
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    return ranked.where(col(place) <= k)
