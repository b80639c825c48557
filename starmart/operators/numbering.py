"""Dense surrogate key generation without a single-partition window."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    monotonically_increasing_id,
    shiftright,
)

from starmart.functions.literals import array_literal
from starmart.operators.aggregates import distinct_members
from starmart.operators.joins import join_null_safe
from starmart.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_POSITION_BITS = 33

# Writes a table and returns the written rows.
TableWriter = Callable[[DataFrame], DataFrame]


def assign_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
    writer: TableWriter = materialize,
) -> DataFrame:
    """Prepend a column of consecutive ids starting at `after + 1`, following `order_by` or the existing row order.

    Each partition is numbered independently, and `writer` persists the result so that retries cannot change the
    ids. Per-partition row counts then give each partition's first id. Without `order_by`, rows are not shuffled.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    indexed_df = writer(
        ordered_df.select(monotonically_increasing_id().alias(id_column), "*")
    )
    row_offset = col(id_column).bitwiseAND(2**_POSITION_BITS - 1)
    partition_id = shiftright(id_column, _POSITION_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    first_ids = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    return indexed_df.withColumn(
        id_column, get(array_literal(first_ids, "bigint"), partition_id) + row_offset
    )


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the largest id in use, or 0 for an empty table."""
    return df.agg(F.max(id_column)).first()[0] or 0


def build_composite_dimension(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Assign ids 1..N to the distinct combinations of `keys` in ascending order (strings by code point, nulls last)."""
    return assign_sequential_ids(
        distinct_members(df, keys), id_column, _asc_nulls_last(keys)
    )


def build_dimension(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Build a dimension from a single key column; see `build_composite_dimension`."""
    return build_composite_dimension(df, [key], id_column)


def build_new_members(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str, after: int
) -> DataFrame:
    """Return the distinct keys of `df` missing from `dimension`, numbered in ascending order from `after + 1`."""
    new_members = join_null_safe(distinct_members(df, keys), dimension, keys, "anti")
    return assign_sequential_ids(new_members, id_column, _asc_nulls_last(keys), after)


def _asc_nulls_last(keys: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(key) for key in keys]
