"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    zeroifnull,
)

from starmart.operators.joins import join_null_safe
from starmart.scratch import materialize


def with_prefix_sums(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group. `order_cols` must have no ties.

    Rows are range-partitioned into partitions of similar size, so a large group spans many tasks. The partitions are
    materialized to keep their sampled boundaries stable across retries. Each partition then sums its own rows and
    adds the total of the preceding partitions as an offset. Only a partition's first group can have started in an
    earlier one, so at most one offset per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias("subtotal")
    )
    preceding_partitions = (
        Window.partitionBy(group_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        group_col,
        "range",
        F.sum("subtotal").over(preceding_partitions).alias("carried"),
    )
    offsets = broadcast(offsets.where(col("carried").isNotNull()))

    preceding_rows = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = zeroifnull("carried") + coalesce(
        F.sum(value_col).over(preceding_rows), lit(0)
    )
    return join_null_safe(partitioned, offsets, [group_col, "range"], "left").select(
        *df.columns, prefix_sum.alias("before")
    )
