"""Single-pass approximate profiling. Each task emits fixed-size sketches instead of raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from starmart.operators.profiling import aggregate_per_column

# A sketch retains 2**14 hashes: it is exact up to that cardinality and has a standard error of 0.8% above it.
DISTINCT_SKETCH_BITS = 14


def estimate_distinct(
    df: DataFrame, expressions: Mapping[str, Column | str]
) -> DataFrame:
    """Return the approximate distinct count (`distinct_estimate`) of each named expression (`subject`).

    Supports strings and integers; nulls and empty strings are ignored. The theta sketch retains the
    smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    estimates = {
        name: struct(
            theta_sketch_estimate(theta_sketch_agg(expr, DISTINCT_SKETCH_BITS)).alias(
                "distinct_estimate"
            )
        )
        for name, expr in expressions.items()
    }
    return aggregate_per_column(df, estimates).withColumnRenamed(
        "column_name", "subject"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: values that occur in at least `min_share` of the rows.

    Returns `column_name`, `value`, `row_estimate` and `share`. There are no false negatives, and no value
    below half of `min_share` is reported: the estimation error is under a tenth of `min_share`, and the
    cutoff is three quarters of it.
    """
    num_candidates = math.ceil(2 / min_share)
    sketches = {
        column: struct(
            count("*").alias("row_count"),
            call_function(
                "approx_top_k",
                col(column),
                lit(num_candidates),
                lit(20 * num_candidates),
            ).alias("top"),
        )
        for column in columns
    }
    items = aggregate_per_column(df, sketches).select(
        "column_name", "row_count", inline("top")
    )
    is_frequent = isnotnull("item") & (
        col("count") >= col("row_count") * (0.75 * min_share)
    )
    return items.where(is_frequent).selectExpr(
        "column_name",
        "item AS value",
        "count AS row_estimate",
        "count / row_count AS share",
    )
