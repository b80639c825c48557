"""Joins between records and dimensions.

These joins use no broadcast hints, because a dimension built from dirty text can be arbitrarily large. Spark
broadcasts a side whose measured size is under `spark.sql.autoBroadcastJoinThreshold` and shuffles it
otherwise; adaptive query execution then splits skewed partitions across tasks. For tables with many
duplicate rows, see `starmart.operators.skew`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table has few enough rows to be broadcast repeatedly.

    Spark estimates a projection's size as a fraction of the compressed files, so millions of keys can look small.
    """
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def dedupe_dimension(
    dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Deduplicate a dimension on `keys`, keeping the smallest id, so that lookups cannot fan out."""
    return dimension.groupBy(*keys).agg(F.min(id_column).alias(id_column))


def lookup_composite_key(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add the id of the dimension member that matches each row on all `keys`, or null if there is no match.

    `dimension` must be unique on `keys`; see `dedupe_dimension`.
    """
    return join_null_safe(df, dimension.select(id_column, *keys), keys, "left")


def lookup_key(
    df: DataFrame, dimension: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Look up the dimension id by a single key column; see `lookup_composite_key`."""
    return lookup_composite_key(df, dimension, [key], id_column)


def join_dimension(
    fact: DataFrame, dimension: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension's attributes by id. Rows with a null or unmatched id are dropped unless `how` is 'left'."""
    return fact.join(dimension, id_column, how)


def join_star(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join `fact` to each of `dimensions`, which are keyed by id column; see `join_dimension`."""
    for id_column, dimension in dimensions.items():
        fact = join_dimension(fact, dimension, id_column, how)
    return fact
