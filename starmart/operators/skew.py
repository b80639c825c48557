"""Hot key salting for tables that may contain many duplicate rows.

Adaptive query execution splits skewed partitions by compressed size. That works for distinct rows, but
duplicates compress so well that one task could receive billions of them. This module uses row counts instead.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from starmart.functions.literals import array_literal
from starmart.operators.sketches import find_frequent_values

HOT_KEY_THRESHOLD = 0.01
COPIES_PER_CHUNK = 100_000

# (key hash, share of rows) for each hot key. Has at most 2 / `HOT_KEY_THRESHOLD` entries.
HotKeys = Sequence[tuple[int, float]]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot keys in one pass over the key columns."""
    frequent = find_frequent_values(
        df.select(xxhash64(*keys).alias("key")), ["key"], HOT_KEY_THRESHOLD
    )
    return [(row.value, row.share) for row in frequent.collect()]


def tasks_per_key(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> Column:
    """Return the salt bucket count for each row's key: its share of the shuffle partitions if hot, otherwise 1."""
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_by_key = map_from_arrays(
        array_literal((key_hash for key_hash, _ in hot_keys), "bigint"),
        array_literal(
            (math.ceil(share * num_partitions) for _, share in hot_keys), "int"
        ),
    )
    return coalesce(try_element_at(buckets_by_key, xxhash64(*keys)), lit(1))


def salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in [0, `num_buckets`) that varies across duplicate rows and is stable across retries.

    For Parquet tables the salt is derived from the file name and row index, which preserves predicate
    pushdown. Sources without file metadata fall back to the partition id.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return pmod(spark_partition_id(), num_buckets)
    return pmod(
        xxhash64(metadata["file_name"], metadata["row_index"]), num_buckets
    ).cast("int")


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    id_column: str,
    hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join by id, salting hot keys and replicating their dimension rows per salt bucket."""
    num_buckets = tasks_per_key(fact, [id_column], hot_keys)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        fact.withColumn("_salt", salt(fact, num_buckets))
        .join(salted_dimension, [id_column, "_salt"], how)
        .drop("_salt")
    )


def repeat_rows(
    df: DataFrame, count_column: str, per_piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row `count_column` times and drop that column. Large counts are chunked across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeat_count = col(count_column)
    chunks = df.where(repeat_count > 0).withColumn(
        "_made", explode(sequence(lit(0), repeat_count - 1, lit(per_piece)))
    )
    copy_indices = sequence(lit(1), least(repeat_count - col("_made"), lit(per_piece)))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.withColumn("_made", explode(copy_indices)).drop(
        count_column, "_made"
    )
