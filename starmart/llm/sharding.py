"""Sharding by a k-d tree over document metadata, using only DataFrame operations.

Shards are nearly equal in bytes, and each covers a bounding box of the metadata space, so a reader filtering on
language or document length can skip most of them. The tree is built on narrow rows, one whole level at a time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starmart.llm.corpus import packed, unpack_rows, text_or_empty
from starmart.llm.lookups import salted_lookup
from starmart.llm.prefix_sums import with_prefix_sums
from starmart.llm.repeats import salt_repeated_keys
from starmart.scratch import materialize

# A group of duplicates may be split only if it exceeds both this fraction of a shard and the largest document.
MAX_GROUP_SHARE = 0.01


def stored_size_bytes() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int | None = None,
    target_bytes: int = 1 << 30,
    size: Column | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, a contiguous pseudo-random position within the shard, to every row.

    `num_shards` defaults to the number needed for an average size of at most `target_bytes`. Each tree node is split
    at its exact weighted median along whichever of `dimensions` has the widest range relative to the whole table;
    an odd shard count shifts the split away from the median. A shard's size then deviates from the mean by at most
    about one document or group, and shards may be empty if there are few documents.

    Numeric and temporal values keep their order; other values are ordered by hash. Nulls sort first, and ties are
    broken by hash, so any fraction of the rows may have the same metadata. Rows with the same `group` are
    co-located, unless a split falls on a group larger than `MAX_GROUP_SHARE`. In that case duplicate rows are also
    split, in the small buckets from `salt_repeated_keys`. `size` defaults to `stored_size_bytes`; null counts as 0.
    """
    if (
        not dimensions
        or target_bytes < 1
        or (num_shards is not None and num_shards < 1)
    ):
        raise ValueError(
            "Sharding needs a dimension, and a positive number or size of shards."
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    group_key = xxhash64(group)
    keyed_docs = packed(
        docs,
        "doc_id",
        xxhash64(group_key, "doc_id").alias("key"),
        group_key.alias("group"),
        zeroifnull(stored_size_bytes() if size is None else size).alias("bytes"),
        *(
            _dimension_coordinate(docs, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ),
    )
    keyed_docs = salt_repeated_keys(keyed_docs, "key")
    aggregates = [
        F.sum("bytes").alias("bytes"),
        *(F.min(name).alias(name) for name in ("group", *axes)),
    ]
    points = materialize(
        keyed_docs.groupBy("key").agg(count("*").alias("rows"), *aggregates)
    )
    total_bytes, max_bytes, *axis_ranges = (
        points.agg(F.sum("bytes"), F.max("bytes"), *map(_axis_range, axes))
        .fillna(0)
        .first()
    )
    num_shards = num_shards or max(1, math.ceil(total_bytes / target_bytes))

    points = _assign_partition_units(
        points, axes, max(max_bytes, MAX_GROUP_SHARE * total_bytes / num_shards)
    )
    units = (
        points.groupBy("unit")
        .agg(*aggregates)
        .withColumns({"shard": lit(0), "leaves": lit(num_shards)})
    )
    units = materialize(units)
    for _ in range((num_shards - 1).bit_length()):
        units = materialize(_split_nodes(units, dict(zip(axes, axis_ranges))))

    assignments = salted_lookup(
        points.select("key", "unit", "rows"),
        units.select("unit", "shard"),
        "unit",
        spread_by="key",
    )
    slot_offsets = with_prefix_sums(assignments.drop("unit"), "shard", ["key"], "rows")
    duplicate_index = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    sharded = keyed_docs.select("row", "key").join(slot_offsets, "key")
    return unpack_rows(
        sharded.withColumn("slot", col("before") + duplicate_index), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write a new Parquet folder partitioned by shard. Reading a shard's files in name order yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)


def _dimension_coordinate(docs: DataFrame, dimension: str) -> Column:
    value = col(dimension)
    data_type = docs.schema[dimension].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        return when(F.abs(number) < math.inf, number)
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _axis_range(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _assign_partition_units(
    points: DataFrame, axes: Sequence[str], max_group_bytes: float
) -> DataFrame:
    """Add `unit`, which the tree never splits: the point's group, or the point itself if the group is oversized.

    All points of an oversized group get the same coordinates, so only a split at that location separates them.
    """
    min_coordinates = struct(*(F.min(axis).alias(axis) for axis in axes))
    groups = points.groupBy("group").agg(
        F.sum("bytes").alias("bytes"), min_coordinates.alias("spot")
    )
    oversized_groups = groups.where(col("bytes") > max_group_bytes).drop("bytes")
    is_within_limit = col("spot").isNull()
    coordinates = {
        axis: when(is_within_limit, col(axis)).otherwise(col("spot")[axis])
        for axis in axes
    }
    unit = when(is_within_limit, col("group")).otherwise(col("key"))
    joined = salted_lookup(points, oversized_groups, "group", spread_by="key")
    return materialize(joined.withColumns({**coordinates, "unit": unit}).drop("spot"))


def _split_nodes(units: DataFrame, axis_ranges: dict[str, float]) -> DataFrame:
    """Split all nodes of one tree level. A node is identified by its first `shard` and covers `leaves` shards.

    One row per node is broadcast, so the broadcast size is bounded by the number of shards.
    """
    widths = array(
        *(
            coalesce(_axis_range(axis) / (span or 1), lit(0.0))
            for axis, span in axis_ranges.items()
        )
    )
    widest_axis = array_position(widths, array_max(widths)).cast("int")
    nodes = units.groupBy("shard").agg(
        F.sum("bytes").alias("node_bytes"), widest_axis.alias("widest")
    )
    coordinate = element_at(array(*axis_ranges), col("widest"))
    joined = units.join(broadcast(nodes), "shard").withColumn("coordinate", coordinate)
    prefix_sums = with_prefix_sums(
        joined, "shard", ["coordinate", "group", "unit"], "bytes"
    )

    leaves = col("leaves")
    left_leaves = shiftright("leaves", 1)
    is_right = col("before") + col("bytes") / 2 >= col("node_bytes") * (
        left_leaves / leaves
    )
    child_columns = {
        "shard": col("shard") + when(is_right, left_leaves).otherwise(0),
        "leaves": when(is_right, leaves - left_leaves).otherwise(left_leaves),
    }
    return prefix_sums.withColumns(child_columns).select(*units.columns)
