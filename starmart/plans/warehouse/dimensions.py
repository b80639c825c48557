"""Build dimension tables from cleaned records and extend them incrementally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.operators.aggregates import distinct_members, union_all
from starmart.operators.joins import fits_broadcast, join_null_safe
from starmart.operators.numbering import (
    build_composite_dimension,
    get_max_id,
    build_new_members,
)
from starmart.plans.intake.records import get_valid_records
from starmart.schema import DIMENSIONS, EMPLOYEE, SINGLE_KEY_DIMENSIONS, Dimension
from starmart.scratch import materialize
from starmart.session import map_concurrently
from starmart.sources.releases import Release

Members = Mapping[Dimension, DataFrame]


def build_dimensions(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Members:
    """Build each dimension from its distinct raw values, assigning surrogate keys 1..N in sorted order.

    `records` is scanned once per dimension, so materialize it first when building more than one.
    """
    return map_concurrently(
        records.sparkSession,
        lambda dimension: build_composite_dimension(
            records, dimension.keys, dimension.id
        ),
        dimensions,
    )


def write_dimensions(release: Release, members: Members) -> None:
    """Overwrite the dimension tables. The changes take effect atomically when the release is published."""
    map_concurrently(
        release.spark,
        lambda dimension: release.replace(dimension.table, members[dimension]),
        members,
    )


def extend_dimensions(
    release: Release,
    records: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    used_ids: Mapping[str, int | None] | None = None,
) -> dict[Dimension, int]:
    """Append new members from `records` to the stored dimensions, leaving existing ids and files unchanged.

    New ids start after a high-water mark: the greater of the dimension's max id and its entry in `used_ids`,
    which is keyed by id column. Returns that high-water mark for each dimension.
    """

    def extend(dimension: Dimension) -> int:
        return _extend_dimension(
            release,
            dimension,
            records,
            release.table(dimension.table),
            (used_ids or {}).get(dimension.id),
        )

    return map_concurrently(release.spark, extend, dimensions)


def extend_for_batch(release: Release, records: DataFrame) -> Members:
    """Extend the dimensions from a materialized batch and return members covering all of its key lookups.

    For a small batch, a semi join filters the employee dimension first, so it is scanned but not shuffled.
    A large batch uses a sort-merge join so that neither side is broadcast.
    """
    can_broadcast = fits_broadcast(records)

    def get_lookup_members(dimension: Dimension) -> DataFrame:
        stored_members = release.table(dimension.table)
        if dimension != EMPLOYEE:
            return stored_members
        return (
            join_null_safe(stored_members, records, dimension.keys, "semi")
            if can_broadcast
            else stored_members.hint("merge")
        )

    map_concurrently(
        release.spark,
        lambda dimension: _extend_dimension(
            release, dimension, records, get_lookup_members(dimension)
        ),
        DIMENSIONS,
    )
    return {dimension: get_lookup_members(dimension) for dimension in DIMENSIONS}


def materialize_member_combinations(raw: DataFrame) -> DataFrame:
    """Materialize distinct (agency, title, borough, year) combinations so four dimensions share one scan."""
    keys = [key for dimension in SINGLE_KEY_DIMENSIONS for key in dimension.keys]
    return materialize(distinct_members(get_valid_records(raw), keys))


def union_dimensions(members: Members) -> DataFrame:
    """Union single-key dimensions into `dimension`, `member_id`, `member_value` and any extra columns."""
    return union_all(
        table.select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id).alias("member_id"),
            col(dimension.keys[0]).cast("string").alias("member_value"),
            *(column for column in table.columns if column not in dimension.columns),
        )
        for dimension, table in members.items()
    )


def _extend_dimension(
    release: Release,
    dimension: Dimension,
    records: DataFrame,
    existing_members: DataFrame,
    max_used_id: int | None = None,
) -> int:
    max_id = get_max_id(release.table(dimension.table), dimension.id)
    max_id = max_id if max_used_id is None else max(max_id, max_used_id)
    new_members = build_new_members(
        records, existing_members, dimension.keys, dimension.id, max_id
    )
    if not new_members.isEmpty():
        release.append(dimension.table, new_members)
    return max_id
