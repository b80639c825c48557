"""Enforce primary key, foreign key and length constraints, so the warehouse can be loaded into a strict database.

Each row is assigned the first matching outcome:

- `null_id`: the id is null.
- `repeated_id`: the id is a duplicate. Among differing rows with the same id, the one that sorts first is retained.
- `too_long`: a string exceeds its length limit, ignoring trailing spaces.
- `orphan`: a fact row has a non-null foreign key with no matching dimension row.
- `rejected_member`: a foreign key references a rejected dimension row.
- `kept`: valid. Null foreign keys and values, unreferenced dimension rows and equal values across ids are allowed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    row_number,
    rtrim,
    substring,
    when,
)

from starmart.operators.aggregates import union_all
from starmart.operators.joins import join_star
from starmart.operators.numbering import get_max_id
from starmart.operators.skew import repeat_rows
from starmart.plans.warehouse.corrections import ID_HIGH_WATER_MARK_KEY
from starmart.plans.warehouse.layout import layout_distinct_fact
from starmart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    LENGTH_LIMITS,
    STAR_TABLES,
    Dimension,
)
from starmart.scratch import materialize, scratch_scope
from starmart.session import map_concurrently
from starmart.sources.releases import Release
from starmart.star import FOLDER_NAMES, Star

VALID_OUTCOME = "kept"


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that stores a star table's rejected rows in full, with their `outcome`."""
    return f"quarantined_{name}"


def enforce_constraints(star: Star, target: str) -> DataFrame:
    """Publish valid rows as a warehouse at `target` and rejected rows as quarantine tables, overwriting both.

    Valid rows are unchanged except for trimming trailing spaces beyond a limit. Returns `read_constraint_outcomes`.
    """
    spark = star.fact.sparkSession
    release = Release.latest(spark, target)

    def enforce_dimension(dimension: Dimension) -> DataFrame:
        _write_with_quarantine(
            release, dimension.table, _deduplicate_rows(star.members(dimension))
        )
        return _find_foreign_key_violations(
            star, release.table(dimension.table), dimension
        )

    with scratch_scope(spark):
        violations = map_concurrently(spark, enforce_dimension, DIMENSIONS)
        rows = join_star(
            _deduplicate_rows(star.fact),
            {dimension.id: ids for dimension, ids in violations.items()},
            "left",
        )
        # Null when all five foreign keys are valid.
        is_orphan = greatest(*(f"lacks_{dimension.name}" for dimension in DIMENSIONS))
        _write_with_quarantine(
            release,
            FACT_TABLE,
            rows,
            when(is_orphan, "orphan").when(~is_orphan, "rejected_member"),
        )
    # A quarantined record may be fixed and reloaded, so later loads must not reuse its id.
    release.notes[ID_HIGH_WATER_MARK_KEY] = max(
        release.notes.get(ID_HIGH_WATER_MARK_KEY, 0),
        get_max_id(star.fact, "payroll_id"),
    )
    return read_constraint_outcomes(release.publish())


def read_constraint_outcomes(release: Release) -> DataFrame:
    """Return `row_count` per `table_name`, `row_id` and `outcome` across the validated and quarantine tables."""

    def select_row_ids(table: DataFrame, name: str, *extra_columns: str) -> DataFrame:
        row_id = col(STAR_TABLES[name][0]).alias("row_id")
        return table.select(
            lit(FOLDER_NAMES[name]).alias("table_name"), row_id, *extra_columns
        )

    valid_rows = union_all(
        select_row_ids(release.table(name), name) for name in STAR_TABLES
    )
    rejected_rows = union_all(
        select_row_ids(release.table(quarantine_table_name(name)), name, "outcome")
        for name in STAR_TABLES
    )
    rejected_counts = rejected_rows.groupBy(*rejected_rows.columns).agg(
        count("*").alias("row_count")
    )
    return rejected_counts.unionByName(
        valid_rows.withColumns({"outcome": lit(VALID_OUTCOME), "row_count": lit(1)})
    )


def _deduplicate_rows(table: DataFrame) -> DataFrame:
    """Return distinct rows with a `copies` count and `owns_id` set on one row per id. Duplicates combine map-side."""
    id_column, *value_columns = table.columns
    distinct = table.groupBy(*table.columns).agg(count("*").alias("copies"))
    return distinct.withColumn(
        "owns_id",
        row_number().over(Window.partitionBy(id_column).orderBy(*value_columns)) == 1,
    )


def _find_foreign_key_violations(
    star: Star, valid_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return foreign keys with no valid dimension row. `lacks_<dimension>` is true if missing, false if rejected.

    The result is materialized so Spark knows it is small and can avoid shuffling the fact table once per dimension.
    """
    invalid_keys = (
        star.fact.select(dimension.id)
        .dropna()
        .distinct()
        .join(valid_members, dimension.id, "anti")
    )
    dimension_ids = (
        star.members(dimension)
        .select(dimension.id, lit(True).alias("is_member"))
        .distinct()
    )
    is_missing = isnull("is_member").alias(f"lacks_{dimension.name}")
    return materialize(
        invalid_keys.join(dimension_ids, dimension.id, "left").select(
            dimension.id, is_missing
        )
    )


def _write_with_quarantine(
    release: Release, name: str, rows: DataFrame, *extra_checks: Column
) -> None:
    """Validate the output of `_deduplicate_rows`, writing valid rows to the table and the rest to quarantine."""
    columns = STAR_TABLES[name]
    limits = LENGTH_LIMITS.get(name, {})
    null_id = when(isnull(columns[0]), "null_id")
    checks = (
        null_id,
        when(~col("owns_id"), "repeated_id"),
        *_length_violations(limits),
        *extra_checks,
    )
    classified = materialize(
        rows.select(
            *columns, "copies", coalesce(*checks, lit(VALID_OUTCOME)).alias("outcome")
        )
    )

    is_valid = col("outcome") == VALID_OUTCOME
    truncated_columns = {
        column: substring(column, 1, limit) for column, limit in limits.items()
    }
    valid_rows = (
        classified.where(is_valid).select(*columns).withColumns(truncated_columns)
    )
    if name == FACT_TABLE:
        layout_distinct_fact(release, valid_rows)
    else:
        release.replace(name, valid_rows)

    duplicates = classified.withColumns(
        {"copies": col("copies") - 1, "outcome": coalesce(null_id, lit("repeated_id"))}
    )
    release.replace(
        quarantine_table_name(name),
        classified.where(~is_valid)
        .drop("copies")
        .union(repeat_rows(duplicates, "copies")),
    )


def _length_violations(limits: Mapping[str, int]) -> list[Column]:
    return [
        when(length(rtrim(column)) > limit, "too_long")
        for column, limit in limits.items()
    ]
