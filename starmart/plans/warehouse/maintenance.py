"""Maintain an existing warehouse without a full reload. Each job publishes its result atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, zeroifnull

from starmart.functions.pay import gross_pay
from starmart.operators.aggregates import group_sum, union_all
from starmart.operators.audits import count_key_usage
from starmart.operators.joins import join_null_safe
from starmart.plans.intake.records import clean_payroll
from starmart.plans.warehouse.corrections import ID_HIGH_WATER_MARK_KEY, get_max_used_id
from starmart.plans.warehouse.dimensions import extend_dimensions, write_dimensions
from starmart.plans.warehouse.facts import (
    assign_fact_key,
    lookup_stored_keys,
    project_fact,
)
from starmart.plans.warehouse.layout import append_fact, layout_fact, remove_periods
from starmart.schema import (
    AGENCY,
    DIMENSIONS,
    EMPLOYEE,
    FACT_KEYS,
    FACT_TABLE,
    LOCATION,
    TIME,
    TITLE,
    Dimension,
)
from starmart.scratch import materialize, scratch_scope
from starmart.session import map_concurrently, run_concurrently
from starmart.sources.releases import Release
from starmart.star import Star

CLOSED_YEAR_TABLE = "closed_year_records"
CONFORMED_DIMENSIONS = (AGENCY, TITLE, LOCATION)


def copy_dimensions(
    star: Star, release: Release, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Copy another warehouse's dimensions into `release`, preserving all ids and rows."""
    write_dimensions(
        release, {dimension: star.members(dimension) for dimension in dimensions}
    )


def copy_warehouse(star: Star, target: str) -> Release:
    """Publish an unchanged copy of a warehouse at `target`, where the other jobs can maintain it."""
    release = Release.latest(star.fact.sparkSession, target)
    run_concurrently(
        release.spark,
        lambda: copy_dimensions(star, release),
        lambda: layout_fact(release, star.fact),
    )
    return release.publish()


def compact_tables(release: Release) -> None:
    """Compact every table that spans multiple writes, such as the appends from a long-running stream."""

    def compact_table(name: str) -> None:
        if name == FACT_TABLE:
            layout_fact(release, release.table(name))
        else:
            release.replace(name, release.table(name).hint("rebalance"))

    map_concurrently(
        release.spark,
        compact_table,
        [name for name, metadata in release.tables.items() if len(metadata.writes) > 1],
    )
    release.publish()


def reload_fiscal_years(
    release: Release, raw: DataFrame, first_open_year: int
) -> DataFrame:
    """Overwrite the fact rows from `first_open_year` onward with the export's records for those years.

    Files for closed years are not rewritten. Records for a closed or unknown year go to `CLOSED_YEAR_TABLE`.
    Returns the kept and added row counts and the gross pay per year and agency after the reload.
    """
    is_open = coalesce(col("fiscal_year") >= first_open_year, lit(False))
    # New ids must also skip orphaned foreign keys, or those fact rows would join to an unrelated new member.
    used_ids = (
        release.table(FACT_TABLE)
        .agg(*(F.max(key).alias(key) for key in FACT_KEYS))
        .first()
        .asDict()
    )
    high_water_mark = release.notes[ID_HIGH_WATER_MARK_KEY] = get_max_used_id(release)
    with scratch_scope(release.spark):
        records = assign_fact_key(clean_payroll(raw), after=high_water_mark)
        open_year_records = records.where(is_open)
        open_periods = release.table(TIME.table).where(is_open).select("time_id")
        run_concurrently(
            release.spark,
            lambda: extend_dimensions(release, open_year_records, used_ids=used_ids),
            lambda: remove_periods(release, open_periods),
            lambda: release.replace(
                CLOSED_YEAR_TABLE, records.where(~is_open).drop("payroll_id")
            ),
        )
        append_fact(
            release,
            project_fact(
                lookup_stored_keys(open_year_records, Star.stored_in(release))
            ),
        )

    star = Star.stored_in(release.publish())
    is_added = (col("payroll_id") > high_water_mark).cast("int")
    measures = {
        "kept_rows": 1 - is_added,
        "added_rows": is_added,
        "gross_pay": gross_pay(),
    }
    return star.totals([TIME, AGENCY], how="left", **measures)


def conform_dimensions(star: Star, release: Release) -> DataFrame:
    """Deduplicate members that differ only in case or leading/trailing spaces, keeping the smallest id.

    Publishes the deduplicated agencies, titles and locations, and the fact table with its foreign keys remapped.
    Returns every original member with its canonical id (`survivor_id`) and its fact row counts before and after.
    """
    id_mappings = map_concurrently(
        release.spark,
        lambda dimension: materialize(_map_to_canonical_ids(star, dimension)),
        CONFORMED_DIMENSIONS,
    )
    fact, canonical_members = star.fact, {}
    for dimension, table in id_mappings.items():
        remapped_ids = table.where("key_id != survivor_id").select(
            col("key_id").alias(dimension.id), "survivor_id"
        )
        canonical_members[dimension] = star.members(dimension).join(
            remapped_ids, dimension.id, "anti"
        )
        fact = fact.join(remapped_ids, dimension.id, "left")
        fact = fact.withColumn(
            dimension.id, coalesce("survivor_id", dimension.id)
        ).select(*star.fact.columns)
    run_concurrently(
        release.spark,
        lambda: write_dimensions(release, canonical_members),
        lambda: layout_fact(release, fact),
    )
    release.publish()

    report = union_all(id_mappings.values())
    keys = [dimension.id for dimension in id_mappings]
    for count_column, table in (
        ("rows_before", star.fact),
        ("rows_after", release.table(FACT_TABLE)),
    ):
        usage = count_key_usage(table, keys).withColumnRenamed(
            "fact_rows", count_column
        )
        report = report.join(usage, ["key_name", "key_id"], "left").fillna(
            0, [count_column]
        )
    return report.select(
        "dimension",
        col("key_id").alias("member_id"),
        "cleaned_label",
        "survivor_id",
        "rows_before",
        "rows_after",
    )


def export_warehouse_diff(star: Star, raw: DataFrame, year: int) -> DataFrame:
    """Return employees whose row count or gross pay in `year` differs between the warehouse and an export."""
    in_year = col("fiscal_year") == year
    stored_rows = star.fact.join(star.members(TIME).where(in_year), "time_id", "semi")
    stored_totals = star.with_fact(stored_rows).member_sums(
        [EMPLOYEE], stored_rows=lit(1), stored_gross=gross_pay()
    )
    export_records = (
        clean_payroll(raw)
        .where(in_year)
        .select(*EMPLOYEE.keys, gross_pay().alias("export_gross"))
    )
    comparison = group_sum(
        stored_totals.unionByName(export_records, allowMissingColumns=True),
        EMPLOYEE.keys,
        stored_rows=zeroifnull("stored_rows"),
        export_rows=isnotnull("export_gross").cast("int"),
        stored_gross="stored_gross",
        export_gross="export_gross",
    )
    status = expr(
        "CASE WHEN export_rows = 0 THEN 'only_stored' WHEN stored_rows = 0 THEN 'only_export' ELSE 'changed' END"
    )
    return comparison.where(
        "stored_rows != export_rows OR stored_gross != export_gross"
    ).select(
        *EMPLOYEE.keys,
        status.alias("status"),
        "stored_rows",
        "export_rows",
        "stored_gross",
        "export_gross"
    )


def _map_to_canonical_ids(star: Star, dimension: Dimension) -> DataFrame:
    members = star.labels(dimension).toDF("key_id", "cleaned_label")
    canonical_ids = members.groupBy("cleaned_label").agg(
        F.min("key_id").alias("survivor_id")
    )
    metadata_columns = {"dimension": lit(dimension.name), "key_name": lit(dimension.id)}
    return join_null_safe(members, canonical_ids, ["cleaned_label"]).withColumns(
        metadata_columns
    )
