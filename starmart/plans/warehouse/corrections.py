"""Merge late-arriving, duplicate and out-of-order corrections into the stored fact table.

For each record, the change with the latest `changed_at` is applied, with ties broken by the highest `change_id`.
Applied changes, including deletes, are recorded in a ledger table, so a stale change arriving in a later merge
cannot overwrite a newer one or restore a deleted record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, max_by, struct

from starmart.operators.aggregates import group_sum, union_all
from starmart.operators.cleaning import dedupe_rows
from starmart.operators.numbering import get_max_id
from starmart.operators.pay import add_derived_columns
from starmart.plans.warehouse.layout import layout_distinct_fact, replace_records
from starmart.schema import AGENCY, CHANGES_SCHEMA, FACT_BASE_COLUMNS, FACT_TABLE, TIME
from starmart.scratch import materialize, scratch_scope
from starmart.session import run_concurrently
from starmart.sources.releases import Release
from starmart.star import Star

LEDGER_TABLE = "applied_changes"
TOTALS_TABLE = "yearly_totals"
# Key in `Release.notes` for the highest id used so far, set by jobs that remove records without a ledger entry.
ID_HIGH_WATER_MARK_KEY = "ids_used_up_to"

_VERSION = "struct(changed_at, change_id)"
_METRIC_COLUMNS = ("fact_rows", "changed_rows", "gross_pay")


def copy_fact(
    fact: DataFrame, release: Release, changes: DataFrame | None = None
) -> None:
    """Write a fact table with one row per `payroll_id`, removing duplicates caused by retried writes.

    Any `changes` are merged first, so the fact table is written only once.
    """
    records = add_derived_columns(dedupe_rows(fact.select(*FACT_BASE_COLUMNS)))
    if changes is not None:
        release.replace(LEDGER_TABLE, _get_latest_changes(changes))
        latest_changes = release.table(LEDGER_TABLE)
        records = records.join(latest_changes, "payroll_id", "anti").unionByName(
            _get_upsert_rows(latest_changes)
        )
    layout_distinct_fact(release, records)


def merge_changes(release: Release, changes: DataFrame) -> None:
    """Merge upserts and deletes into the stored fact table. The merge is idempotent."""
    release.create(LEDGER_TABLE, CHANGES_SCHEMA)
    with scratch_scope(release.spark):
        # Materialize the changes so Spark knows they are small and scans the ledger and fact table without a shuffle.
        latest_changes = materialize(_get_latest_changes(changes))
        applied_changes = release.table(LEDGER_TABLE).join(
            latest_changes, "payroll_id", "semi"
        )
        known_versions = applied_changes.groupBy("payroll_id").agg(
            F.max(expr(_VERSION)).alias("known_version")
        )
        joined = latest_changes.join(known_versions, "payroll_id", "left")
        new_changes = materialize(
            joined.where(f"known_version IS NULL OR {_VERSION} > known_version")
        )
        replaced_rows, _ = run_concurrently(
            release.spark,
            lambda: replace_records(
                release, new_changes.select("payroll_id"), _get_upsert_rows(new_changes)
            ),
            lambda: release.append(LEDGER_TABLE, new_changes.drop("known_version")),
        )
        if TOTALS_TABLE in release.tables:
            _update_totals(release, replaced_rows, new_changes)


def get_max_used_id(release: Release) -> int:
    """Return the highest `payroll_id` ever used, including deleted records, which may still receive corrections."""
    tables = release.tables.keys() & {FACT_TABLE, LEDGER_TABLE}
    return max(
        release.notes.get(ID_HIGH_WATER_MARK_KEY, 0),
        *(get_max_id(release.table(t), "payroll_id") for t in tables),
    )


def correction_impact(star: Star, changes: DataFrame) -> DataFrame:
    """Preview a merge of `changes`: rows removed, rows added and net change in gross pay per year and agency.

    An update counts as a removal and an addition, so a record whose year or agency changes appears in both groups.
    """
    latest_changes = materialize(_get_latest_changes(changes))
    old_rows = dedupe_rows(
        star.fact.join(latest_changes, "payroll_id", "semi")
    ).withColumn("incoming", lit(0))
    delta_star = star.with_fact(
        old_rows.unionByName(
            _get_upsert_rows(latest_changes).withColumn("incoming", lit(1))
        )
    )
    incoming = col("incoming")
    metrics = {
        "rows_out": 1 - incoming,
        "rows_in": incoming,
        "gross_change": _gross() * (2 * incoming - 1),
    }
    return delta_star.totals([TIME, AGENCY], how="left", **metrics)


def initialize_totals(release: Release) -> None:
    """Write yearly row counts, changed-row counts and pay for an uncorrected fact table. Merges keep them current."""
    deltas = _compute_deltas(release.table(FACT_TABLE), sign=1, is_changed=False)
    release.replace(TOTALS_TABLE, _aggregate_by_year(deltas, release.table(TIME.table)))


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    # Unlike a window, an aggregate reduces each record's changes to one per task before the shuffle.
    value_columns = [column for column in changes.columns if column != "payroll_id"]
    latest = changes.groupBy("payroll_id").agg(
        max_by(struct(*value_columns), expr(_VERSION)).alias("change")
    )
    return latest.select("payroll_id", "change.*")


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    return add_derived_columns(
        changes.where("change_type != 'delete'").select(*FACT_BASE_COLUMNS)
    )


def _update_totals(
    release: Release, replaced_rows: DataFrame, new_changes: DataFrame
) -> None:
    """Update the yearly totals incrementally: subtract replaced or deleted rows and add upserted rows."""
    old_rows = replaced_rows.join(
        new_changes.select("payroll_id", "known_version"), "payroll_id"
    )
    deltas = [
        _compute_deltas(old_rows, sign=-1, is_changed=isnotnull("known_version")),
        _compute_deltas(_get_upsert_rows(new_changes), sign=1, is_changed=True),
    ]
    combined = _aggregate_by_year(
        union_all(deltas), release.table(TIME.table)
    ).unionByName(release.table(TOTALS_TABLE))
    release.replace(
        TOTALS_TABLE,
        group_sum(combined, ["fiscal_year"], *_METRIC_COLUMNS).where("fact_rows > 0"),
    )


def _compute_deltas(
    records: DataFrame, sign: int, is_changed: Column | bool
) -> DataFrame:
    metrics = (lit(sign), lit(is_changed).cast("int") * sign, _gross() * sign)
    return records.select("time_id", *metrics).toDF("time_id", *_METRIC_COLUMNS)


def _aggregate_by_year(deltas: DataFrame, time_dimension: DataFrame) -> DataFrame:
    """Sum the metrics by fiscal year. Rows with no matching year are grouped under null."""
    period_totals = group_sum(deltas, ["time_id"], *_METRIC_COLUMNS).join(
        time_dimension, "time_id", "left"
    )
    return group_sum(period_totals, ["fiscal_year"], *_METRIC_COLUMNS)


def _gross() -> Column:
    """Return gross pay with null amounts treated as 0, since upserts may contain nulls."""
    return expr(
        "zeroifnull(regular_gross_paid) + zeroifnull(total_ot_paid) + zeroifnull(total_other_pay)"
    )
