"""Recover the employee keys of orphaned fact records by matching them against an export.

A record is orphaned if its `employee_id` is null or missing from the employee dimension. It is joined to valid
export records on fiscal year, agency and title labels, and all four amounts to the cent. Null join keys never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull

from starmart.operators.joins import lookup_composite_key, dedupe_dimension
from starmart.operators.labels import normalize_labels
from starmart.operators.skew import salted_join
from starmart.plans.intake.records import get_valid_records
from starmart.plans.warehouse.layout import layout_fact
from starmart.schema import AGENCY, EMPLOYEE, MONEY_COLUMNS, TIME, TITLE
from starmart.scratch import materialize, scratch_scope
from starmart.sources.releases import Release
from starmart.star import Star

RECOVERY_TABLE = "employee_recovery"

_MATCHED_DIMENSIONS = (TIME, AGENCY, TITLE)
_MATCH_COLUMNS = [
    *(dimension.label for dimension in _MATCHED_DIMENSIONS),
    *MONEY_COLUMNS,
]


def recover_employee_keys(star: Star, raw: DataFrame, release: Release) -> DataFrame:
    """Publish the full fact table, including duplicates, changing only the employee ids that were recovered.

    Returns `RECOVERY_TABLE`, which is published in the same release. For each orphaned `payroll_id`, it holds the
    number of distinct matching employees (`candidates`), the `recovered_id` and a `status`:

    - 'no_match' or 'ambiguous': there are zero or multiple candidates, respectively.
    - 'no_member': the only candidate is missing from the employee dimension.
    - 'recovered': the dimension has an exact match on name and start date; the smallest matching id is used.
    """
    with scratch_scope(release.spark):
        orphans = materialize(_find_orphaned_records(star))
        match_results = orphans.join(
            materialize(_find_match_candidates(orphans, raw, star.members(EMPLOYEE))),
            _MATCH_COLUMNS,
            "left",
        )
        status = expr(
            """CASE WHEN candidates IS NULL THEN 'no_match' WHEN candidates > 1 THEN 'ambiguous'
            WHEN recovered_id IS NULL THEN 'no_member' ELSE 'recovered' END AS status"""
        )
        candidate_count = zeroifnull("candidates").alias("candidates")
        release.replace(
            RECOVERY_TABLE,
            match_results.select("payroll_id", candidate_count, status, "recovered_id"),
        )

    recovered_ids = (
        release.table(RECOVERY_TABLE).select("payroll_id", "recovered_id").dropna()
    )
    fact = salted_join(star.fact, recovered_ids, "payroll_id", how="left")
    repaired_fact = fact.withColumn(EMPLOYEE.id, coalesce("recovered_id", EMPLOYEE.id))
    layout_fact(release, repaired_fact.select(*star.fact.columns))
    return release.publish().table(RECOVERY_TABLE)


def _find_orphaned_records(star: Star) -> DataFrame:
    """Return `payroll_id` and `_MATCH_COLUMNS` for each orphaned record.

    Fact rows are joined only to the unmatched ids, not to the full employee dimension.
    """
    unmatched_ids = (
        star.fact.select(EMPLOYEE.id)
        .distinct()
        .join(star.members(EMPLOYEE), EMPLOYEE.id, "anti")
    )
    unmatched_ids = materialize(unmatched_ids).withColumn("is_unknown", lit(True))
    flagged_fact = salted_join(
        star.fact, unmatched_ids, EMPLOYEE.id, star.hot_employees, how="left"
    )
    keys = (dimension.id for dimension in _MATCHED_DIMENSIONS)
    orphans = (
        flagged_fact.where("employee_id IS NULL OR is_unknown")
        .select("payroll_id", *keys, *MONEY_COLUMNS)
        .distinct()
    )
    return star.with_labels(orphans, _MATCHED_DIMENSIONS, "left").select(
        "payroll_id", *_MATCH_COLUMNS
    )


def _find_match_candidates(
    orphans: DataFrame, raw: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return `candidates` and `recovered_id`, one row per `_MATCH_COLUMNS` key to avoid a many-to-many join."""
    labels = {dimension.keys[0]: dimension.label for dimension in (AGENCY, TITLE)}
    export_records = (
        normalize_labels(get_valid_records(raw), labels)
        .select(*_MATCH_COLUMNS, *EMPLOYEE.keys)
        .distinct()
    )
    # Spark pushes this join below the shuffle if the orphaned records are small enough to broadcast.
    matches = export_records.join(orphans, _MATCH_COLUMNS, "semi")
    employee_key_aggs = (F.min(key).alias(key) for key in EMPLOYEE.keys)
    candidate_counts = matches.groupBy(*_MATCH_COLUMNS).agg(
        count("*").alias("candidates"), *employee_key_aggs
    )
    members = dedupe_dimension(employees, EMPLOYEE.keys, EMPLOYEE.id)
    recovered_id = when(col("candidates") == 1, col(EMPLOYEE.id)).alias("recovered_id")
    candidates_with_ids = lookup_composite_key(
        candidate_counts, members, EMPLOYEE.keys, EMPLOYEE.id
    )
    return candidates_with_ids.select(*_MATCH_COLUMNS, "candidates", recovered_id)
