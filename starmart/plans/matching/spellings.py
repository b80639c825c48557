"""Cluster misspelled names and titles by transitive single-edit matches, ignoring case and surrounding spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
)

from starmart.functions.cells import present
from starmart.functions.labels import label
from starmart.operators.aggregates import group_sum
from starmart.operators.graph import connected_components
from starmart.operators.labels import normalize_labels
from starmart.operators.near_matches import find_single_edit_edges
from starmart.schema import EMPLOYEE, UNKNOWN
from starmart.scratch import materialize

_PLACEHOLDER_LABELS = ("", UNKNOWN.upper())


def link_employee_identities(employees_df: DataFrame) -> DataFrame:
    """Return each employee member's `person_id` (smallest id in its cluster) and `members` (cluster size).

    Two members match if they share a start date and one name, and the other name is within edit distance 1.
    Members with a null start date or a placeholder name are never matched.
    """
    members_df = normalize_labels(
        employees_df, {"last_name": "last_name", "first_name": "first_name"}
    )
    is_placeholder = members_df.last_name.isin(
        *_PLACEHOLDER_LABELS
    ) | members_df.first_name.isin(*_PLACEHOLDER_LABELS)
    exact_match_groups = members_df.where(
        isnotnull("agency_start_date") & ~is_placeholder
    ).groupBy(*EMPLOYEE.keys)
    nodes_df = materialize(
        exact_match_groups.agg(
            F.min("employee_id").alias("node"), count("*").alias("ids")
        )
    )

    # Fuzzy match each name in turn, blocking on the other name and the start date.
    blocking_keys = ["agency_start_date", "which", "other_name"]
    names_df = nodes_df.selectExpr(
        "node",
        "agency_start_date",
        "stack(2, 'last', last_name, first_name, 'first', first_name, last_name) AS (which, name, other_name)",
    )
    components_df = connected_components(
        find_single_edit_edges(names_df, "node", "name", blocking_keys)
    )

    sizes_df = group_sum(
        components_df.join(nodes_df, "node"), ["component"], members="ids"
    )
    identities_df = nodes_df.join(
        components_df.join(materialize(sizes_df), "component"), "node", "left"
    )
    return members_df.join(identities_df, list(EMPLOYEE.keys), "left").selectExpr(
        "employee_id",
        "coalesce(component, node, employee_id) AS person_id",
        "coalesce(members, ids, 1) AS members",
    )


def cluster_spelling_variants(raw_df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `label` of a raw string column with its `row_count` and cluster summary.

    `usual` is the cluster's canonical label (the most frequent, with ties broken by the smallest label),
    `spellings` is its number of variants and `cluster_rows` is its total row count.
    """
    value_counts_df = raw_df.groupBy(column).count()
    labels_df = group_sum(
        value_counts_df, [label(present(column)).alias("label")], row_count="count"
    ).where("label != ''")
    labels_df = materialize(labels_df.withColumn("node", monotonically_increasing_id()))

    components_df = connected_components(
        find_single_edit_edges(labels_df, "node", "label")
    )
    labels_df = labels_df.join(components_df, "node", "left").withColumn(
        "cluster", coalesce("component", "node")
    )
    clusters_df = labels_df.groupBy("cluster").agg(
        expr("min_by(label, struct(-row_count, label))").alias("usual"),
        count("*").alias("spellings"),
        F.sum("row_count").alias("cluster_rows"),
    )
    enriched_df = labels_df.join(materialize(clusters_df), "cluster")
    return enriched_df.select(
        "label", "row_count", "usual", "spellings", "cluster_rows"
    )
