"""Constraint checks. Parquet does not enforce key or length constraints, so violations are counted afterwards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    rtrim,
    struct,
    zeroifnull,
)

from starmart.operators.aggregates import union_all
from starmart.operators.profiling import aggregate_per_column
from starmart.scratch import materialize
from starmart.session import run_concurrently, temporary_settings

GROUPS_PER_TASK = 500_000


def audit_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Count the values exceeding each column's length limit. As in SQL, trailing spaces are ignored."""
    lengths = df.select(*(length(rtrim(column)).alias(column) for column in limits))
    metrics = {
        column: struct(
            lit(limit).alias("max_length"),
            count(column).alias("checked_values"),
            count_if(col(column) > limit).alias("too_long"),
            F.max(column).alias("longest"),
        )
        for column, limit in limits.items()
    }
    return aggregate_per_column(lengths, metrics)


def count_key_usage(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Count `fact_rows` per `key_name` and `key_id`, including nulls, in a single scan of the fact table."""
    references = fact.unpivot([], keys, "key_name", "key_id")
    return references.groupBy("key_name", "key_id").agg(count("*").alias("fact_rows"))


def audit_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, orphaned and matched fact rows, and unused dimension members, for each key in `dimensions`.

    References and members are unioned and aggregated by id, which avoids a join that a hot key could skew.
    """
    references = fact.unpivot([], list(dimensions), "key_name", "key_id")
    members = (
        dimension.select(
            lit(key).alias("key_name"),
            col(key).alias("key_id"),
            lit(True).alias("is_member"),
        )
        for key, dimension in dimensions.items()
    )
    id_counts = (
        union_all([references.withColumn("is_member", lit(False)), *members])
        .groupBy("key_name", "key_id")
        .agg(
            expr("count_if(NOT is_member) AS uses"),
            expr("count_if(is_member) AS members"),
        )
    )
    id_counts = id_counts.selectExpr(
        "key_name",
        "IF(key_id IS NULL, uses, 0) AS null_rows",
        "IF(key_id IS NOT NULL AND members = 0, uses, 0) AS orphan_rows",
        "IF(key_id IS NOT NULL AND members = 0, 1, 0) AS orphan_ids",
        "IF(key_id IS NOT NULL AND members > 0, uses, 0) AS matched_rows",
        "IF(key_id IS NULL OR uses = 0, members, 0) AS unused_members",
    )
    return _sum_audit_metrics([id_counts], "key_name", list(dimensions))


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null ids, duplicate ids and content shared by multiple ids in each table. The id is the first column.

    Nearly every row is its own group, so shuffle partitions are sized by row count. Adaptive query execution sizes
    them by compressed bytes, and would assign many millions of ids to a single task.
    """
    metric_dfs = []
    for name, table in tables.items():
        id_column, *content_columns = table.columns
        id_counts = table.groupBy(col(id_column).alias("id")).count()
        id_counts = id_counts.selectExpr(
            "count AS row_count",
            "IF(id IS NULL, count, 0) AS null_ids",
            "IF(id IS NOT NULL AND count > 1, 1, 0) AS repeated_ids",
            "IF(id IS NOT NULL, count - 1, 0) AS surplus_rows",
        )
        has_multiple_ids = (
            (F.min(id_column) != F.max(id_column)).cast("int").alias("shared_values")
        )
        shared_values = (
            table.groupBy(*content_columns)
            .agg(has_multiple_ids)
            .select("shared_values")
        )
        metric_dfs += [
            df.withColumn("table_name", lit(name)) for df in (id_counts, shared_values)
        ]

    spark = metric_dfs[0].sparkSession
    max_rows = max(run_concurrently(spark, *(table.count for table in tables.values())))
    num_partitions = max(
        max_rows // GROUPS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        return materialize(_sum_audit_metrics(metric_dfs, "table_name", list(tables)))


def _sum_audit_metrics(
    metric_dfs: list[DataFrame], group_key: str, names: list[str]
) -> DataFrame:
    """Sum all metrics by `group_key`. Every entry in `names` gets a row, with missing metrics defaulting to 0."""
    combined = (
        metric_dfs[0].sparkSession.range(1).select(explode(lit(names)).alias(group_key))
    )
    for df in metric_dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(group_key).agg(
        *(zeroifnull(F.sum(metric)).alias(metric) for metric in combined.columns[1:])
    )
