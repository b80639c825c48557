"""Cleaning diagnostics for an export: how raw strings are parsed, and which rows are rejected or deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from starmart.functions.cells import cell_status, parse_date, parse_money
from starmart.functions.digests import row_digest
from starmart.functions.labels import date_key
from starmart.functions.pay import gross_pay
from starmart.operators.aggregates import group_sum
from starmart.operators.cleaning import normalize_missing
from starmart.operators.profiling import unpivot_columns
from starmart.plans.intake.records import MINIMUM_SALARY, convert_raw_records
from starmart.schema import MONEY_COLUMNS, RAW_COLUMNS, RECORD_COLUMNS


def profile_money_strings(raw: DataFrame) -> DataFrame:
    """Return each distinct string in the money columns with its parse status, parsed amount and row count."""
    value_counts = (
        unpivot_columns(raw, MONEY_COLUMNS)
        .groupBy("column_name", col("cell").alias("raw_text"))
        .count()
    )
    return value_counts.withColumn("amount", parse_money("raw_text")).select(
        "column_name",
        "raw_text",
        cell_status("raw_text", col("amount")).alias("status"),
        "amount",
        col("count").alias("row_count"),
    )


def profile_date_strings(raw: DataFrame) -> DataFrame:
    """Return each distinct start-date string with its parse status, parsed date and row count."""
    value_counts = raw.groupBy(col("agency_start_date").alias("raw_text")).count()
    return value_counts.withColumn("start_date", parse_date("raw_text")).select(
        "raw_text",
        cell_status("raw_text", col("start_date")).alias("status"),
        "start_date",
        date_key(col("start_date")).alias("date_key"),
        col("count").alias("row_count"),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that fail salary validation, each with a rejection `reason`."""
    salary = parse_money("base_salary")
    reason = when(salary.isNotNull(), "below_minimum").otherwise(
        cell_status("base_salary", salary)
    )
    return raw.where(coalesce(salary, lit(0)) < MINIMUM_SALARY).withColumn(
        "reason", reason
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return records duplicated after conversion, with counts of rows (`copies`) and raw variants (`raw_forms`)."""
    # 64 bits of the digest are enough to distinguish the raw variants of a single record.
    hashed_df = normalize_missing(raw, RAW_COLUMNS).withColumn(
        "form", row_digest(RAW_COLUMNS)[0]
    )
    groups = convert_raw_records(hashed_df, keep=["form"]).groupBy(*RECORD_COLUMNS)
    return groups.agg(
        count("*").alias("copies"), count_distinct("form").alias("raw_forms")
    ).where("copies > 1")


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile staged row counts and gross pay against duplicate, below-minimum and loaded rows per fiscal year."""
    record_counts = convert_raw_records(raw).groupBy(*RECORD_COLUMNS).count()
    is_loaded = (col("base_salary") >= MINIMUM_SALARY).cast("bigint")
    counts_by_status = {
        "staged": col("count"),
        "duplicate": col("count") - 1,
        "filtered": 1 - is_loaded,
        "loaded": is_loaded,
    }
    return group_sum(
        record_counts,
        ["fiscal_year"],
        **{
            f"{status}_rows": row_count
            for status, row_count in counts_by_status.items()
        },
        **{
            f"{status}_gross": gross_pay() * row_count
            for status, row_count in counts_by_status.items()
        },
    )
