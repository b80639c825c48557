"""Entry points for profiling the export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.cells import parse_year
from starmart.functions.digests import row_digest
from starmart.operators import profiling, sketches
from starmart.plans.intake.staging import build_staging_rows
from starmart.plans.profiling import health_report
from starmart.plans.profiling.health_report import CATEGORY_COLUMNS, SALARY_COLUMN
from starmart.schema import EMPLOYEE, RAW_COLUMNS
from starmart.sources.tables import read_export


def profile_table(
    spark: SparkSession,
    folder: str,
    salary_column: str = SALARY_COLUMN,
    category_columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Build the full data quality report: shape, duplicates, types, nulls, salary statistics and cardinality."""
    return health_report.profile_table(
        read_export(spark, folder), salary_column, category_columns
    )


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's row and column counts."""
    return profiling.profile_shape(read_export(spark, folder))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type from all rows and return it with the supporting counts."""
    return profiling.profile_types(_read_staging_rows(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    return profiling.profile_nulls(_read_staging_rows(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each."""
    return profiling.profile_duplicates(_read_staging_rows(spark, folder))


def profile_bad_values(
    spark: SparkSession, folder: str, column: str = SALARY_COLUMN
) -> DataFrame:
    """Count the non-null salaries that cannot be parsed."""
    return profiling.profile_bad_values(_read_staging_rows(spark, folder), column)


def profile_numeric(
    spark: SparkSession, folder: str, column: str = SALARY_COLUMN
) -> DataFrame:
    """Return the count, mean, minimum and maximum of the parseable salaries."""
    return profiling.profile_numeric(_read_staging_rows(spark, folder), column)


def profile_cardinality(
    spark: SparkSession, folder: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the exact distinct count of each categorical column."""
    return profiling.profile_cardinality(_read_staging_rows(spark, folder), columns)


def profile_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column's completeness and cardinality by fiscal year to detect years with bad source data."""
    profile_df = profiling.profile_by_period(
        _read_staging_rows(spark, folder), RAW_COLUMNS, parse_year("fiscal_year")
    )
    return profile_df.withColumnRenamed("period", "fiscal_year")


def approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts for each column, for employees and for full rows ('*') in one pass."""
    expressions = {column: column for column in RAW_COLUMNS}
    expressions |= {
        "employee": row_digest(EMPLOYEE.keys)[0],
        "*": row_digest(RAW_COLUMNS)[0],
    }
    return sketches.estimate_distinct(_read_staging_rows(spark, folder), expressions)


def approx_frequent_values(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_share` of a column, such as placeholders and skewed keys."""
    frequent_df = sketches.find_frequent_values(
        _read_staging_rows(spark, folder), RAW_COLUMNS, min_share
    )
    return frequent_df.selectExpr("column_name", "value AS cell_text", "row_estimate")


def _read_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return build_staging_rows(read_export(spark, folder))
