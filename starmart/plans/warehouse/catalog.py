"""Expose the star schema to Spark SQL as temporary views for ad hoc queries, or as catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from starmart.operators.aggregates import union_all
from starmart.operators.profiling import aggregate_per_column
from starmart.schema import STAR_TABLES, to_ddl
from starmart.session import map_concurrently
from starmart.star import Star


def query_warehouse(star: Star, sql: str) -> DataFrame:
    """Run a SQL query against `fact_payroll` and the five `dim_` tables, registered as temporary views."""
    for name in STAR_TABLES:
        star.table(name).createOrReplaceTempView(name)
    return star.fact.sparkSession.sql(sql)


def create_star_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at `location` and six empty tables with the declared schemas, skipping any that exist."""
    escaped_location = str(location).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{escaped_location}'"
    )
    for name, columns in STAR_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({to_ddl(columns)}) USING parquet"
        )


def insert_star(star: Star, database: str) -> None:
    """Append all warehouse rows to the corresponding tables in `database`."""

    def insert_table(name: str) -> None:
        star.table(name).select(*STAR_TABLES[name]).write.insertInto(
            f"`{database}`.{name}"
        )

    map_concurrently(star.fact.sparkSession, insert_table, STAR_TABLES)


def describe_star_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per stored column with its table, name, ordinal position, data type and non-null count."""

    def describe_table(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.{name}")
        column_stats = {
            column: struct(
                lit(position).alias("place"),
                lit(dtype).alias("column_type"),
                count(column).alias("filled_rows"),
            )
            for position, (column, dtype) in enumerate(table.dtypes, start=1)
        }
        return aggregate_per_column(table, column_stats).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(map(describe_table, STAR_TABLES))
