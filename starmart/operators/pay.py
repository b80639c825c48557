"""Derived pay columns for any DataFrame that has the fact table's measures."""

from pyspark.sql import DataFrame

from starmart.functions.pay import gross_pay, has_overtime, total_compensation


def add_total_compensation(df: DataFrame) -> DataFrame:
    """Add `total_compensation`: base salary plus overtime plus other pay."""
    return df.withColumn("total_compensation", total_compensation())


def add_gross_pay(df: DataFrame) -> DataFrame:
    """Add `gross_pay`: regular gross plus overtime plus other pay."""
    return df.withColumn("gross_pay", gross_pay())


def add_overtime_flag(df: DataFrame) -> DataFrame:
    """Add `has_overtime`, based on overtime hours rather than overtime pay."""
    return df.withColumn("has_overtime", has_overtime())


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Add the derived columns stored in the fact table: `total_compensation` and `has_overtime`."""
    return add_overtime_flag(add_total_compensation(df))
