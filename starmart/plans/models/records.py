"""Prepare payroll records as model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.functions.labels import label
from starmart.schema import AGENCY, TIME, TITLE, Dimension
from starmart.scratch import materialize
from starmart.star import Star

PAY_BASIS = "cleaned_basis"


def build_job_records(
    star: Star, columns: Sequence[str] = (), described_by: Sequence[Dimension] = ()
) -> DataFrame:
    """Return `payroll_id`, `fiscal_year`, job labels and fact `columns` for each record with a non-null year.

    `described_by` adds labels from additional dimensions. Records are deduplicated, and unknown members get a null
    label. The result is materialized so that training and scoring share a single scan of the fact table.
    """
    dimensions = [AGENCY, TITLE, *described_by]
    fact_df = star.fact.join(
        star.members(TIME).where("fiscal_year IS NOT NULL"), TIME.id
    )
    records_df = fact_df.select(
        "payroll_id", "fiscal_year", *(d.id for d in dimensions), "pay_basis", *columns
    ).distinct()
    return materialize(
        star.with_labels(records_df, dimensions, "left").withColumn(
            PAY_BASIS, label("pay_basis")
        )
    )


def latest_year(records_df: DataFrame) -> Column:
    """Return the maximum `fiscal_year` as a literal column, or a null literal if there is none."""
    return lit(records_df.agg(F.max("fiscal_year")).first()[0]).cast("int")
