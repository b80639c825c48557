"""Detect renamed agencies and titles from year-over-year employee transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, least, when

from starmart.functions.labels import label
from starmart.functions.pay import has_employee_name
from starmart.schema import AGENCY, EMPLOYEE, TITLE


def detect_renamed_members(
    records_df: DataFrame, min_share: float = 0.8, min_staff: int = 3
) -> DataFrame:
    """Detect renames from `old_label` to `new_label` in cleaned records, by `dimension` and `fiscal_year`.

    Matching uses employee overlap because the two names may be entirely different. Among employees present in
    both years, those making the transition must account for at least `min_share` of both the old and the new
    label's staff, which distinguishes a rename from a merger. Employee-years with multiple labels are ignored.
    """
    label_cols = (
        label(dimension.keys[0]).alias(dimension.name) for dimension in (AGENCY, TITLE)
    )
    jobs_df = records_df.where(has_employee_name() & isnotnull("fiscal_year")).select(
        *EMPLOYEE.keys, "fiscal_year", *label_cols
    )
    employee_years_df = (
        jobs_df.unpivot([*EMPLOYEE.keys, "fiscal_year"], None, "dimension", "label")
        .groupBy("dimension", *EMPLOYEE.keys, "fiscal_year")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("new_label"))
    )
    employee_window = Window.partitionBy("dimension", *EMPLOYEE.keys).orderBy(
        "fiscal_year"
    )
    is_consecutive = lag("fiscal_year").over(employee_window) + 1 == col("fiscal_year")
    transitions_df = (
        employee_years_df.withColumn(
            "old_label", when(is_consecutive, lag("new_label").over(employee_window))
        )
        .dropna(subset=["old_label", "new_label"])
        .groupBy("dimension", "fiscal_year", "old_label", "new_label")
        .agg(count("*").alias("staff"))
    )

    def compute_share(label_column: str) -> Column:
        return col("staff") / F.sum("staff").over(
            Window.partitionBy("dimension", "fiscal_year", label_column)
        )

    shares = {
        "old_share": compute_share("old_label"),
        "new_share": compute_share("new_label"),
    }
    meets_thresholds = (col("staff") >= min_staff) & (least(*shares) >= min_share)
    return transitions_df.withColumns(shares).where(
        meets_thresholds & (col("old_label") != col("new_label"))
    )
