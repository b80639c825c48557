"""Forecast next year's gross pay by agency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from starmart.functions.exact import ratio
from starmart.plans.reports.agencies import agency_year_pay
from starmart.schema import AGENCY
from starmart.scratch import materialize
from starmart.star import Star

# Training row count at which an agency's own growth and the global growth are weighted equally.
SHRINKAGE_ROWS = 1000
# Growth factors outside this range are treated as structural breaks, such as a merger or a duplicate load.
TREND_LIMITS = (0.67, 1.5)


def forecast_agency_payroll(star: Star) -> DataFrame:
    """Return each agency's `forecast_gross` for next year, plus a latest-year backtest against `actual_gross`.

    The forecast is the prior year's pay times a growth factor estimated from earlier years only. The factor is
    a weighted average of agency and global growth, with more weight on the agency's own for larger agencies.
    Structural breaks are excluded from training, and the forecast is flat for the year after a break.
    """
    history_df = materialize(agency_year_pay(star).where(isnotnull(AGENCY.label)))
    max_year = lit(history_df.agg(F.max("fiscal_year")).first()[0]).cast("int")
    exploded_df = history_df.withColumn(
        "target", explode(array(max_year, max_year + 1))
    )

    year, target_year, pay, prior_pay = map(
        col, ("fiscal_year", "target", "gross_pay", "prior_gross")
    )
    is_trend = (prior_pay > 0) & ratio(pay, prior_pay).between(*TREND_LIMITS)
    is_train = is_trend & (year < target_year)
    agency_stats_df = exploded_df.groupBy("target", AGENCY.label).agg(
        F.sum(when(year == target_year - 1, pay)).alias("last_gross"),
        bool_or((year == target_year - 1) & ~is_trend).alias("after_break"),
        F.sum(when(year == target_year, pay).otherwise(0)).alias("actual_gross"),
        F.sum(when(is_train, prior_pay)).alias("grown_from"),
        F.sum(when(is_train, pay)).alias("grown_to"),
        F.sum(when(is_train, col("fact_rows")).otherwise(0)).alias("rows"),
    )
    year_window = Window.partitionBy("target")
    global_growth = coalesce(
        ratio(
            F.sum("grown_to").over(year_window), F.sum("grown_from").over(year_window)
        ),
        lit(1.0),
    )
    weight = col("rows") / (col("rows") + SHRINKAGE_ROWS)
    weighted_growth = (
        weight * zeroifnull(ratio(col("grown_to"), col("grown_from")))
        + (1 - weight) * global_growth
    )
    growth = when(col("after_break"), 1.0).otherwise(weighted_growth)
    return agency_stats_df.where("last_gross IS NOT NULL").select(
        target_year.alias("fiscal_year"),
        AGENCY.label,
        when(target_year == max_year, col("actual_gross")).alias("actual_gross"),
        (greatest(col("last_gross").cast("double"), lit(0.0)) * growth).alias(
            "forecast_gross"
        ),
    )
