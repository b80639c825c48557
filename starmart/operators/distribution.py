"""Exact order statistics of monetary amounts, for groups too large for a single task.

`build_cumulative_distribution` computes each group's distribution; the other functions aggregate its output.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.exact import integer_divide, ratio

BAND_WIDTH = 1000
_CENT = Decimal("0.01")


def build_cumulative_distribution(
    df: DataFrame,
    group_keys: Sequence[str],
    amount_column: str,
    count_column: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct amount, with cumulative counts and sums.

    `ties` counts the rows with that amount, `rows_above` and `amount_above` cover the larger amounts, and
    `group_rows` and `group_amount` are the group totals. For pre-aggregated input, pass `count_column`.

    A window over the whole group would sort it in a single task, so amounts are bucketed into bands of
    `BAND_WIDTH`. A band has at most 100 * `BAND_WIDTH` distinct amounts regardless of row count. One
    window runs within each band, and a second runs over the band subtotals.
    """
    non_null_df = df.where(isnotnull(amount_column))
    counts = non_null_df.groupBy(*group_keys, col(amount_column).alias("amount")).agg(
        F.sum(count_column or lit(1)).alias("ties")
    )
    # Both join keys are non-nullable, so groups with null labels still match and both sides of the join
    # keep the same plan, which lets Spark reuse the shuffle.
    band = zeroifnull(integer_divide(col("amount"), BAND_WIDTH))
    counts = counts.select(
        struct(*group_keys).alias("group"), band.alias("band"), "amount", "ties"
    )
    weighted_amount = col("amount") * col("ties")

    group_window = Window.partitionBy("group")
    higher_bands_window = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_totals = counts.groupBy("group", "band").agg(
        F.sum("ties").alias("rows"), F.sum(weighted_amount).alias("total")
    )
    band_totals = band_totals.select(
        "group",
        "band",
        F.sum("rows").over(higher_bands_window).alias("rows_above"),
        F.sum("total").over(higher_bands_window).alias("amount_above"),
        F.sum("rows").over(group_window).alias("group_rows"),
        F.sum("total").over(group_window).alias("group_amount"),
    )

    band_window = (
        Window.partitionBy("group", "band")
        .orderBy(desc("amount"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.join(band_totals, ["group", "band"]).select(
        "group.*",
        "amount",
        "ties",
        (zeroifnull("rows_above") + zeroifnull(F.sum("ties").over(band_window))).alias(
            "rows_above"
        ),
        (
            zeroifnull("amount_above")
            + zeroifnull(F.sum(weighted_amount).over(band_window))
        ).alias("amount_above"),
        "group_rows",
        "group_amount",
    )


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the amount at ascending rank ceil(`percent` * n / 100)."""
    return F.min(
        when(
            expr("(group_rows - rows_above) * 100") >= col("group_rows") * percent,
            col("amount"),
        )
    )


def top_share(one_in: int) -> Column:
    """Return the share of the total held by the top ceil(n / `one_in`) rows."""
    rows_needed = integer_divide(col("group_rows") + (one_in - 1), one_in) - col(
        "rows_above"
    )
    return ratio(
        F.sum(col("amount") * _clamp_to_tie_count(rows_needed)), F.max("group_amount")
    )


def min_rows_for_half_total() -> Column:
    """Return the minimum number of rows that sum to at least half the total. All amounts must be positive."""
    twice_shortfall = expr("group_amount - 2 * amount_above")
    twice_amount = expr("2 * amount")
    return F.sum(
        _clamp_to_tie_count(
            integer_divide(twice_shortfall + twice_amount - _CENT, twice_amount)
        )
    )


def gini() -> Column:
    """Return the Gini coefficient, computed from ranks to avoid pairwise comparisons."""
    differences = expr("sum(amount * ties * (group_rows - ties - 2 * rows_above))")
    return ratio(differences, F.max("group_amount") * F.max("group_rows"))


def _clamp_to_tie_count(rows_needed: Column) -> Column:
    return greatest(least(rows_needed, col("ties")), lit(0))
