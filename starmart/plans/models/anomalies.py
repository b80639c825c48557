"""Rank payroll records by anomaly score relative to their peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    log,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from starmart.functions.exact import ratio
from starmart.functions.labels import label
from starmart.operators.group_statistics import GroupStatistics
from starmart.operators.numbering import assign_sequential_ids
from starmart.plans.models.records import PAY_BASIS
from starmart.plans.models.segments import signed_log
from starmart.schema import AGENCY, MEASURES, TIME, TITLE
from starmart.scratch import materialize
from starmart.star import Star

# Ordered coarse to fine: statistics for a title with few records shrink toward those of its pay basis.
PEER_LEVELS = ((PAY_BASIS,), (PAY_BASIS, TITLE.label))
PRIOR_WEIGHT = 1.0
# Features are log-scaled, so with this floor a difference of about 5% is never anomalous, even at zero peer variance.
MIN_STDDEV = 0.05

# Features are rounded to multiples of this step so that sums and sums of squares do not depend on row order.
_QUANTIZATION_STEP = 2**-8


def anomaly_features() -> dict[str, Column]:
    """Return the feature expressions used for peer comparison. Undefined ratios are null and ignored in scoring."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return when(
            expr(f"{numerator} > 0 AND {denominator} > 0"),
            log(ratio(expr(numerator), expr(denominator))),
        )

    return {
        "base_salary": signed_log(col("base_salary")),
        "regular_hours": signed_log(col("regular_hours") / 1000),
        "pay_per_regular_hour": log_ratio(
            "regular_gross_paid", "regular_hours * base_salary"
        ),
        "regular_pay": signed_log(col("regular_gross_paid").cast("double") / 10000),
        "overtime_hours": signed_log(col("ot_hours") / 100),
        "pay_per_overtime_hour": log_ratio("total_ot_paid", "ot_hours * base_salary"),
        "overtime_pay_without_hours": signed_log(
            expr("IF(ot_hours > 0, 0, double(total_ot_paid)) / 10000")
        ),
        "other_pay": signed_log(col("total_other_pay").cast("double") / 10000),
    }


def score_pay_anomalies(star: Star) -> DataFrame:
    """Return each record with its 1-based `audit_rank`, anomaly `score` and top feature (`main_signal`).

    Each of the `anomaly_features` is converted to a z-score against the other records with the same title and
    pay basis. Peer statistics are leave-one-out, so an outlier cannot mask itself by inflating the variance.
    The score is the L2 norm of the z-scores; `main_deviation` is the signed z-score with the largest magnitude.
    """
    features = anomaly_features()
    records_df = star.fact.select(
        "payroll_id", TIME.id, AGENCY.id, TITLE.id, "pay_basis", *MEASURES
    ).distinct()
    records_df = star.with_labels(records_df, [TIME, AGENCY, TITLE], "left").withColumn(
        PAY_BASIS, label("pay_basis")
    )
    output_cols = [
        "payroll_id",
        "fiscal_year",
        AGENCY.label,
        TITLE.label,
        PAY_BASIS,
        *MEASURES,
    ]
    quantized_cols = (
        (rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).alias(f"x_{name}")
        for name, value in features.items()
    )
    records_df = materialize(records_df.select(*output_cols, *quantized_cols))

    powers = {
        f"{name}_{power}": expr(f"pow(x_{name}, {power})")
        for name in features
        for power in range(3)
    }
    statistics = GroupStatistics.of_sums(records_df, PEER_LEVELS, **powers)
    records_df, group_stats = statistics.attach(records_df)
    global_stats = statistics.overall.asDict() if statistics.overall else {}
    z_scores = {
        f"z_{name}": _z_score(name, global_stats, group_stats) for name in features
    }
    records_df = records_df.withColumns(z_scores)

    top_feature = greatest(
        *(
            expr(f"struct(abs(z_{name}) AS size, '{name}' AS name, z_{name} AS z)")
            for name in features
        )
    )
    scored_df = records_df.select(
        *output_cols,
        sqrt(expr(" + ".join(f"{z} * {z}" for z in z_scores))).alias("score"),
        top_feature["name"].alias("main_signal"),
        top_feature["z"].alias("main_deviation"),
    )
    return assign_sequential_ids(scored_df, "audit_rank", [desc("score"), "payroll_id"])


def _z_score(name: str, global_stats: dict, group_stats: list[Column]) -> Column:
    """Return a feature's z-score relative to its peer group, or 0 if the feature is null."""
    value = col(f"x_{name}")
    count, total, sum_squares = (
        global_stats.get(f"{name}_{power}") or 0.0 for power in range(3)
    )
    mean = lit(total / (count or 1))
    mean_square = lit(sum_squares / (count or 1))
    for group in group_stats:
        peer_count, total, sum_squares = (
            zeroifnull(group[f"{name}_{power}"] - value**power) for power in range(3)
        )
        mean = (total + PRIOR_WEIGHT * mean) / (peer_count + PRIOR_WEIGHT)
        mean_square = (sum_squares + PRIOR_WEIGHT * mean_square) / (
            peer_count + PRIOR_WEIGHT
        )
    return zeroifnull(
        (value - mean) / sqrt(greatest(mean_square - mean * mean, lit(MIN_STDDEV**2)))
    )
