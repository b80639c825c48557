"""Predict the base salary for a job.

Log salary is modelled as a per-job intercept plus linear terms for fiscal year and years of service. Both
slopes are estimated within jobs. Each intercept is the job's mean, shrunk toward the means of progressively
coarser groups, which also serve as fallbacks for unseen jobs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from starmart.functions.pay import years_of_service
from starmart.operators.aggregates import group_sum
from starmart.operators.group_statistics import GroupStatistics
from starmart.plans.models.records import PAY_BASIS, build_job_records, latest_year
from starmart.schema import AGENCY, EMPLOYEE, TITLE
from starmart.scratch import materialize
from starmart.star import Star

JOB_KEYS = (TITLE.label, PAY_BASIS, AGENCY.label)
# Ordered coarse to fine. Pay basis takes precedence over title alone because it determines the salary's unit.
LEVELS = ((TITLE.label,), (PAY_BASIS,), (TITLE.label, PAY_BASIS), JOB_KEYS)
PRIOR_WEIGHT = 0.1

MAX_SERVICE_YEARS = 20
DEFAULT_SERVICE_YEARS = 8

# Log salaries are summed as integer multiples of this step so that the sums do not depend on row order.
_QUANTIZATION_STEP = 1e-4
_COVARIATES = ("years_ago", "service")
_PRODUCTS = [(x, y) for x in _COVARIATES for y in (*_COVARIATES, "log_salary")]


def predict_base_salary(star: Star) -> DataFrame:
    """Return a `predicted_salary` for each record in the latest year, training on earlier years only."""
    records_df = build_job_records(star, ["base_salary"], described_by=[EMPLOYEE])
    records_df = records_df.withColumns(
        {
            "years_ago": (latest_year(records_df) - col("fiscal_year")).cast("double"),
            "service": least(
                coalesce(years_of_service(), lit(DEFAULT_SERVICE_YEARS)),
                lit(MAX_SERVICE_YEARS),
            ),
            "log_salary": F.round(
                log(greatest("base_salary", lit(0.01))) / _QUANTIZATION_STEP
            ).cast("bigint"),
        }
    )
    products = {f"{x}_{y}": col(x) * col(y) for x, y in _PRODUCTS}
    sums = {name: name for name in (*_COVARIATES, "log_salary")}
    job_stats_df = materialize(
        group_sum(
            records_df.where("years_ago > 0"), JOB_KEYS, rows=lit(1), **sums, **products
        )
    )

    slopes = _fit_within_job_slopes(job_stats_df)

    def compute_trend(covariates: Row | Column | DataFrame) -> float | Column:
        return sum(slope * covariates[name] for name, slope in zip(_COVARIATES, slopes))

    statistics = GroupStatistics.of_sums(job_stats_df, LEVELS, rows="rows", **sums)
    global_stats = statistics.overall
    inference_df, group_stats = statistics.attach(
        records_df.where((col("years_ago") == 0) & (global_stats is not None))
    )
    intercept = lit(
        (global_stats["log_salary"] - compute_trend(global_stats))
        / global_stats["rows"]
        if global_stats
        else 0.0
    )
    for group in group_stats:
        residual_sum = zeroifnull(group["log_salary"] - compute_trend(group))
        row_count = zeroifnull(group["rows"])
        intercept = (residual_sum + PRIOR_WEIGHT * intercept) / (
            row_count + PRIOR_WEIGHT
        )
    log_salary = least(
        (intercept + compute_trend(inference_df)) * _QUANTIZATION_STEP, log(lit(1e16))
    )
    return inference_df.select(
        "payroll_id", "base_salary", exp(log_salary).alias("predicted_salary")
    )


def _fit_within_job_slopes(job_stats_df: DataFrame) -> list[float]:
    """Fit least-squares slopes of log salary on the covariates, mean-centred within each job."""
    moment_exprs = (
        f"zeroifnull(sum({x}_{y} - {x} / rows * {y}))" for x, y in _PRODUCTS
    )
    moments = np.reshape(
        job_stats_df.selectExpr(*moment_exprs).first(), (len(_COVARIATES), -1)
    )
    # Adding the identity matrix avoids a singular system when a covariate is constant, as with one training year.
    slopes = np.linalg.solve(moments[:, :-1] + np.eye(len(_COVARIATES)), moments[:, -1])
    return slopes.round(2).tolist()
