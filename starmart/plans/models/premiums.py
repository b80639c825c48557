"""Estimate agency pay premiums, controlling for job title."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, isnotnull, lit, log, try_divide

from starmart.functions.labels import label
from starmart.operators.aggregates import group_sum
from starmart.schema import AGENCY, TITLE
from starmart.scratch import materialize, materialize_with_cleanup
from starmart.star import Star

CONVERGENCE_TOLERANCE = 5e-4
MAX_ITERATIONS = 1000


def agency_pay_premiums(star: Star, penalty: float = 10.0) -> DataFrame:
    """Estimate a `pay_factor` for each agency and title from annual salaries; 1.1 means a 10% premium.

    Fits a ridge regression of centred log salary on agency and title effects, with `penalty` as the L2
    regularization strength. Rows are pre-aggregated to one weighted row per (agency, title) pair, which gives
    the same solution without iterating over the fact table.
    """
    salaried_star = star.with_fact(star.fact.where("base_salary > 0"))
    sums_df = salaried_star.member_sums(
        [AGENCY, TITLE], by=["pay_basis"], rows=lit(1), logs=log("base_salary")
    )
    annual_df = sums_df.where(
        (label("pay_basis") == "PER ANNUM") & isnotnull(AGENCY.label)
    )
    job_stats_df = group_sum(annual_df, [AGENCY.label, TITLE.label], "rows", "logs")
    return materialize_with_cleanup(
        job_stats_df.sparkSession,
        lambda: _fit(job_stats_df.toDF("agency", "title", "rows", "logs"), penalty),
    )


def _fit(job_stats_df: DataFrame, penalty: float) -> DataFrame:
    """Solve for the agency effects, then derive the title effects in closed form as regularized means."""
    job_stats_df = materialize(job_stats_df)
    mean = job_stats_df.agg(try_divide(F.sum("logs"), F.sum("rows"))).first()[0] or 0.0
    job_stats_df = job_stats_df.withColumn("logs", col("logs") - col("rows") * mean)
    titles_df = group_sum(job_stats_df, ["title"], title_rows="rows", title_logs="logs")
    share = col("rows") / (col("title_rows") + penalty)
    job_stats_df = materialize(
        job_stats_df.join(titles_df, "title").withColumn("share", share)
    )

    agencies_df = _solve_agency_effects(job_stats_df, penalty)
    joined_df = job_stats_df.join(agencies_df.select("agency", "effect"), "agency")
    title_effect = expr("(logs - rows * effect) * share / rows")
    titles_df = group_sum(joined_df, ["title"], fact_rows="rows", effect=title_effect)

    def to_pay_factors(effects_df: DataFrame, dimension: str) -> DataFrame:
        label_cols = (
            lit(dimension).alias("dimension"),
            col(dimension).alias("cleaned_label"),
        )
        return effects_df.select(
            *label_cols, "fact_rows", exp("effect").alias("pay_factor")
        )

    return to_pay_factors(agencies_df, "agency").union(
        to_pay_factors(titles_df, "title")
    )


def _solve_agency_effects(job_stats_df: DataFrame, penalty: float) -> DataFrame:
    """Solve for the `effect` of each `agency` by conjugate gradient, materializing one table per iteration.

    The solver's vectors are columns of that table, and only their dot products are sent to the driver. An effect's
    error is bounded by the residual norm divided by the penalty, so the stopping criterion holds at any scale.
    MLlib's solver stops on the relative change in loss, which is insensitive to rare titles among billions of rows.
    """
    vectors_df = job_stats_df.groupBy("agency").agg(
        F.sum("rows").alias("fact_rows"),
        (expr("sum(rows * (1 - share))") + penalty).alias("diagonal"),
        lit(0.0).alias("effect"),
        expr("sum(logs - share * title_logs)").alias("residual"),
    )
    vectors_df = materialize(
        vectors_df.withColumn("direction", expr("residual / diagonal"))
    )
    if vectors_df.isEmpty():
        return vectors_df

    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        vectors_df = materialize(
            _with_matrix_vector_product(vectors_df, job_stats_df, penalty).observe(
                observation,
                expr("sqrt(sum(residual * residual)) AS error"),
                expr("sum(residual * residual / diagonal) AS remaining"),
                expr("sum(direction * response) AS curvature"),
                expr("sum(residual * response / diagonal) AS mixed"),
                expr("sum(response * response / diagonal) AS squared"),
            )
        )
        metrics = observation.get
        if metrics["error"] <= penalty * CONVERGENCE_TOLERANCE:
            return vectors_df
        alpha = metrics["remaining"] / metrics["curvature"]
        beta = max(
            1
            - alpha
            * (2 * metrics["mixed"] - alpha * metrics["squared"])
            / metrics["remaining"],
            0.0,
        )
        residual = col("residual") - alpha * col("response")
        direction = col("direction")
        updates = {
            "effect": col("effect") + alpha * direction,
            "residual": residual,
            "direction": residual / col("diagonal") + beta * direction,
        }
        vectors_df = vectors_df.withColumns(updates).drop("response")
    raise RuntimeError(f"The pay premiums did not converge in {MAX_ITERATIONS} passes")


def _with_matrix_vector_product(
    vectors_df: DataFrame, job_stats_df: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`, the product of the system matrix (with title effects eliminated) and `direction`."""
    directions_df = job_stats_df.join(
        vectors_df.select("agency", "direction"), "agency"
    )
    title_sums_df = group_sum(directions_df, ["title"], moved=expr("rows * direction"))
    correction_df = group_sum(
        job_stats_df.join(title_sums_df, "title"),
        ["agency"],
        absorbed=expr("share * moved"),
    )
    product = (col("fact_rows") + penalty) * col("direction") - col("absorbed")
    return (
        vectors_df.join(correction_df, "agency")
        .withColumn("response", product)
        .drop("absorbed")
    )
