"""Binary classification using weight of evidence.

Each feature value adjusts the prior log-odds by the difference between its smoothed log-odds and the prior.
Training is a single counting pass, so it is deterministic. Null and unseen values contribute zero.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, log, zeroifnull

from starmart.functions.pay import years_of_service
from starmart.operators.group_statistics import GroupStatistics
from starmart.plans.models.records import PAY_BASIS, build_job_records, latest_year
from starmart.plans.workforce.employees import next_year
from starmart.schema import AGENCY, TITLE
from starmart.scratch import materialize
from starmart.star import Star

# Smoothing per feature: the pseudocount added to each feature value at the base rate. Attrition needs much
# stronger smoothing because it is rare and title adds little information beyond pay basis.
OVERTIME_FEATURES = {AGENCY.label: 3, TITLE.label: 2}
ATTRITION_FEATURES = {
    PAY_BASIS: 50,
    "service_band": 100,
    AGENCY.label: 200,
    TITLE.label: 1000,
}

# Lower bounds of the years-of-service bands. Attrition varies most in the first years and near retirement.
SERVICE_BANDS = (1, 2, 3, 5, 8, 12, 16, 20, 25, 30)


def predict_probability(
    train_df: DataFrame,
    inference_df: DataFrame,
    target: str,
    smoothing: Mapping[str, float],
) -> DataFrame:
    """Train on `train_df` and add the `probability` of the boolean `target` to `inference_df`.

    Returns an empty DataFrame if there is no training data.
    """
    levels = [(feature,) for feature in smoothing]
    counts = GroupStatistics.of_sums(
        train_df, levels, rows=lit(1), hits=col(target).cast("int")
    )
    if counts.overall is None:
        return inference_df.where(lit(False)).withColumn(
            "probability", lit(None).cast("double")
        )

    base_rate = (counts.overall["hits"] + 0.5) / (counts.overall["rows"] + 1)
    prior_log_odds = math.log(base_rate / (1 - base_rate))
    inference_df, group_stats = counts.attach(inference_df)
    log_odds = lit(prior_log_odds)
    for group, pseudocount in zip(group_stats, smoothing.values()):
        positives = group["hits"] + pseudocount * base_rate
        negatives = group["rows"] - group["hits"] + pseudocount * (1 - base_rate)
        log_odds += zeroifnull(log(positives / negatives) - prior_log_odds)
    return inference_df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def predict_overtime(star: Star) -> DataFrame:
    """Predict the probability of overtime hours for each record in the latest year, training on earlier years."""
    records_df = build_job_records(star, ["has_overtime"])
    year = col("fiscal_year")
    max_year = latest_year(records_df)
    scored_df = predict_probability(
        records_df.where(year < max_year),
        records_df.where(year == max_year),
        "has_overtime",
        OVERTIME_FEATURES,
    )
    return scored_df.select("payroll_id", "has_overtime", "probability")


def predict_attrition(employee_years_df: DataFrame) -> DataFrame:
    """Predict the probability that an active employee has ceased work one year later.

    Takes the output of `employee_years`. Scores the second-latest year, whose outcomes are known, and trains
    on the years before it.
    """
    service_years = years_of_service()
    outcomes_df = materialize(
        employee_years_df.select(
            "employee_id",
            "fiscal_year",
            "cleaned_status",
            next_year("cleaned_status")["cleaned_status"]
            .eqNullSafe("CEASED")
            .alias("ceased"),
            sum(
                (service_years >= lower_bound).cast("int")
                for lower_bound in SERVICE_BANDS
            ).alias("service_band"),
            PAY_BASIS,
            AGENCY.label,
            TITLE.label,
        )
    )
    holdout_year = latest_year(outcomes_df) - 1
    active_df = outcomes_df.where("cleaned_status = 'ACTIVE'")
    year = col("fiscal_year")
    scored_df = predict_probability(
        active_df.where(year < holdout_year),
        active_df.where(year == holdout_year),
        "ceased",
        ATTRITION_FEATURES,
    )
    return scored_df.select("employee_id", "fiscal_year", "ceased", "probability")
