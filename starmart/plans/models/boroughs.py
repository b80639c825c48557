"""Impute missing work boroughs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, when

from starmart.operators.group_statistics import GroupStatistics
from starmart.plans.models.records import build_job_records, latest_year
from starmart.schema import AGENCY, LOCATION, TITLE, UNKNOWN
from starmart.star import Star

LEVELS = ((AGENCY.label, TITLE.label), (AGENCY.label,), (TITLE.label,))
# Pseudocount added to each vote total so that a single record does not outweigh a clear majority in a large group.
VOTE_SMOOTHING = 0.5


def impute_borough(star: Star) -> DataFrame:
    """Return a `predicted_borough` for records with no `known_borough`, and for the latest year as a holdout.

    Uses the most frequent known borough from earlier years for the job or for the agency, whichever has the
    higher smoothed vote share. An unseen agency falls back to the title's mode, then to the global mode.
    """
    records_df = build_job_records(star, described_by=[LOCATION])
    records_df = records_df.withColumn(
        "known_borough", nullif(col(LOCATION.label), lit(UNKNOWN.upper()))
    )
    is_train = isnotnull("known_borough") & (
        col("fiscal_year") < latest_year(records_df)
    )
    votes = GroupStatistics.of_votes(
        records_df.where(is_train), LEVELS, "known_borough"
    )

    inference_df, (job, agency, title) = votes.attach(
        records_df.where(~is_train & (votes.overall is not None))
    )
    use_job_mode = job["votes"] / (job["rows"] + VOTE_SMOOTHING) >= agency["votes"] / (
        agency["rows"] + VOTE_SMOOTHING
    )
    global_mode = lit(votes.overall and votes.overall["winner"])
    prediction = coalesce(
        when(use_job_mode, job["winner"]),
        agency["winner"],
        title["winner"],
        global_mode,
    )
    return inference_df.select(
        "payroll_id", "known_borough", prediction.alias("predicted_borough")
    )
