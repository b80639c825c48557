"""Entry points for the models. `folder` is the warehouse directory; see `Star.open`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.models import (
    anomalies,
    boroughs,
    forecast,
    premiums,
    salary,
    scorecards,
    segments,
)
from starmart.plans.workforce.employees import employee_years
from starmart.star import Star


def predict_base_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years and return predicted and actual base salaries for the latest year."""
    return salary.predict_base_salary(Star.open(spark, folder))


def predict_overtime(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of overtime for each record in the latest year, based on its job."""
    return scorecards.predict_overtime(Star.open(spark, folder))


def predict_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which active employees will have ceased work a year later."""
    return scorecards.predict_attrition(employee_years(Star.open(spark, folder)))


def impute_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing work boroughs, using the latest year as a holdout for validation."""
    return boroughs.impute_borough(Star.open(spark, folder))


def agency_pay_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much each agency pays above or below others for the same job titles."""
    return premiums.agency_pay_premiums(Star.open(spark, folder))


def cluster_pay_profiles(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Cluster all payroll records into eight segments by salary, hours, overtime and other pay."""
    return segments.cluster_pay_profiles(Star.open(spark, folder).fact, seed=seed)


def forecast_agency_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each agency's pay for the next fiscal year, with a backtest on the latest one."""
    return forecast.forecast_agency_payroll(Star.open(spark, folder))


def score_pay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all payroll records for audit by peer-group anomaly score, and report the top contributing feature."""
    return anomalies.score_pay_anomalies(Star.open(spark, folder))
