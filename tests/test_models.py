"""Model tests: accuracy on held-out years, no target leakage, and agreement with closed-form solutions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starmart.plans.models import (
    anomalies,
    boroughs,
    forecast,
    queries,
    salary,
    scorecards,
)
from starmart.plans.workforce.employees import employee_years
from starmart.schema import MEASURES, TIME
from starmart.star import Star
from starmart.statements import statement
from tests.brute_force import area_under_roc
from tests.made_up import fact_row
from tests.support import assert_same_rows, connect_duckdb, rows

FACT_SQL = f"({statement('labelled_fact')})"
EMPLOYEE_YEARS_SQL = f"({statement('employee_years')})"
GROWTH_SQL = f"({statement('agency_year_growth')})"
LATEST_YEAR = 2017
SINGLE_JOB_DIMENSIONS = {
    "wh_agency": [(1, "PARKS")],
    "wh_title": [(1, "CLERK")],
    "wh_location": [(1, "NORTH")],
    "wh_time": [(1, LATEST_YEAR)],
}

# Model name -> (model function, prediction column, SQL for the expected values of all other columns).
MODELS = {
    "salary": (
        salary.predict_base_salary,
        "predicted_salary",
        f"SELECT DISTINCT payroll_id, base_salary FROM {FACT_SQL} WHERE fiscal_year = {LATEST_YEAR}",
    ),
    "overtime": (
        scorecards.predict_overtime,
        "probability",
        f"SELECT DISTINCT payroll_id, ot_hours > 0 FROM {FACT_SQL} WHERE fiscal_year = {LATEST_YEAR}",
    ),
    "attrition": (
        lambda star: scorecards.predict_attrition(employee_years(star)),
        "probability",
        f"""SELECT employee_id, fiscal_year, employee_id IN (
                SELECT employee_id FROM {EMPLOYEE_YEARS_SQL} WHERE fiscal_year = {LATEST_YEAR} AND cleaned_status = 'CEASED')
            FROM {EMPLOYEE_YEARS_SQL} WHERE fiscal_year = {LATEST_YEAR - 1} AND cleaned_status = 'ACTIVE'""",
    ),
    "borough": (
        boroughs.impute_borough,
        "predicted_borough",
        f"""SELECT DISTINCT payroll_id, nullif(cleaned_borough, 'UNKNOWN') AS known FROM {FACT_SQL}
            WHERE fiscal_year = {LATEST_YEAR} OR (fiscal_year IS NOT NULL AND known IS NULL)""",
    ),
    "forecast": (
        forecast.forecast_agency_payroll,
        "forecast_gross",
        f"""SELECT p.fiscal_year + 1, p.cleaned_agency, if(p.fiscal_year < {LATEST_YEAR}, coalesce(t.gross_pay, 0), NULL)
            FROM {GROWTH_SQL} p
            LEFT JOIN {GROWTH_SQL} t ON t.fiscal_year = p.fiscal_year + 1 AND t.cleaned_agency = p.cleaned_agency
            WHERE p.fiscal_year >= {LATEST_YEAR - 1} AND p.cleaned_agency IS NOT NULL""",
    ),
}


@pytest.fixture(scope="module")
def predictions(spark, medium_folder):
    star = Star.open(spark, medium_folder)
    return {name: model(star).toPandas() for name, (model, _, _) in MODELS.items()}


@pytest.mark.parametrize("name", MODELS)
def test_every_edge_case_gets_a_prediction(spark, odd_folder, name):
    model, prediction_col, expected_sql = MODELS[name]
    result = model(Star.open(spark, odd_folder))
    assert_same_rows(
        result.drop(prediction_col),
        connect_duckdb(odd_folder).sql(expected_sql).fetchall(),
    )
    values = {row[prediction_col] for row in result.collect()}
    if name == "borough":
        assert values <= {"NORTH", "SOUTH"}
    else:
        assert all(
            0 <= value <= (1 if prediction_col == "probability" else 1e17)
            for value in values
        )


@pytest.mark.parametrize("name", MODELS)
def test_predictions_have_no_target_leakage_or_row_order_dependence(
    spark, medium_folder, predictions, name
):
    star = Star.open(spark, medium_folder)
    is_latest = (
        col("time_id")
        == star.members(TIME).where(col("fiscal_year") == LATEST_YEAR).first().time_id
    )
    targets = dict.fromkeys(MEASURES, 7) | {
        "has_overtime": True,
        "leave_status": "CEASED",
        "location_id": None,
    }
    overrides = {
        column: when(is_latest, value).otherwise(col(column))
        for column, value in targets.items()
    }
    model, prediction_col, _ = MODELS[name]
    perturbed_predictions = model(
        star.with_fact(star.fact.withColumns(overrides).repartition(5))
    ).toPandas()

    def index_predictions(result):
        if name == "forecast":
            return (
                result[result.fiscal_year == LATEST_YEAR]
                .set_index("cleaned_agency")[prediction_col]
                .to_dict()
            )
        return result.set_index(result.columns[0])[prediction_col].to_dict()

    assert index_predictions(perturbed_predictions) == index_predictions(
        predictions[name]
    )


@pytest.mark.parametrize("name", ["salary", "overtime", "attrition", "borough"])
def test_no_predictions_without_a_training_year(spark, folder_of, name):
    folder = folder_of(
        wh_fact=[fact_row(1)],
        wh_employee=[(1, "ASH", "KIM", None)],
        **SINGLE_JOB_DIMENSIONS,
    )
    assert rows(MODELS[name][0](Star.open(spark, folder))) == []


def test_salary_holdout_accuracy(predictions):
    result = predictions["salary"]
    assert (
        (result.predicted_salary / result.base_salary.astype(float) - 1).abs() <= 0.1
    ).mean() >= 0.8


def test_overtime_holdout_auc(predictions):
    assert (
        area_under_roc(
            predictions["overtime"].has_overtime, predictions["overtime"].probability
        )
        >= 0.74
    )


def test_attrition_holdout_auc(predictions):
    assert (
        area_under_roc(
            predictions["attrition"].ceased, predictions["attrition"].probability
        )
        >= 0.71
    )


def test_borough_holdout_accuracy(predictions):
    labelled = predictions["borough"].dropna()
    assert (labelled.known_borough == labelled.predicted_borough).mean() >= 0.68


def test_forecast_beats_naive_baseline(medium_folder, predictions):
    previous_year = (
        connect_duckdb(medium_folder)
        .sql(f"FROM {GROWTH_SQL} WHERE fiscal_year = {LATEST_YEAR - 1}")
        .df()
    )
    backtest = (
        predictions["forecast"]
        .query(f"fiscal_year == {LATEST_YEAR}")
        .merge(previous_year, on="cleaned_agency")
    )
    actual = backtest.actual_gross.astype(float)
    assert (backtest.forecast_gross - actual).abs().sum() < 0.9 * (
        backtest.gross_pay - actual
    ).abs().sum()


def test_forecast_is_robust_to_structural_breaks(spark, folder_of):
    pay_by_agency = {1: (100, 110, 121), 2: (100, 110, 9000), 3: (9000, 100, 110)}
    folder = folder_of(
        wh_time=[(year, year) for year in (2015, 2016, 2017)],
        wh_agency=[(1, "STEADY"), (2, "MERGED"), (3, "SPLIT")],
        wh_fact=[
            fact_row(
                agency * year, agency_id=agency, time_id=year, regular_gross_paid=pay
            )
            for agency, history in pay_by_agency.items()
            for year, pay in enumerate(history, start=2015)
        ],
    )
    forecast_df = (
        queries.forecast_agency_payroll(spark, folder)
        .where("fiscal_year = 2018")
        .drop("fiscal_year")
    )
    assert_same_rows(
        forecast_df,
        [("STEADY", None, 133.1), ("MERGED", None, 9000.0), ("SPLIT", None, 121.0)],
    )


def exact_pay_factors(folder):
    records = (
        connect_duckdb(folder)
        .sql(
            f"""SELECT cleaned_agency AS agency, cleaned_title AS title, ln(base_salary) AS y FROM {FACT_SQL}
            WHERE agency_name IS NOT NULL AND has_title AND base_salary > 0 AND cleaned_basis = 'PER ANNUM'"""
        )
        .df()
    )
    design = pd.get_dummies(records[["agency", "title"]], prefix_sep=":", dtype=float)
    x = design.to_numpy()
    y = (records.y - records.y.mean()).to_numpy()
    effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)
    return {
        (*name.split(":", 1), design[name].sum()): np.exp(effect)
        for name, effect in zip(design, effects)
    }


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_pay_premiums_match_closed_form_ridge_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = {
        row[:3]: row[3] for row in rows(queries.agency_pay_premiums(spark, folder))
    }
    assert actual == pytest.approx(exact_pay_factors(folder), rel=1e-4)


def test_single_agency_and_title_have_no_premium(spark, folder_of):
    folder = folder_of(
        wh_fact=[fact_row(1, base_salary=10), fact_row(2, base_salary=90)],
        **SINGLE_JOB_DIMENSIONS,
    )
    factors = queries.agency_pay_premiums(spark, folder)
    assert_same_rows(factors, [("agency", "PARKS", 2, 1.0), ("title", "CLERK", 2, 1.0)])


def test_pay_premiums_within_a_single_agency(spark, folder_of):
    fact = [
        fact_row(n, title_id=1 + (n < 3), base_salary=900 if n < 3 else 100)
        for n in range(40)
    ]
    folder = folder_of(
        **SINGLE_JOB_DIMENSIONS
        | {"wh_fact": fact, "wh_title": [(1, "CLERK"), (2, "CHIEF")]}
    )
    actual = {
        row[:3]: row[3] for row in rows(queries.agency_pay_premiums(spark, folder))
    }
    assert actual == pytest.approx(exact_pay_factors(folder), rel=1e-4)


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, medium_folder):
    values = (
        connect_duckdb(medium_folder)
        .sql("SELECT DISTINCT * FROM wh_fact")
        .df()
        .set_index("payroll_id")[list(MEASURES)]
    )
    log_values = np.sign(values) * np.log1p(values.abs())
    points = (log_values - log_values.mean()) / log_values.std(ddof=0)
    result = (
        queries.cluster_pay_profiles(spark, medium_folder)
        .toPandas()
        .set_index("payroll_id")
        .loc[points.index]
    )
    assert len(result) == len(points) and set(result.segment) == set(range(1, 9))
    residuals = points - points.groupby(result.segment).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(residuals, axis=1))
    assert (result.distance**2).sum() <= 0.3 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("salaries", [[100], [100, 100, 100], [100, 100, 7]])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, folder_of, salaries
):
    folder = folder_of(
        wh_fact=[fact_row(n, base_salary=amount) for n, amount in enumerate(salaries)]
    )
    result = queries.cluster_pay_profiles(spark, folder).toPandas()
    assert len(result) == len(salaries) and result.segment.nunique() == len(
        set(salaries)
    )
    assert np.allclose(result.distance, 0)


def test_injected_anomalies_rank_highest(spark, folder_of):
    # Synthetic errors: a misplaced decimal point, a mistyped overtime amount and an unusually large allowance.
    errors = {
        3: {
            "base_salary": 500_000,
            "regular_gross_paid": 500_000,
            "ot_hours": 0,
            "total_ot_paid": 0,
        },
        14: {"total_ot_paid": 40_000},
        15: {"total_other_pay": 90_000},
    }

    def make_record(n):
        pay = {
            "base_salary": 50_000 + 99 * n,
            "regular_gross_paid": 49_000 + 97 * n,
            "total_ot_paid": 400 + 40 * n,
        }
        return fact_row(
            n, **pay | {"regular_hours": 1820, "ot_hours": 10 + n} | errors.get(n, {})
        )

    folder = folder_of(
        wh_fact=[make_record(n) for n in [*range(60), 14]], **SINGLE_JOB_DIMENSIONS
    )
    top_rows = queries.score_pay_anomalies(spark, folder).orderBy("audit_rank").take(4)
    assert {row.payroll_id: row.main_signal for row in top_rows[:3]} == {
        3: "base_salary",
        14: "pay_per_overtime_hour",
        15: "other_pay",
    }
    assert top_rows[2].score > 5 * top_rows[3].score


def test_every_edge_case_record_is_ranked_once(spark, odd_folder):
    star = Star.open(spark, odd_folder)
    ranked = anomalies.score_pay_anomalies(star).toPandas().sort_values("audit_rank")
    assert sorted(ranked.payroll_id) == sorted(
        {row.payroll_id for row in star.fact.collect()}
    )
    assert list(ranked.audit_rank) == list(range(1, len(ranked) + 1))
    assert np.isfinite(ranked.score).all() and ranked.score.is_monotonic_decreasing
