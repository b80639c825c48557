"""Tests that sketches and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from starmart.operators import sketches
from starmart.plans.profiling import queries as profiling
from starmart.plans.reports import estimates
from starmart.plans.reports import queries as reports
from starmart.schema import RAW_COLUMNS
from starmart.star import Star
from starmart.statements import statement
from tests.support import assert_same_rows, connect_duckdb, rows

FACT_SQL = f"({statement('labelled_fact')})"


@pytest.fixture(params=["medium_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_distinct_counts(spark, folder):
    staged_df = connect_duckdb(folder).sql(statement("load_staging")).df()
    exact = {column: staged_df[column].nunique() for column in RAW_COLUMNS} | {
        "*": len(staged_df.drop_duplicates())
    }
    exact["employee"] = len(
        staged_df.drop_duplicates(["last_name", "first_name", "agency_start_date"])
    )
    approx = dict(rows(profiling.approx_profile_cardinality(spark, folder)))
    assert approx.keys() == exact.keys()
    assert all(is_close(approx[key], count) for key, count in exact.items())


def test_saturated_sketch_is_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(0, 300_000, numPartitions=1).select(col("id").cast("string"))
    ((_, estimate),) = rows(sketches.estimate_distinct(df, {"id": "id"}))
    assert is_close(estimate, 300_000)
    assert rows(
        sketches.estimate_distinct(df.union(df).repartition(7), {"id": "id"})
    ) == [("id", estimate)]


def test_approx_frequent_values(spark, folder):
    staged_df = connect_duckdb(folder).sql(statement("load_staging")).df()
    exact = {
        (column, value): count
        for column in RAW_COLUMNS
        for value, count in staged_df[column].value_counts().items()
    }
    approx = {
        (column, value): count
        for column, value, count in rows(
            profiling.approx_frequent_values(spark, folder)
        )
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(staged_df)
    } <= approx.keys()
    assert all(
        abs(count - exact[key]) <= 0.005 * len(staged_df) <= exact[key]
        for key, count in approx.items()
    )


def test_finds_frequent_value_in_high_cardinality_column(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' WHEN id % 3 > 0 THEN hex(id) END AS text"
    )
    ((_, value, estimate, _),) = rows(sketches.find_frequent_values(df, ["text"]))
    assert value == "often" and abs(estimate - 4000) <= 400


def test_approx_headcount_rollup(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT ['year_agency', 'year', 'agency', 'all'][grouping(fiscal_year, cleaned_agency) + 1],
                   fiscal_year, cleaned_agency, count(*), count(DISTINCT employee_id)
            FROM {FACT_SQL} WHERE has_time AND has_agency AND employee_id IS NOT NULL
            GROUP BY CUBE (fiscal_year, cleaned_agency) HAVING count(*) > 0"""
    )
    exact_headcounts = {row[:4]: row[4] for row in exact.fetchall()}
    approx = rows(reports.approx_headcount_rollup(spark, folder))
    assert_same_rows([row[:4] for row in approx], exact_headcounts)
    assert all(is_close(row[4], exact_headcounts[row[:4]]) for row in approx)


def test_approx_pay_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT fiscal_year, cleaned_borough, list(gross ORDER BY gross)
            FROM {FACT_SQL} WHERE has_time AND has_location GROUP BY ALL"""
    )
    groups = {(year, borough): amounts for year, borough, amounts in exact.fetchall()}
    approx = rows(reports.approx_pay_quantiles(spark, folder))
    expected = [
        (*group, pct, len(amounts))
        for group, amounts in groups.items()
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:4] for row in approx], expected)
    for year, borough, pct, count, pay in approx:
        lower_rank = bisect_left(groups[year, borough], pay)
        upper_rank = bisect_right(groups[year, borough], pay)
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank / count <= pct + 0.5
            and 100 * upper_rank / count >= pct - 0.5
        )


def test_approx_pay_quantiles_when_group_exceeds_sketch_size(spark, folder_of):
    star = Star.open(
        spark, folder_of(wh_time=[(1, 2017), (2, 2017)], wh_location=[(1, "NORTH")])
    )
    fact_df = spark.range(1_000_000).selectExpr(
        "1 + id % 2 AS time_id",
        "1L AS location_id",
        "CAST(id AS decimal(18,2)) AS regular_gross_paid",
        "0 AS total_ot_paid",
        "0 AS total_other_pay",
    )
    approx = estimates.pay_quantiles(star.with_fact(fact_df)).collect()
    assert len(approx) == 6 and all(
        abs(row.gross_pay / 10_000 - row.pct) < 0.5 for row in approx
    )


def test_audit_sample_has_exact_sizes_and_weights(spark, folder):
    strata = defaultdict(dict)
    samples = defaultdict(list)
    records = connect_duckdb(folder).sql(
        f"SELECT fiscal_year, cleaned_agency, payroll_id, regular_gross_paid FROM {FACT_SQL} WHERE has_time AND has_agency"
    )
    for year, agency, payroll_id, pay in records.fetchall():
        strata[year, agency][payroll_id] = pay
    for year, agency, draw_no, size, weight, payroll_id, pay in rows(
        reports.stratified_audit_sample(spark, folder)
    ):
        population = strata[year, agency]
        assert (size, weight, pay) == (
            len(population),
            size / min(size, 25),
            population[payroll_id],
        )
        samples[year, agency].append((draw_no, payroll_id))
    for stratum, population in strata.items():
        draw_numbers, ids = zip(*sorted(samples[stratum]))
        assert list(draw_numbers) == list(
            range(1, min(len(population), 25) + 1)
        ) and len(set(ids)) == len(ids)


def test_audit_sample_is_deterministic_per_seed(spark, medium_folder):
    star = Star.open(spark, medium_folder)
    sample = rows(estimates.stratified_audit_sample(star, seed=3))
    shuffled_star = star.with_fact(star.fact.union(star.fact).repartition(5))
    assert_same_rows(estimates.stratified_audit_sample(shuffled_star, seed=3), sample)
    assert Counter(rows(estimates.stratified_audit_sample(star, seed=4))) != Counter(
        sample
    )
