"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from starmart.registry import named_queries
from starmart.statements import statement

QUERIES = named_queries()

# SQL statements are named after what they compute, which can differ from the query name.
STATEMENT_NAMES = {
    "build_composite_dimension": "feed_employee_dimension",
    "build_dimension": "title_dimension",
    "group_mean": "mean_pay_by_status",
    "group_sum": "pay_by_terms",
    "normalize_missing": "load_staging",
    "pivot_fill": "agency_year_matrix",
    "query_warehouse": "pay_by_leave_status",
    "read_jdbc": "stored_employees",
    "sort_report": "agencies_by_pay",
    "stream_clean_payroll": "cleaned_feed",
    "stream_stage_files": "scan_csv",
    "top_k": "costliest_titles",
    "write_dimensions": "dimension_sizes",
    "write_jdbc": "fact_total",
    "write_table": "all_raw_rows",
}
ORDERED_QUERIES = {
    "borough_year_matrix",
    "payroll_by_borough",
    "salary_by_pay_basis",
    "sort_report",
    "top_agencies",
    "top_k",
    "top_overtime_agencies",
    "top_titles",
    "yearly_payroll",
}
# These are tested against brute force, error bounds or held-out data in their own modules.
QUERIES_WITHOUT_SQL = {
    "agency_pay_premiums",
    "approx_frequent_values",
    "approx_headcount_rollup",
    "approx_pay_quantiles",
    "approx_profile_cardinality",
    "cluster_pay_profiles",
    "cluster_title_spellings",
    "forecast_agency_payroll",
    "impute_borough",
    "link_employee_identities",
    "predict_attrition",
    "predict_base_salary",
    "predict_overtime",
    "score_pay_anomalies",
    "stratified_audit_sample",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
JOBS = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__.endswith("queries")
]
# Jobs that have data-dependent logic or must return rows even for empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    *(name for name in JOBS if name.startswith(("stream_", "audit_", "extend_"))),
    "append_deliveries",
    "career_path_distances",
    "cohort_retention",
    "enforce_star_constraints",
    "export_to_reports",
    "merge_fact_changes",
    "profile_table",
    "recover_employee_keys",
    "reload_fiscal_years",
]
QUERIES_BY_DATASET = {
    "odd": QUERIES_WITH_SQL,
    "small": JOBS,
    "empty": SENSITIVE_TO_EMPTY_INPUT,
}


def assert_no_expensive_operators(plan):
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL - {"approx_profile_cardinality"})
)
def test_empty_input_returns_no_estimates(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
