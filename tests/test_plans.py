"""Check the physical plan properties that queries need in order to scale to large tables."""

import random
import re

import pyarrow.parquet as pq
import pytest

from starmart.operators import audits
from starmart.registry import named_queries
from starmart.schema import FACT_KEYS
from starmart.scratch import materialize
from starmart.session import temporary_settings
from starmart.statements import statement
from tests.made_up import raw_row
from tests.support import assert_matches_sql, get_final_plan, rows, watching_writes

QUERIES = named_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Thresholds are scaled down so that a partition of a few megabytes counts as skewed.
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize("n_rows", [3, 3000])
def test_cleaning_shuffles_once_at_any_size(spark, folder_of, n_rows):
    rng = random.Random(0)
    folder = folder_of(
        payroll_raw=[raw_row(last_name=rng.randbytes(500).hex()) for _ in range(n_rows)]
    )
    assert (
        get_final_plan(QUERIES["clean_payroll"](spark, folder)).count("Exchange ") == 1
    )


def test_report_prunes_unused_columns(spark, small_folder):
    plan = get_final_plan(QUERIES["top_agencies"](spark, small_folder))
    assert (
        "ReadSchema: struct<agency_id:bigint,regular_gross_paid:decimal(18,2)>" in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["top_earners", "top_titles_per_agency", "stratified_audit_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_folder, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(QUERIES[name](spark, small_folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "salary_percentiles",
        "overtime_concentration",
        "pay_inequality",
        "headcount_flows",
        "stratified_audit_sample",
    ],
)
def test_fact_is_scanned_once_without_single_partition_exchange(
    spark, small_folder, name
):
    plan = get_final_plan(QUERIES[name](spark, small_folder))
    assert plan.count("wh_fact.parquet") == 1 and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    ["salary_outliers", "employee_raises", "spend_cube", "validate_export_files"],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_folder, name):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        result = QUERIES[name](spark, odd_folder)
        assert_matches_sql(result, odd_folder, statement(name))
        assert "Broadcast" not in get_final_plan(result)


def test_profile_table_scans_export_twice(spark, small_folder):
    assert (
        get_final_plan(QUERIES["profile_table"](spark, small_folder)).count(
            "FileScan parquet"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "predict_base_salary",
        "predict_overtime",
        "predict_attrition",
        "impute_borough",
        "score_pay_anomalies",
    ],
)
def test_scoring_uses_one_join_for_all_model_levels(spark, odd_folder, name):
    plans = []
    with temporary_settings(spark, NO_BROADCAST_CONF), watching_writes(plans.append):
        materialize(QUERIES[name](spark, odd_folder))
    (scoring_plan,) = (
        plan
        for plan in plans
        if "level_0" in plan and re.search("(payroll|employee)_id", plan)
    )
    (join_keys,) = re.findall(r"Join (\[.*)", scoring_plan)
    assert "cleaned_title" in join_keys


def test_primary_key_audit_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(audits, "GROUPS_PER_TASK", 100, raising=False)
    sc, task_counts = spark.sparkContext, []
    tracker = sc.statusTracker()
    for n_rows in (100, 2000):
        df = spark.range(0, n_rows, numPartitions=2).selectExpr(
            "nullif(id DIV 2, 0) AS id", "id % 7 AS value"
        )
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"audit of {n_rows} rows")
        actual = rows(audits.audit_primary_keys({"pairs": df}))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert actual == [("pairs", n_rows, 2, n_rows // 2 - 1, n_rows // 2 - 1, 7)]
        stages = (
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        task_counts.append(
            max(
                info.numCompletedTasks
                for info in map(tracker.getStageInfo, stages)
                if info
            )
        )
    assert task_counts[0] < 2 * 2000 / 100 <= task_counts[1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
