"""Compare the distributed operators with plain Python reference implementations on multi-partition input."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starmart.operators import aggregates, distribution, joins
from starmart.operators.graph import connected_components, find_nearest_targets
from starmart.operators.numbering import (
    build_composite_dimension,
    assign_sequential_ids,
)
from starmart.session import temporary_settings
from tests.brute_force import components
from tests.made_up import make_dataframe
from tests.support import assert_same_rows, rows


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_surrogate_keys_follow_code_point_order_with_nulls_last(spark):
    rng = random.Random(0)
    names = ["a", "B", "é", "😀", "ｚ", " a", None]
    members = [
        (rng.choice(names), rng.choice([*range(-20, 40), None])) for _ in range(900)
    ]
    sorted_members = sorted(
        set(members), key=lambda member: [(value is None, value) for value in member]
    )
    dimension = build_composite_dimension(
        make_dataframe(spark, "name string, n int", members), ["name", "n"], "id"
    )
    assert len(dimension.inputFiles()) > 1
    assert_same_rows(
        dimension,
        [
            (member_id, *member)
            for member_id, member in enumerate(sorted_members, start=1)
        ],
    )


@pytest.mark.parametrize("kept", ["true", "id >= 90", "id < 5 OR id > 70", "false"])
def test_ids_are_contiguous_with_empty_partitions(spark, kept):
    df = spark.range(0, 100, numPartitions=7).where(kept)
    assert sorted(
        row.n for row in assign_sequential_ids(df, "n", after=10).collect()
    ) == list(range(11, 11 + df.count()))


def test_ids_are_contiguous_after_task_retries(spark):
    def fail_late_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up task failure")

    df = spark.range(0, 50_000, numPartitions=3).mapInArrow(
        fail_late_on_first_attempt, "id bigint"
    )
    stats = assign_sequential_ids(df, "n").agg(
        count("*"), count_distinct("id"), count_distinct("n"), F.max("n")
    )
    assert rows(stats) == [(50_000,) * 4]


def test_cumulative_distribution_stats_match_reference(spark):
    rng = random.Random(1)
    bucket_boundaries = (1, 99_999, 100_000, 100_001)
    amounts = [
        Decimal(cents) / 100
        for cents in (*bucket_boundaries, 10**17, *rng.sample(range(1, 10**6), 60))
    ]
    data = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice(amounts[: rng.choice([4, 65])]),
        )
        for _ in range(500)
    ]
    data += [("one", Decimal(5)), *[("alike", Decimal(7))] * 10]
    groups = defaultdict(list)
    for group, amount in data:
        groups[group].append(amount)

    def compute_expected_stats(values):
        descending = sorted(values, reverse=True)
        n = len(values)
        total = sum(values)
        return (
            *(
                sorted(values)[math.ceil(percent * n / 100) - 1]
                for percent in (1, 50, 100)
            ),
            float(sum(descending[: math.ceil(n / 10)]) / total),
            next(
                rank
                for rank, cumsum in enumerate(accumulate(descending), start=1)
                if 2 * cumsum >= total
            ),
            float(sum(abs(a - b) for a, b in combinations(values, 2)) / (n * total)),
        )

    cumulative_df = distribution.build_cumulative_distribution(
        make_dataframe(spark, "g string, pay decimal(18,2)", data), ["g"], "pay"
    )
    result = cumulative_df.groupBy("g").agg(
        *map(distribution.percentile, (1, 50, 100)),
        distribution.top_share(10),
        distribution.min_rows_for_half_total(),
        distribution.gini(),
    )
    assert_same_rows(
        result,
        [(group, *compute_expected_stats(values)) for group, values in groups.items()],
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, leaf) for leaf in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)] + [
        (5, 4),
        (5, 4),
    ]
    result = connected_components(
        make_dataframe(spark, "src bigint, dst bigint", [*edges, (9999, 9999)])
    )
    assert_same_rows(
        result, components({node for edge in edges for node in edge}, edges).items()
    )


def test_nearest_target_respects_edge_direction_and_breaks_ties_by_smallest(spark):
    edges = make_dataframe(
        spark,
        "src string, dst string",
        [tuple(pair) for pair in "ab bc ca cZ aY bd dX Ye ff gZ gX".split()],
    )
    result = find_nearest_targets(
        edges, make_dataframe(spark, "node string", [("X",), ("Y",), ("Z",)])
    )
    expected = [(target, target, 0) for target in "XYZ"]
    assert_same_rows(
        result,
        [
            *expected,
            ("a", "Y", 1),
            ("c", "Z", 1),
            ("d", "X", 1),
            ("g", "X", 1),
            ("b", "X", 2),
        ],
    )


def test_lookup_is_null_safe_and_preserves_row_count(spark):
    dimension = make_dataframe(
        spark, "id bigint, name string", [(7, "a"), (3, "a"), (5, None)]
    )
    members = joins.dedupe_dimension(dimension, ["name"], "id")
    records = make_dataframe(spark, "name string", [("a",), ("a",), ("A",), (None,)])
    assert_same_rows(
        joins.lookup_key(records, members, "name", "id"),
        [("a", 3), ("a", 3), ("A", None), (None, 5)],
    )


def test_densify_matrix_handles_null_row_and_column_keys(spark):
    cells = make_dataframe(
        spark, "name string, year int, pay double", [("a", 1, 2.5), (None, None, 4.0)]
    )
    expected = [("a", 1, 2.5), ("a", None, 0.0), (None, 1, 0.0), (None, None, 4.0)]
    assert_same_rows(
        aggregates.densify_matrix(cells, ["name"], "year", "pay"), expected
    )
