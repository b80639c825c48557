"""Graph algorithms implemented as iterative joins over an edge table (`src`, `dst`).

Each iteration is materialized to scratch storage, which truncates lineage and limits recomputation after
executor loss to one iteration. Neighbours are only aggregated with `min`, so nodes can have any degree.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.operators.aggregates import aggregate_by_key
from starmart.scratch import materialize, materialize_with_cleanup, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with `component`, the smallest node in its component.

    Each iteration contracts every node into the node with the smallest hash within two hops, and completed
    components drop out. Hashing keeps the iteration count logarithmic even on a long chain of increasing ids
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The second hop lets a star
    graph of any size contract in one iteration.
    """
    node_roots = materialize_with_cleanup(
        edges.sparkSession, lambda: _resolve_component_roots(edges)
    )
    component_ids = aggregate_by_key(
        node_roots, "leader", F.min("node").alias("component")
    )
    return node_roots.join(component_ids, "leader").select("node", "component")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest target (`goal`) and its distance (`steps`) for each `node` with a directed path to one.

    `targets` must have a single column. Ties go to the smallest target. Runs a multi-source breadth-first
    search over the reversed edges, one level per iteration, until the frontier is empty.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    levels_path = scratch_path(spark, "levels")
    frontier = targets.toDF("node").select("node", col("node").alias("goal"))
    reader = spark.read.schema(frontier.withColumn("steps", lit(0)).schema).option(
        "recursiveFileLookup", True
    )

    for depth in count():
        frontier.withColumn("steps", lit(depth)).write.parquet(f"{levels_path}/{depth}")
        level = reader.parquet(f"{levels_path}/{depth}")
        visited = reader.parquet(levels_path)
        if level.isEmpty():
            return visited
        incoming_edges = edges.join(level.withColumnRenamed("node", "dst"), "dst")
        nearest = incoming_edges.groupBy(col("src").alias("node")).agg(
            F.min("goal").alias("goal")
        )
        frontier = nearest.join(visited, "node", "anti")


def _resolve_component_roots(edges: DataFrame) -> DataFrame:
    contractions = []
    edges = materialize(_to_undirected_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(
            _select_neighbourhood_leaders(edges, seed=len(contractions))
        )
        contractions.append(leaders)
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_to_undirected_edges(edges))

    node_roots = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        joined = contraction.join(node_roots.toDF("leader", "final"), "leader", "left")
        node_roots = joined.select("node", coalesce("final", "leader").alias("leader"))
    return node_roots


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.where("src != dst").distinct()


def _select_neighbourhood_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.select(
        inline(
            expr(
                "array(struct(src AS node, dst AS other), struct(dst AS node, src AS other))"
            )
        )
    )
    node_hash = xxhash64(lit(seed), "node")
    neighbour_hash = xxhash64(lit(seed), "other")
    candidates = adjacency.select(
        "node",
        when(node_hash <= neighbour_hash, col("node"))
        .otherwise(col("other"))
        .alias("leader"),
        least(node_hash, neighbour_hash).alias("rank"),
    )
    best_leader = min_by("leader", "rank").alias("leader")
    one_hop_leaders = aggregate_by_key(
        candidates, "node", best_leader, F.min("rank").alias("rank")
    ).withColumnRenamed("node", "other")
    return adjacency.join(one_hop_leaders, "other").groupBy("node").agg(best_leader)
