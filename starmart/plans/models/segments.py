"""Segment payroll records by salary, hours and pay using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    signum,
    sqrt,
    stddev_pop,
)

from starmart.functions.literals import array_literal
from starmart.schema import MEASURES
from starmart.scratch import materialize


def signed_log(value: Column) -> Column:
    """Return sign(x) * ln(1 + |x|), which puts hourly rates and annual salaries on a comparable scale."""
    return signum(value) * log1p(F.abs(value))


def cluster_pay_profiles(
    fact_df: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each record's 1-based k-means `segment` and its `distance` to the segment's centroid.

    The features are the six measures, log-scaled and standardised across all records.
    """
    records_df = fact_df.select("payroll_id", *MEASURES).distinct()
    log_scaled_df = materialize(
        records_df.select(
            "payroll_id", *(signed_log(col(name)).alias(name) for name in MEASURES)
        )
    )
    row_count, means, stddevs = log_scaled_df.agg(
        count("*"), array(*map(avg, MEASURES)), array(*map(stddev_pop, MEASURES))
    ).first()
    if not row_count:
        return log_scaled_df.select(
            "payroll_id", lit(1).alias("segment"), lit(0.0).alias("distance")
        )

    scaled_cols = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    )
    features_df = log_scaled_df.select(
        "payroll_id", array(*scaled_cols).alias("point")
    ).withColumn("features", array_to_vector("point"))
    # The block solver fails if there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, predictionCol="cluster", tol=0.01, solver="row"
    ).fit(features_df)
    clustered_df = model.transform(features_df)

    # Recompute the centroids because the model's cluster centres predate the final assignment.
    axes = range(len(MEASURES))
    centroids = dict(
        clustered_df.groupBy("cluster")
        .agg(array(*(avg(col("point")[axis]) for axis in axes)))
        .collect()
    )
    centroid = get(
        array_literal(map(centroids.get, range(num_segments)), "array<double>"),
        "cluster",
    )
    distance = sqrt(sum((col("point")[axis] - centroid[axis]) ** 2 for axis in axes))
    return clustered_df.select(
        "payroll_id", (col("cluster") + 1).alias("segment"), distance.alias("distance")
    )
