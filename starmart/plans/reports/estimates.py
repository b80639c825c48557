"""Approximate reports based on sketches and samples, for queries whose exact result would need a large shuffle.

Sketches are built per combination of dimension ids and then merged by label, so fact rows are neither
joined nor shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    xxhash64,
)

from starmart.functions.pay import gross_pay
from starmart.operators.joins import join_null_safe
from starmart.operators.ranking import top_k_per_group
from starmart.schema import AGENCY, LOCATION, TIME
from starmart.star import Star

# 2**14 registers take 16 KB at most and have a standard error of 0.8%.
HEADCOUNT_SKETCH_BITS = 14
# At this size the quantile rank error is below 0.1 percentage points with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

STRATUM_COLUMNS = ("fiscal_year", AGENCY.label)


def headcount_summaries(star: Star) -> DataFrame:
    """Return `fact_rows` and a mergeable HLL `sketch` for the non-null employee ids of each fiscal year and agency."""
    partial_sketches = (
        star.fact.where("employee_id IS NOT NULL")
        .groupBy(TIME.id, AGENCY.id)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("employee_id", HEADCOUNT_SKETCH_BITS).alias("sketch"),
        )
    )
    grouped = star.with_labels(partial_sketches, [TIME, AGENCY]).groupBy(
        *STRATUM_COLUMNS
    )
    return grouped.agg(
        F.sum("rows").alias("fact_rows"), hll_union_agg("sketch").alias("sketch")
    )


def headcount_rollup(summaries: DataFrame) -> DataFrame:
    """Roll up `headcount_summaries` into row counts and approximate distinct `employees` at every `grain`."""
    grain = get(
        lit(["year_agency", "year", "agency", "all"]), grouping_id().cast("int")
    )
    rollup = summaries.cube(*STRATUM_COLUMNS).agg(
        grain.alias("grain"),
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
    )
    return rollup.select("grain", *STRATUM_COLUMNS, "fact_rows", "employees")


def pay_quantiles(
    star: Star, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate gross pay percentiles by year and borough. Sketches store cents, so results are observed amounts."""
    cents = (gross_pay() * 100).cast("bigint")
    partial_sketches = star.fact.groupBy(TIME.id, LOCATION.id).agg(
        count("*").alias("rows"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    groups = (
        star.with_labels(partial_sketches, [TIME, LOCATION])
        .groupBy("fiscal_year", LOCATION.label)
        .agg(
            F.sum("rows").alias("fact_rows"),
            kll_sketch_get_quantile_bigint(
                merged, lit([percent / 100 for percent in percents])
            ).alias("cents"),
        )
    )
    quantiles = groups.withColumn("pct", lit(list(percents))).select(
        "fiscal_year", LOCATION.label, "fact_rows", inline(arrays_zip("pct", "cents"))
    )
    amount = (col("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return quantiles.select(
        "fiscal_year", LOCATION.label, "pct", "fact_rows", amount.alias("gross_pay")
    )


def stratified_audit_sample(star: Star, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample up to `size` records per year and agency, with a `weight` that scales them to the population.

    Selects the records with the smallest hashes of seed and id, so the sample does not depend on row order.
    """
    records = star.fact.select(
        "payroll_id", TIME.id, AGENCY.id, "regular_gross_paid"
    ).distinct()
    id_columns = [TIME.id, AGENCY.id]
    hash_order = [xxhash64(lit(seed), "payroll_id"), "payroll_id"]
    # A stratum's sample is a subset of the top rows of its id pairs, so only those rows are joined to their labels.
    candidates = star.with_labels(
        top_k_per_group(records, id_columns, hash_order, size), [TIME, AGENCY]
    )
    sample = top_k_per_group(
        candidates, STRATUM_COLUMNS, hash_order, size, place="draw_no"
    )
    stratum_counts = star.with_fact(records).totals([TIME, AGENCY], stratum_rows=lit(1))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sample, stratum_counts, STRATUM_COLUMNS).select(
        *STRATUM_COLUMNS,
        "draw_no",
        "stratum_rows",
        weight.alias("weight"),
        "payroll_id",
        "regular_gross_paid"
    )
