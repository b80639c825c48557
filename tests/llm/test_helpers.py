import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from starmart.llm.batches import map_texts, split_words
from starmart.llm.lookups import (
    BLOOM_FILTER_SIZE_SETTING,
    bloom_anti_join,
    bloom_semi_join,
    salted_lookup,
)
from starmart.llm.prefix_sums import with_prefix_sums
from starmart.session import temporary_settings
from tests.support import assert_same_rows, rows

HIGH_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\xa0", max_size=8), min_size=1, max_size=6))
def test_split_words_handles_sliced_batch(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    decoded = words.distinct.take(words.ids).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [text.encode().split() for text in texts]


def test_map_texts_limits_slice_size_and_replaces_invalid_utf8(spark):
    # The last byte is deliberately invalid UTF-8.
    texts = spark.range(100, numPartitions=1).select(
        lit(b"a" * 933 + b"\xff").cast("string").alias("text")
    )
    result_column = map_texts(
        lambda batch: pa.array(
            [f"{len(batch) <= 10} {text[-1]}" for text in batch.to_pylist()]
        ),
        pa.string(),
        "text",
        slice_bytes=10_000,
    )
    assert rows(texts.select(result_column)) == [("True �",)] * 100


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    facts = spark.range(16_000).selectExpr("id", "IF(id < 15000, 0, id) AS key")
    lookup = spark.range(0, 16_000, 2).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        joined = salted_lookup(facts, lookup, "key", spread_by="id")
        assert_same_rows(joined, facts.join(lookup, "key", "left"))
        partition_counts = (
            joined.select(spark_partition_id().alias("task"), "value")
            .groupBy("task")
            .agg(F.count("value"))
        )
        assert max(count for _, count in rows(partition_counts)) < 5000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys = spark.range(0, 200_000, 4)
    candidates = bloom_semi_join(df, keys, "id")
    assert (
        candidates.where("id % 4 = 0").count() == 50_000 and candidates.count() < 50_100
    )
    assert candidates.count() + bloom_anti_join(df, keys, "id").count() == 200_000


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    with temporary_settings(spark, {BLOOM_FILTER_SIZE_SETTING: "1"}):
        candidates = bloom_semi_join(
            spark.range(-1000, 1000), spark.range(5_000_000), "id"
        )
    candidate_ids = {row_id for (row_id,) in rows(candidates)}
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) > 1300


def test_prefix_sums_match_window_sum_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "nullif(greatest(id % 9, 5), 8) AS group", "xxhash64(id) AS draw", "id % 7 AS n"
    )
    expected = df.withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("group").orderBy("draw")) - col("n"),
    )
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        assert_same_rows(with_prefix_sums(df, "group", ["draw"], "n"), expected)
