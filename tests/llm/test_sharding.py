import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from starmart.llm import queries
from starmart.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import make_corpus
from tests.support import assert_same_rows, rows


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_contiguous_slots(result):
    for slots in group_by_key((row.shard, row.slot) for row in result).values():
        assert sorted(slots) == list(range(len(slots)))


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_folder, documents):
    result = queries.shard_places(spark, medium_folder).collect()
    texts = {
        doc_id: text.encode() for doc_id, text in rows(documents["doc_id", "text"])
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([tuple(row)[:4] for row in result], expected)
    assert_contiguous_slots(result)
    sizes = {
        shard: sum(doc_sizes)
        for shard, doc_sizes in group_by_key(
            (row.shard, row.size) for row in result
        ).items()
    }
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) < max(row.size for row in result)
        for size in sizes.values()
    )
    assert all(
        len(set(shards)) == 1
        for shards in group_by_key(
            (texts[row.doc_id], row.shard) for row in result
        ).values()
    )


def test_grid_is_sharded_into_quadrants(spark, tmp_path):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id",
        "lpad(id, 9, '0') AS text",
        "7 AS same",
        "id % 8 AS x",
        "date_from_unix_date(id div 8) AS y",
    )
    sharded_df = assign_shards(grid_df, ["same", "x", "y"], target_bytes=160)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df["doc_id", "shard"],
        [(n, 2 * (n % 8 >= 4) + (n >= 32)) for n in range(64)],
    )


def test_hot_key_is_split_regardless_of_partitioning(spark):
    docs = make_corpus(
        spark,
        [(n, "same text" if n % 2 else f"text {n:04}", "en", "a") for n in range(600)],
    )
    first, second = (
        assign_shards(df, ["lang", "n_chars"], 3).collect()
        for df in (docs, docs.repartition(7))
    )
    assert Counter(row.shard for row in first) == {0: 200, 1: 200, 2: 200}
    assert sorted(first) == sorted(second)


@pytest.mark.parametrize("doc_id", [-1, None])
def test_heavily_duplicated_row_is_spread_across_shards(spark, doc_id):
    docs = make_corpus(
        spark,
        [(doc_id, "same text") if n % 2 else (n, f"text {n:04}") for n in range(1600)],
    )
    result = assign_shards(docs.repartition(5), ["lang"], 4).collect()
    assert_same_rows([tuple(row)[:-2] for row in result], docs)
    assert_contiguous_slots(result)
    assert max(Counter(row.shard for row in result).values()) <= 420


def test_edge_case_rows(odd_docs):
    docs = odd_docs.withColumn(
        "score", when(col("doc_id") > 5, float("nan")).otherwise(float("inf"))
    )
    result = assign_shards(
        docs.withColumn("shard", lit("old")), ["lang", "source", "n_chars", "score"], 2
    ).collect()
    assert_same_rows([tuple(row)[:-3] for row in result], odd_docs)
    assert_contiguous_slots(result)
    assert {row.shard for row in result} == {0, 1} and len(
        {row.shard for row in result if row.doc_id == 6}
    ) == 1


def test_empty_input_and_invalid_shard_count(no_docs):
    assert (
        rows(assign_shards(no_docs, ["lang"], 2))
        == rows(assign_shards(no_docs, ["lang"]))
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(no_docs, ["lang"], 0)
