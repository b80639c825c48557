from collections import Counter

import corpus_pipeline
from starmart.scratch import materialize
from starmart.sources.tables import read_table
from tests.llm.made_up import replace_random_words
from tests.support import rows


def words(records: list) -> int:
    return sum(len(row.text.encode().split()) for row in records)


def test_every_stage_takes_effect(spark, medium_folder, documents, odd_docs):
    high_quality_df = documents.join(
        read_table(spark, medium_folder, "labels").where("quality = 1"),
        "doc_id",
        "semi",
    )
    benchmark_items = [
        text for _, text in rows(read_table(spark, medium_folder, "benchmark"))
    ]
    # Reversing the word order preserves quality but avoids matching other documents or benchmark items.
    first, second = (
        " ".join(row.text.split(" ")[::-1])
        for row in high_quality_df.where("n_chars > 3000").sort("doc_id").head(2)
    )
    injected = {
        -1: replace_random_words(first, 0, 2),
        -2: first,
        -3: first,
        -4: f"{second} {benchmark_items[0]}",
        -5: first.replace(" ", "# "),
    }
    injected_df = spark.createDataFrame(
        list(injected.items()), "doc_id long, text string"
    )
    docs = odd_docs.unionByName(documents, allowMissingColumns=True).unionByName(
        injected_df, allowMissingColumns=True
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = materialize(stage(spark, docs, medium_folder))
        results[name] = docs.collect()

    retained = {
        name: injected.keys() & {row.doc_id for row in result}
        for name, result in results.items()
    }
    assert (
        retained["quality"],
        retained["near_duplicates"],
        retained["decontamination"],
    ) == ({-1, -2, -3, -4}, {-3, -4}, {-3})
    assert all(row.text for row in results["quality"])
    assert max(Counter(row.text for row in results["near_duplicates"]).values()) == 1
    assert not any(
        item in row.text
        for row in results["decontamination"]
        for item in benchmark_items
    )
    assert abs(words(results["mixing"]) - 1.5 * words(results["decontamination"])) < 15
    assert all(row.n_chars in (None, len(row.text)) for row in results["mixing"])
    assert Counter(tuple(row)[:-2] for row in results["sharding"]) == Counter(
        map(tuple, results["mixing"])
    )
    assert len({(row.shard, row.slot) for row in results["sharding"]}) == len(
        results["mixing"]
    )


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, schema in (
        ("labels", "doc_id long, quality int"),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*no_docs.columns, "shard", "slot"] and result.isEmpty()
