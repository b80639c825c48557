"""Test that jobs tolerate task failures and that JVM-only jobs have no Python operators in their plans."""

import pyarrow as pa
from pyspark import TaskContext

from starmart.llm import queries
from starmart.llm.batches import map_texts
from starmart.llm.packing import pack_sequences, write_sequences
from starmart.llm.token_counts import count_tokens
from starmart.llm.vocabularies import vocabulary_path
from starmart.scratch import materialize
from tests.llm.made_up import make_corpus, generate_text
from tests.support import assert_same_rows, watching_writes


def fail_first_attempt(docs):
    """Wrap the text column in an identity UDF that fails on each task's first attempt."""

    def fail_unless_retried(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return texts

    return docs.withColumn("text", map_texts(fail_unless_retried, pa.string(), "text"))


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    docs = materialize(
        make_corpus(
            spark, [generate_text(seed % 15, 40) for seed in range(20)]
        ).coalesce(1)
    )
    vocab_path = vocabulary_path("byte_bpe_50k.tiktoken")
    outputs = []
    for name, df in (("calm", docs), ("troubled", fail_first_attempt(docs))):
        count_tokens(df, vocab_path, f"{tmp_path}/{name}/cache")
        sequences = write_sequences(
            pack_sequences(df, vocab_path, 64), f"{tmp_path}/{name}/sequences"
        )
        outputs.append((spark.read.parquet(f"{tmp_path}/{name}/cache"), sequences))
    for baseline_df, retried_df in zip(*outputs):
        assert_same_rows(retried_df, baseline_df)


def test_sharding_decontamination_and_mixing_use_native_operators(spark, small_folder):
    plans = []
    with watching_writes(plans.append):
        for query in (
            queries.shard_places,
            queries.benchmark_leaks,
            queries.source_mixture,
        ):
            materialize(query(spark, small_folder))
    forbidden_nodes = (
        "Python",
        "Arrow",
        "Pandas",
        "RDD",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert plans and not [
        node for plan in plans for node in forbidden_nodes if node in plan
    ]
