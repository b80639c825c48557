from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starmart.llm import queries
from starmart.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mixture,
)
from tests.llm.made_up import make_corpus, generate_text
from tests.support import assert_same_rows, rows


def weights(spark, **by_source):
    return spark.createDataFrame(
        list(by_source.items()), "source string, weight double"
    )


def count_words_by_source(pairs) -> Counter:
    totals = Counter()
    for source, word_count in pairs:
        totals[source] += word_count
    return +totals


@pytest.fixture(scope="module")
def three_sources(spark):
    """Return a corpus with 3,000 words in source a, 100 in b and 900 in c."""
    sources = "a" * 300 + "b" * 10 + "c" * 90
    return make_corpus(
        spark,
        [(n, generate_text(n, 10), "en", source) for n, source in enumerate(sources)],
    )


def test_targets_match_sql_and_are_met_to_nearest_word(spark, mixed_folder, answer_of):
    plan = queries.source_mixture(spark, mixed_folder).collect()
    assert_same_rows([tuple(row)[:4] for row in plan], answer_of("source_targets"))
    sampled_words = count_words_by_source((row.source, row.taken) for row in plan)
    assert all(
        abs(sampled_words[row.source] - row.target) <= 0.5
        and 0 <= row.taken <= 2 * row.size
        for row in plan
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_mix_upsamples_small_sources_and_truncates_at_most_one_text_per_source(
    spark, three_sources
):
    mix = mix_documents(
        three_sources,
        weights(spark, a=1.0, b=5.0, c=1.0),
        MixtureConfig(0.6265, max_epochs=3),
    ).collect()
    assert count_words_by_source(
        (row.source, len(row.text.split())) for row in mix
    ) == {"a": 1103, "b": 300, "c": 1103}
    assert Counter((row.source, row.epoch) for row in mix) == {
        ("a", 0): 111,
        **{("b", epoch): 10 for epoch in range(3)},
        ("c", 0): 90,
        ("c", 1): 21,
    }
    assert sorted(row.source for row in mix if row.truncated) == ["a", "c"]
    assert all(generate_text(row.doc_id, 10).startswith(row.text) for row in mix)


def test_sampling_depends_on_seed_not_partitioning(spark, three_sources):
    def sample_doc_ids(docs, seed):
        plan = plan_mixture(
            docs,
            weights(spark, a=1.0, b=0.0),
            MixtureConfig(0.25, seed=seed),
            size=lit(2),
        )
        return {doc_id for doc_id, taken in rows(plan["doc_id", "taken"]) if taken}

    sampled_ids = sample_doc_ids(three_sources, 0)
    assert len(sampled_ids) == 100 and max(sampled_ids) < 300
    assert (
        sampled_ids
        == sample_doc_ids(three_sources.repartition(9), 0)
        != sample_doc_ids(three_sources, 1)
    )


def test_edge_case_rows_when_all_sources_are_exhausted(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, [5, 2, 1])
    assert dict(rows(weights_df)) == {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}
    non_blank_rows = [row for row in rows(odd_docs) if row[0] not in (1, 2, 3)]
    expected = [(*row, epoch, False) for row in non_blank_rows for epoch in (0, 1)]
    assert_same_rows(
        mix_documents(odd_docs, weights_df, MixtureConfig(5, max_epochs=2)), expected
    )


def test_duplicate_rows_are_truncated_equally(spark):
    docs = make_corpus(spark, [(1, generate_text(1, 10), None, None)] * 3)
    assert (
        rows(
            plan_mixture(
                docs, assign_cyclic_weights(docs, [1]), MixtureConfig(0.5)
            ).select("taken")
        )
        == [(5,)] * 3
    )


def test_heavily_duplicated_row_meets_budget(spark):
    docs = make_corpus(
        spark, [(None, "three short words", None, "a")] * 2000
    ).repartition(3)
    counts = Counter(
        row.taken
        for row in plan_mixture(
            docs, weights(spark, a=1.0), MixtureConfig(0.5)
        ).collect()
    )
    assert (
        2984 < sum(counts.elements()) <= 3000
        and counts[0] + counts[3] >= 1984
        and counts.total() == 2000
    )


def test_empty_input(spark, no_docs):
    assert rows(mix_documents(no_docs, weights(spark, a=1.0))) == []
