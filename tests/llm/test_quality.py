import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.llm import queries
from starmart.llm.boosting import BoostingParams, fit_trees
from starmart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from starmart.llm.text_statistics import compute_text_statistics
from starmart.sources.tables import read_table
from tests.support import assert_same_rows, get_final_plan, rows


@pytest.fixture(scope="module")
def noisy_examples():
    """Generate three features and noisy binary labels.

    The positive rate increases with the first feature (except for a local dip), decreases with
    the second, and peaks at the midpoint of the third.
    """
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    margin = (
        4 * x[:, 0]
        - 3 * (abs(x[:, 0] - 0.6) < 0.05)
        - 4 * x[:, 1]
        + 8 * (0.25 - abs(x[:, 2] - 0.5))
    )
    return x, margin + rng.normal(0, 0.5, len(x)) > 0


def sweep_feature(model, x, feature):
    """Sweep one feature from 0 to 1 for the first 50 rows and return the change in probability at each step."""
    curves = [
        model.probabilities(np.where(np.arange(3) == feature, value, x[:50]))
        for value in np.linspace(0, 1, 60)
    ]
    return np.diff(curves, axis=0)


def test_monotonic_constraints_hold_on_non_monotonic_data(noisy_examples):
    x, y = noisy_examples
    unconstrained, constrained = (
        fit_trees(x[:2000], y[:2000], constraints, BoostingParams(trees=25))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert sweep_feature(unconstrained, x, 0).min() < -0.05
    assert (
        sweep_feature(constrained, x, 0).min() >= -1e-12
        and sweep_feature(constrained, x, 1).max() <= 1e-12
    )
    assert np.mean((constrained.probabilities(x[2000:]) > 0.5) == y[2000:]) > 0.85


def test_vectorized_scoring_matches_recursive_traversal(noisy_examples):
    x, y = noisy_examples
    model = fit_trees(x, y, [1, -1, 0], BoostingParams(trees=5))

    def get_leaf_value(row, node_idx):
        feature, threshold, left, value = model.nodes[node_idx]
        return (
            value
            if left == node_idx
            else get_leaf_value(row, left + (row[feature] > threshold))
        )

    margins = np.array(
        [sum(get_leaf_value(row, root) for root in model.roots) for row in x[:100]]
    )
    assert model.probabilities(x[:100]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_repetition_counts_do_not_cross_document_boundaries():
    counts = compute_text_statistics(
        pa.array(["a b c", "a b c", "", "a a a a", "a", "a b c x a b c\né É\n\né É"])
    )
    assert counts["n_repeat_words"].tolist() == [0, 0, 0, 4, 0, 6]
    assert counts["n_echoes"].tolist() == [0, 0, 0, 3, 0, 0]
    assert counts["n_distinct_words"].tolist() == [3, 3, 0, 1, 1, 6]
    assert (
        counts["n_lines"][-1],
        counts["n_dup_lines"][-1],
        counts["word_chars"][-1],
    ) == (3, 1, 11)


def test_statistics_match_sql(spark, mixed_folder, medium_folder, answer_of):
    read_table(spark, medium_folder, "labels").write.parquet(
        f"{mixed_folder}/labels.parquet"
    )
    result = queries.quality_verdicts(spark, mixed_folder).collect()
    assert_same_rows([tuple(row)[:7] for row in result], answer_of("text_statistics"))
    assert all(
        row.kept == (not row.base_failed and row.quality_score >= 0.5) for row in result
    )


def test_held_out_accuracy(spark, medium_folder, documents):
    labels = read_table(spark, medium_folder, "labels")
    scored_df = score_quality(
        documents, fit_quality_model(documents, labels.where("doc_id % 3 != 0"))
    )
    assert "Exchange" not in get_final_plan(scored_df)
    held_out = rows(
        scored_df.where("doc_id % 3 = 0 AND NOT base_failed")
        .join(labels, "doc_id")
        .select("kept", "quality")
    )
    assert (
        np.mean([kept for kept, is_high_quality in held_out if is_high_quality]) >= 0.98
    )
    assert (
        np.mean([kept for kept, is_high_quality in held_out if not is_high_quality])
        <= 0.1
    )


@pytest.mark.parametrize("verdicts", [[], [(6, 1), (7, None), (None, 0), (99, 0)]])
def test_falls_back_to_rules_without_both_label_classes(spark, odd_docs, verdicts):
    model = fit_quality_model(
        odd_docs, spark.createDataFrame(verdicts, "doc_id long, quality int")
    )
    docs = odd_docs.withColumn("kept", lit("mine"))
    assert_same_rows(
        drop_low_quality(docs, model),
        docs.where("doc_id IN (6, 7, -10) OR doc_id IS NULL"),
    )


def test_edge_case_labels_sample_limit_and_empty_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 0), (2, 0), (6, 1), (6, 1), (7, 1), (11, 0)], "doc_id long, quality int"
    )
    assert len(fit_quality_model(odd_docs, labels).roots) > 0
    assert len(fit_quality_model(odd_docs, labels, max_examples=1).roots) == 0
    assert rows(score_quality(no_docs, fit_quality_model(no_docs, labels))) == []
