import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starmart.llm import language_id, queries
from starmart.llm.language_id import fit_language_model, identify_languages
from starmart.llm.lattice import Lattice, PieceTrie, score_words
from starmart.llm.vocabularies import vocabulary_path
from tests.llm.made_up import make_corpus
from tests.support import assert_same_rows, get_final_plan, rows

VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
TRIE = PieceTrie([b" a", b"ab", b"ba", b"aba", b" abab", b"bbb"])
WORDS = [b"abab", b"a", b"bbbba", b"c", b"abababa"]


def segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(text[len(piece) :])
    ]


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    expected = [
        np.log(
            sum(probabilities[path].prod(axis=0) for path in segmentations(b" " + word))
        )
        for word in WORDS
    ]
    assert score_words(
        TRIE, TRIE.scaled(probabilities), pa.array(WORDS)
    ) == pytest.approx(np.array(expected))


def test_expected_counts_average_over_all_segmentations(probabilities):
    frequencies = np.arange(1, 6)
    expected = np.zeros(len(TRIE.pieces))
    for word, frequency in zip(WORDS, frequencies):
        paths = segmentations(b" " + word)
        path_probs = np.array([probabilities[path, 0].prod() for path in paths])
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected, path, frequency * posterior)
    weights = TRIE.scaled(probabilities)[:, 0]
    assert Lattice(TRIE, pa.array(WORDS)).expected_counts(
        weights, frequencies
    ) == pytest.approx(expected)


def test_long_words_are_segmented_in_full(probabilities):
    words = [
        b"c" * prefix_len + b"ababa" + "漢字".encode() * 9
        for prefix_len in range(40, 50)
    ]
    scores, counts = [], np.zeros(len(TRIE.pieces))
    for word in words:
        paths = segmentations(b" " + word)
        log_probs = np.array(
            [np.log(probabilities[path]).sum(axis=0) for path in paths]
        )
        scores.append(np.logaddexp.reduce(log_probs))
        for path, posterior in zip(paths, np.exp(log_probs - scores[-1])[:, 0]):
            np.add.at(counts, path, posterior)
    weights = TRIE.scaled(probabilities)
    assert score_words(TRIE, weights, pa.array(words)) == pytest.approx(
        np.array(scores)
    )
    assert Lattice(TRIE, pa.array(words)).expected_counts(
        weights[:, 0], np.ones(len(words))
    ) == pytest.approx(counts)


def test_long_low_probability_word_is_scored_without_underflow():
    weights = TRIE.scaled(np.full((len(TRIE.pieces), 1), 1e-8))
    score = score_words(TRIE, weights, pa.array([b"z" * 47_000]))
    assert score.item() == pytest.approx((1 + 47_000) * math.log(1e-8))


def test_held_out_accuracy_without_label_leakage(spark, documents, tmp_path):
    labels = dict(rows(documents["doc_id", "lang"]))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_df = documents.withColumn(
        "lang", when(col("doc_id").isin(held_out), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result if row.held_out} == set(held_out) and len(
        result
    ) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.98
    )
    assert all(row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in result)


def test_edge_case_rows(spark, odd_docs):
    model = fit_language_model(odd_docs, vocabulary_path(VOCAB_FILE), passes=1)
    assert model.languages == ["de", "en", "fr"]
    predictions_df = identify_languages(odd_docs, model)
    result = rows(predictions_df)
    assert_same_rows([row[:-2] for row in result], odd_docs)
    assert {row[0] for row in result if row[-2:] == ("und", 0.0)} == {1, 2, 3}
    assert {row[-2] for row in result if row[0] == 5} == {"de"} and all(
        0 <= row[-1] <= 1 for row in result
    )
    assert "Exchange" not in get_final_plan(predictions_df)
    assert (
        identify_languages(make_corpus(spark, ["12 … € 😀"]), model).first().lang_pred
        == "und"
    )


def test_tie_breaking_and_language_limit(spark, monkeypatch):
    docs = make_corpus(spark, [(0, "same words", "yy"), (1, "same words", "xx")])
    model = fit_language_model(docs, vocabulary_path(VOCAB_FILE), passes=1)
    assert_same_rows(
        identify_languages(docs, model)["lang_pred", "lang_score"], [("xx", 0.5)] * 2
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        fit_language_model(docs, vocabulary_path(VOCAB_FILE))


def test_empty_training_set(spark, no_docs):
    model = fit_language_model(no_docs, vocabulary_path(VOCAB_FILE))
    assert rows(identify_languages(no_docs, model)) == []
    assert (
        identify_languages(make_corpus(spark, ["words"]), model).first().lang_pred
        == "und"
    )
