"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own probability for each piece. The likelihood of a text is the sum over all of its
segmentations, computed with the forward algorithm. Pieces do not span words, so the sum factors into a product over
words: training processes each distinct word once per pass, and scoring once per batch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.llm.batches import (
    SPACE,
    TokenizedTexts,
    map_texts,
    offsets_to_segment_ids,
    split_words,
    valid_text,
)
from starmart.llm.corpus import packed, unpack_rows
from starmart.llm.lattice import Lattice, PieceTrie, score_words
from starmart.llm.shared import SharedBroadcast
from starmart.llm.vocabularies import parse_ranks
from starmart.scratch import materialize

UNDETERMINED = "und"
# The model stores one value per piece and language, so this bounds the data collected and broadcast.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass spread uniformly, so that no piece has zero probability.
SMOOTHING = 0.01

_HAS_LETTER = r"\p{L}"
# ASCII digits, punctuation and whitespace separate words.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})
_SLICE_BYTES = 8 << 20


@dataclass
class LanguageModel:
    """Per-language unigram model. `probabilities` has one row per piece of `trie` and one column per language."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @cached_property
    def weights(self) -> np.ndarray:
        return self.trie.scaled(self.probabilities)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        words = _split_alphabetic_words(texts)
        text_ids = offsets_to_segment_ids(words.bounds)
        word_scores = score_words(self.trie, self.weights, words.distinct)
        log_probs = np.column_stack(
            [
                np.bincount(text_ids, column.take(words.ids), len(texts))
                for column in word_scores.T
            ]
        )
        log_probs = log_probs + np.log(self.priors)
        relative_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        return relative_probs / relative_probs.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, passes: int = 3
) -> LanguageModel:
    """Fit piece probabilities to the `text` and `lang` of all documents using expectation maximisation.

    `vocabulary_path` points to a `.tiktoken` file; the vocabulary stays fixed. Rows with a null `lang` or no letters
    are ignored, and duplicate rows count once per occurrence. Raises `ValueError` if `MAX_LANGUAGES` is exceeded.
    """
    examples = docs.where(col("lang").isNotNull() & col("text").rlike(_HAS_LETTER))
    examples = examples.select(col("lang").cast("string"), valid_text().alias("text"))
    word_counts = examples.mapInArrow(
        _count_words, "lang string, word binary, count long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    word_counts = materialize(word_counts.sortWithinPartitions("lang"))

    language_rows = (
        word_counts.where(col("word").isNull())
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents have more than {MAX_LANGUAGES} values of lang."
        )
    languages = [row["lang"] for row in language_rows]
    doc_counts = np.array([row["count"] for row in language_rows])
    trie = PieceTrie(parse_ranks(Path(vocabulary_path).read_bytes()))
    uniform = np.full((len(trie.pieces), len(languages)), 1 / len(trie.pieces))

    model = LanguageModel(trie, languages, doc_counts / doc_counts.sum(), uniform)
    for _ in range(passes if languages else 0):
        piece_counts = _compute_expected_counts(
            word_counts.where(col("word").isNotNull()), model
        )
        probabilities = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + SMOOTHING * uniform
        model = LanguageModel(trie, languages, model.priors, probabilities)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language given only the text, and `lang_score`, its posterior probability.

    Texts that are null or have no letters get `UNDETERMINED` with score 0, as do all texts if the model has no
    languages. Ties are broken by language sort order. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    broadcast_model = SharedBroadcast(docs.sparkSession, model)
    languages = pa.array(model.languages)

    def predict(texts: pa.Array) -> pa.Array:
        posteriors = broadcast_model.value.posteriors(texts)
        columns = [
            languages.take(posteriors.argmax(axis=1)),
            pa.array(posteriors.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, _PREDICTION_TYPE.names)

    prediction = map_texts(
        predict,
        _PREDICTION_TYPE,
        "text",
        slice_bytes=_SLICE_BYTES // (1 + len(languages) // 32),
    )
    rows = packed(
        docs,
        prediction.alias("prediction"),
        col("text").rlike(_HAS_LETTER).alias("has_letter"),
    )
    output_columns = {
        "lang_pred": when(col("has_letter"), col("prediction.language")).otherwise(
            UNDETERMINED
        ),
        "lang_score": when(col("has_letter"), col("prediction.score")).otherwise(0.0),
    }
    return unpack_rows(rows.withColumns(output_columns), *output_columns)


def _split_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), _LETTER_BYTES)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per language and batch. The row with a null word holds the document count."""
    for language, batch in _split_by_language(batches):
        words = _split_alphabetic_words(batch["text"])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(words.distinct) + 1),
                "word": pa.concat_arrays(
                    [words.distinct.cast(pa.binary()), pa.nulls(1, pa.binary())]
                ),
                "count": np.append(np.bincount(words.ids), len(batch)),
            }
        )


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run one distributed E-step and return the expected count of each piece in each language."""
    broadcast_model = SharedBroadcast(word_counts.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        totals = defaultdict(float)
        for language, batch in _split_by_language(batches):
            lang_index = local_model.languages.index(language)
            weights = np.ascontiguousarray(local_model.weights[:, lang_index])
            totals[lang_index] += Lattice(
                local_model.trie, batch["word"]
            ).expected_counts(weights, batch["count"].to_numpy())
        for lang_index, piece_counts in totals.items():
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), lang_index),
                    "uses": piece_counts[piece_ids],
                }
            )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "piece long, language long, uses double"
    )
    aggregated = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(model.probabilities.shape)
    counts[aggregated["piece"].to_numpy(), aggregated["language"].to_numpy()] = (
        aggregated["uses"].to_numpy()
    )
    return counts
