"""Filter documents by quality using two heuristic rules and a boosted-tree classifier over text statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.batches import map_texts
from starmart.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from starmart.llm.corpus import packed, unpack_rows
from starmart.llm.text_statistics import STATISTICS, compute_text_statistics

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
# The constraints stop the model from learning from noisy labels that more symbols or repetition improve quality.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_echoes", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
_COUNT_FIELDS = [pa.field(name, pa.int64()) for name in STATISTICS]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of `FEATURES` per document."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a document quality classifier on `labels` (`doc_id`, `quality` 0 or 1).

    Training uses the statistics of at most `max_examples` labelled documents, sampled by a hash of their ids. Null
    labels and labels without a matching document are ignored. For duplicate ids, the lowest label and the text
    with the fewest words are used. If either class is absent, the model scores every document 0.5.
    """
    deduped_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    matched_labels = deduped_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    counts = map_texts(
        lambda texts: _to_struct_array(compute_text_statistics(texts)),
        pa.struct(_COUNT_FIELDS),
        "text",
    )
    with_counts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("counts", counts)
    )
    examples = with_counts.groupBy("doc_id", "quality").agg(
        F.min("counts").alias("counts")
    )
    table = examples.select("doc_id", "quality", "counts.*").toArrow().sort_by("doc_id")
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    return fit_trees(
        features,
        table["quality"].to_numpy() > 0,
        [constraint for _, _, constraint in FEATURES],
        params,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add all `STATISTICS` and three quality columns to the documents, in one pass without a shuffle.

    - `quality_score`: the predicted probability that the document is high quality.
    - `base_failed`: whether it has too few words or too many repeated words. True for null and empty texts.
    - `kept`: whether it passes both rules and scores at least `min_score`.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        return _to_struct_array(
            counts
            | {"quality_score": model.probabilities(build_feature_matrix(counts))}
        )

    result_type = pa.struct([*_COUNT_FIELDS, pa.field("quality_score", pa.float64())])
    scored = packed(
        docs, map_texts(score_batch, result_type, "text").alias("judged")
    ).select("row", "judged.*")
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("quality_score") >= rules.min_score),
    }
    return unpack_rows(scored.withColumns(flags), *result_type.names, *flags)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents kept by `score_quality`, with their original columns."""
    return unpack_rows(score_quality(packed(docs, "text"), model, rules).where("kept"))


def _to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
