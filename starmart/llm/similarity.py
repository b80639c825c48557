"""Similarity settings and column expressions for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmart.llm.bag_minhash import compute_band_keys, compute_signatures
from starmart.llm.batches import lengths_to_offsets, map_texts
from starmart.llm.shingles import build_shingle_multisets, weighted_jaccard

PARITY_WORDS = 16
_INT64_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts are near duplicates if their shingles' weighted Jaccard is at least `threshold`.

    With the default bands, the probability that a pair shares no bucket is about 3 in a million at the threshold,
    and below 1 in a hundred million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_length) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def buckets(self, text_column: str) -> Column:
        """Return the LSH bucket key for each band of the text's MinHash signature."""

        def compute(texts: pa.Array) -> pa.Array:
            signatures = compute_signatures(
                build_shingle_multisets(texts, self.shingle_words),
                self.bands * self.band_length,
                self.seed,
            )
            return _to_list_array(list(compute_band_keys(signatures, self.bands)))

        return map_texts(compute, _INT64_LIST_TYPE, text_column)

    def tokens(self, text_column: str) -> Column:
        """Return the text's shingle multiset as one distinct token per occurrence."""
        return map_texts(
            lambda texts: _to_list_array(
                build_shingle_multisets(texts, self.shingle_words).as_sets()
            ),
            _INT64_LIST_TYPE,
            text_column,
        )

    def parities(self, text_column: str) -> Column:
        """Return a parity bitmap of `PARITY_WORDS` 64-bit words, in which each of the text's `tokens` flips one bit.

        Shared tokens cancel out, so the Hamming distance of two bitmaps is a lower bound on how many tokens differ.
        """

        def build_bitmap(tokens: np.ndarray) -> np.ndarray:
            flip_counts = np.bincount(
                tokens % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
            )
            return np.packbits(flip_counts % 2).view(np.int64)

        def compute(texts: pa.Array) -> pa.Array:
            return _to_list_array(
                [
                    build_bitmap(tokens)
                    for tokens in build_shingle_multisets(
                        texts, self.shingle_words
                    ).as_sets()
                ]
            )

        return map_texts(compute, _INT64_LIST_TYPE, text_column)

    def between(self, left_column: str, right_column: str) -> Column:
        """Return the exact weighted Jaccard similarity of two text columns."""

        def compute(*batches: pa.Array) -> pa.Array:
            return pa.array(
                weighted_jaccard(
                    *(
                        build_shingle_multisets(texts, self.shingle_words)
                        for texts in batches
                    )
                )
            )

        return map_texts(compute, pa.float64(), left_column, right_column)


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *rows])
    )
