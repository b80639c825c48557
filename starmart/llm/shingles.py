"""Texts as multisets of shingles: word n-grams with their occurrence counts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    split_words,
)

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, mapping `values` to deterministic pseudo-random 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class MultisetBatch(NamedTuple):
    """An ordered batch of `count` multisets.

    Multiset `owners[i]` contains the 64-bit element `elements[i]` with multiplicity `weights[i]`.
    """

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def as_sets(self) -> list[np.ndarray]:
        """Expand each multiset to one distinct token per occurrence, so set overlap equals multiset overlap."""
        occurrences = positions_in_segments(self.weights).astype(np.uint64)
        tokens = (
            np.repeat(self.elements, self.weights) + occurrences * HASH_STRIDE
        ).view(np.int64)
        sizes = np.bincount(self.owners, self.weights, self.count).astype(np.int64)
        return [tokens[start:end] for start, end in pairwise(lengths_to_offsets(sizes))]


def build_shingle_multisets(texts: pa.Array, width: int) -> MultisetBatch:
    """Hash and count each text's shingles of `width` words, after lowercasing and splitting on whitespace.

    A text with fewer than `width` words, including an empty one, yields a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()),
        np.uint64,
        len(words.distinct),
    )
    # Zero padding between texts completes short ones and stops shingles from crossing text boundaries.
    padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
    padded[np.arange(len(words.ids)) + width * offsets_to_segment_ids(words.bounds)] = (
        hashes[words.ids]
    )

    sizes = np.maximum(np.diff(words.bounds) - width + 1, 1)
    text_offsets = lengths_to_offsets(sizes)
    starts = np.repeat(
        words.bounds[:-1] + width * np.arange(len(texts)), sizes
    ) + positions_in_segments(sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = shingles * HASH_STRIDE + padded[starts + offset]
    shingles = mix64(shingles)

    for start, end in pairwise(text_offsets):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[text_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return MultisetBatch(
        len(texts),
        offsets_to_segment_ids(text_offsets)[run_starts[:-1]],
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def weighted_jaccard(left: MultisetBatch, right: MultisetBatch) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of multisets: sum of min weights / sum of max weights."""
    pairs = list(zip(left.as_sets(), right.as_sets()))
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return intersection_sizes / (
        np.array([len(a) + len(b) for a, b in pairs]) - intersection_sizes
    )
