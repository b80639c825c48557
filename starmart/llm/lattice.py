"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starmart.llm.batches import SPACE, to_byte_buffer, positions_in_segments

_WORDS_PER_LATTICE = 1 << 14


class PieceTrie:
    """A trie over a vocabulary of byte strings. All single bytes are added so that any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def descend(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte label, or 0 if there is none. The root is also 0."""
        return self._edges.get_indexer(nodes * 256 + labels) + 1

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert piece probabilities (one column per model) to log space to avoid underflow on long words."""
        return np.log(probabilities)


class Lattice:
    """A segmentation lattice of all piece occurrences in a batch of words, each prefixed with a space.

    A node is a word prefix, and an arc is a piece that extends one prefix to a longer one. Nodes are numbered by
    length and arcs by target, so that one step processes the same position in all words. Nodes of length `n` start
    at `_levels[n]`, and a node's incoming arcs start at `_first_arcs[node]`.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        padded_lengths = lengths + (lengths > 0)
        nodes_per_level = np.bincount(padded_lengths, minlength=1)[::-1].cumsum()[::-1]
        self._levels = np.append(0, nodes_per_level.cumsum())
        # Rank by descending length, so that the words long enough to reach a position always come first.
        ranks = np.argsort(np.argsort(-padded_lengths, kind="stable"))
        self._whole_words = self._levels[padded_lengths] + ranks

        text = np.insert(
            data[offsets[0] : offsets[-1]],
            offsets[:-1][lengths > 0] - offsets[0],
            SPACE,
        )
        positions = positions_in_segments(padded_lengths)
        word_ranks = np.repeat(ranks, padded_lengths)
        source_nodes = self._levels[positions] + word_ranks
        target_nodes = self._levels[positions + 1] + word_ranks
        occurrences = list(
            self._occurrences(trie, text, np.append(positions > 0, False))
        )
        n_arcs = np.zeros(self._levels[-1], np.int64)
        for _, end_positions, _ in occurrences:
            n_arcs[target_nodes[end_positions]] += 1
        self._first_arcs = np.append(0, n_arcs.cumsum())
        self._sources, self._pieces = np.empty((2, self._first_arcs[-1]), np.int64)
        next_arc = self._first_arcs[target_nodes]
        for length, end_positions, piece_ids in occurrences:
            arcs = next_arc[end_positions]
            self._sources[arcs], self._pieces[arcs], next_arc[end_positions] = (
                source_nodes[end_positions - length + 1],
                piece_ids,
                arcs + 1,
            )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all segmentations, for each word and model."""
        return self._forward(weights)[self._whole_words]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations under one model (forward-backward)."""
        forward = self._forward(weights)
        targets = np.repeat(np.arange(len(forward)), np.diff(self._first_arcs))
        arc_counts = np.exp(
            forward[self._sources] + weights[self._pieces] - forward[targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._whole_words] = word_counts
        for end, start in pairwise(self._first_arcs[self._levels[:0:-1]]):
            arc_counts[start:end] *= node_counts[targets[start:end]]
            np.add.at(node_counts, self._sources[start:end], arc_counts[start:end])
        return np.bincount(self._pieces, arc_counts, len(weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all segmentations of each node's prefix."""
        weights = np.ascontiguousarray(weights)
        forward = np.zeros((self._levels[-1], *weights.shape[1:]))
        for start, end in pairwise(self._levels[1:]):
            arcs = slice(self._first_arcs[start], self._first_arcs[end])
            path_scores = forward.take(self._sources[arcs], axis=0) + weights.take(
                self._pieces[arcs], axis=0
            )
            forward[start:end] = np.logaddexp.reduceat(
                path_scores, self._first_arcs[start:end] - arcs.start
            )
        return forward

    @staticmethod
    def _occurrences(
        trie: PieceTrie, text: np.ndarray, continues_word: np.ndarray
    ) -> Iterator[tuple]:
        """Yield piece matches in `text` as (length, last byte positions, piece ids). Matches never span words."""
        length = 1
        end_positions = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        while len(end_positions):
            nodes = trie.descend(nodes, text[end_positions])
            piece_ids = trie.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, end_positions[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & continues_word[end_positions + 1])
            length = length + 1
            end_positions = end_positions[active] + 1
            nodes = nodes[active]


def score_words(trie: PieceTrie, weights: np.ndarray, words: pa.Array) -> np.ndarray:
    """Compute `Lattice.log_likelihoods` for any number of words, in chunks that bound the lattice size."""
    chunks = (
        words[start : start + _WORDS_PER_LATTICE]
        for start in range(0, len(words), _WORDS_PER_LATTICE)
    )
    scores = [Lattice(trie, chunk).log_likelihoods(weights) for chunk in chunks]
    return np.concatenate([np.empty((0, weights.shape[1])), *scores])
