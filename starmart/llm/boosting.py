"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row goes to node `left`, or to `left + 1` if its feature exceeds `threshold`. Leaves point to themselves.
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("threshold", np.float64),
        ("left", np.int32),
        ("value", np.float64),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is the L2 penalty, which shrinks leaves with a small Hessian sum."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    min_leaf_rows: int = 3
    ridge: float = 1.0
    bins: int = 256


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in one `NODE_DTYPE` array, with root indices in `roots`. An empty ensemble predicts 0.5."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is level-wise, vectorized over rows and trees."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.nodes["feature"][node_ids], axis=1
            )
            node_ids = self.nodes["left"][node_ids] + (
                feature_values > self.nodes["threshold"][node_ids]
            )
        return _sigmoid(self.nodes["value"][node_ids].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the log loss. No trees are grown unless both classes are present.

    `directions` sets each feature's monotonic constraint: 1 for non-decreasing probability, -1 for non-increasing
    and 0 for unconstrained. Ties between splits are broken by lowest feature index, then lowest threshold.
    """
    nodes, roots = [], []
    if labels.any() and not labels.all():
        grower = _TreeGrower(features, np.asarray(directions), settings)
        roots = [grower.add_tree(labels) for _ in range(settings.trees)]
        nodes = grower.nodes
    return BoostedTrees(
        np.array(nodes, NODE_DTYPE), np.array(roots, np.int32), settings.depth
    )


class _TreeGrower:
    """Grows trees on quantile histograms.

    When splitting on a constrained feature, the child values must satisfy the constraint, and their midpoint
    then bounds every descendant leaf. This makes each tree, and therefore the ensemble, monotonic.
    """

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingParams
    ):
        self.features = features
        self.directions = directions
        self.settings = settings
        bin_edges = np.quantile(
            features, np.arange(1, settings.bins) / settings.bins, axis=0
        )
        self.binned = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges.T, features.T)
            ]
        )
        self.margins = np.zeros(len(features))
        self.nodes = []

    def add_tree(self, labels: np.ndarray) -> int:
        predicted = _sigmoid(self.margins)
        grad_stats = np.array(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(labels))]
        )
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(
            root,
            np.arange(len(labels)),
            grad_stats,
            (-np.inf, np.inf),
            self.settings.depth,
        )
        return root

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        bounds: tuple,
        remaining_depth: int,
    ) -> None:
        """Grow the subtree at `node`. `grad_stats` holds each row's negative gradient, Hessian and a count of 1."""
        split = self._best_split(rows, grad_stats, bounds) if remaining_depth else None
        if split is None:
            value = (
                self.settings.learning_rate
                * self._leaf(grad_stats.sum(axis=1), bounds)[0]
            )
            self.nodes[node] = (0, np.inf, node, value)
            self.margins[rows] += value
            return

        feature, split_bin, midpoint = split
        goes_left = self.binned[feature, rows] <= split_bin
        values = self.features[rows, feature]
        left = len(self.nodes)
        self.nodes[node] = (
            feature,
            (values[goes_left].max() + values[~goes_left].min()) / 2,
            left,
            0.0,
        )
        self.nodes += [None, None]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        split_bounds = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
            self.directions[feature]
        ]
        for child, mask, child_bounds in zip(
            (left, left + 1), (goes_left, ~goes_left), split_bounds
        ):
            self._grow(
                child,
                rows[mask],
                grad_stats[:, mask],
                child_bounds,
                remaining_depth - 1,
            )

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        binned = self.binned[:, rows]
        histograms = [
            [np.bincount(bins, stat, self.settings.bins) for bins in binned]
            for stat in grad_stats
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._leaf(grad_stats.sum(axis=1), bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _leaf(self, totals: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its loss reduction, given summed gradient statistics."""
        gradient = totals[0]
        hessian = totals[1] + self.settings.ridge
        value = np.clip(gradient / hessian, *bounds)
        return value, gradient * value - hessian * value**2 / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
