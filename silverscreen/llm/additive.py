"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. Boosting updates the
tables round-robin, each with a small step from a shallow tree fitted on that table's features only. Pairs are ranked
by how much of the main effects' residual is explained by one split on each of the two features (Lou et al., "Accurate
Intelligible Models with Pairwise Interactions", KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `damping` is added to each leaf's Hessian to shrink updates for sparse leaves."""

    cycles: int = 40
    learning_rate: float = 0.1
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    damping: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of features."""
        bins = [
            np.searchsorted(edges, features[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model, consisting of an intercept and additive lookup-table terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        logits = np.full(len(features), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(features))
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a classifier to weighted samples with 0/1 labels. With no samples, the model always predicts 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, ())
    weights = weights / weights.mean()
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    logits = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood in each cell."""
        probs = sigmoid(logits)
        derivatives = weights * (labels - probs), weights * probs * (1 - probs)
        return np.stack(
            [
                np.bincount(cells, d, term.table.size).reshape(term.table.shape)
                for d in derivatives
            ]
        )

    def boost(terms: list[Term], depth: int) -> None:
        term_cells = [(term, term.cells(features)) for term in terms]
        for term, cells in term_cells * config.cycles:
            step = config.learning_rate * _fit_tree(
                build_histograms(term, cells), depth, config.damping
            )
            term.table[...] += step
            logits[...] += step.take(cells)

    main_effects = _init_terms(features, 1, config.bins)
    boost(main_effects, depth=2)
    pairs = _init_terms(features, 2, config.pair_bins)
    pairs.sort(
        key=lambda term: -_compute_split_gains(
            build_histograms(term, term.cells(features)), config.damping
        ).max()
    )
    boost(pairs[: config.pairs], depth=1)
    return AdditiveModel(intercept, (*main_effects, *pairs[: config.pairs]))


def _init_terms(features: np.ndarray, order: int, n_bins: int) -> list[Term]:
    """Create a zero-initialised term for each combination of `order` non-constant features."""
    edges = {
        i: thresholds
        for i, column in enumerate(features.T)
        if len(thresholds := _compute_bin_edges(column, n_bins))
    }
    return [
        Term(
            indices,
            tuple(edges[i] for i in indices),
            np.zeros([len(edges[i]) + 1 for i in indices]),
        )
        for indices in combinations(edges, order)
    ]


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one edge per quantile of the distinct values, at its widest gap (the most likely class boundary)."""
    values = np.unique(column)
    gaps = np.diff(values)
    buckets = np.array_split(np.arange(len(gaps)), n_bins - 1)
    widest_indices = [
        bucket[gaps[bucket].argmax()] for bucket in buckets if len(bucket)
    ]
    return values[widest_indices] + gaps[widest_indices] / 2


def _fit_tree(histograms: np.ndarray, depth: int, damping: float) -> np.ndarray:
    """Fit a tree that splits each table axis once per level, and return the Newton step for each cell."""
    gradient, hessian = histograms
    steps = np.full(gradient.shape, gradient.sum() / (hessian.sum() + damping))
    if depth and min(gradient.shape) > 1:
        gains = _compute_split_gains(histograms, damping)
        best_splits = np.unravel_index(gains.argmax(), gains.shape)
        for leaf in product(
            *((slice(split + 1), slice(split + 1, None)) for split in best_splits)
        ):
            steps[leaf] = _fit_tree(histograms[:, *leaf], depth - 1, damping)
    return steps


def _compute_split_gains(histograms: np.ndarray, damping: float) -> np.ndarray:
    """Compute the log-likelihood gain for every combination of one split per axis."""
    leaves = [histograms]
    for axis in range(1, histograms.ndim):
        prefix_sums = [np.split(leaf.cumsum(axis), [-1], axis) for leaf in leaves]
        leaves = [
            child for left, total in prefix_sums for child in (left, total - left)
        ]
    return sum(gradient**2 / (hessian + damping) for gradient, hessian in leaves)
