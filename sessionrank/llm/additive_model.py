"""A generalised additive model with pairwise interactions, trained with cyclic boosting.

A row's log-odds are an intercept plus one lookup table entry per feature and per selected feature pair.
Training cycles through the terms, adding a shallow tree over each term's bins scaled by a small learning rate,
so that effects are spread across correlated features and each table can be interpreted independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic boosting.

    Attributes:
        rounds: Maximum number of boosting rounds over the terms. Stops early once no tree has sufficient gain.
        learning_rate: Shrinkage factor applied to each tree.
        bins, pair_bins: Number of quantile bins per feature for main effects and interactions, respectively.
        pairs: Number of pairwise interactions added after the main effects.
        min_gain: Minimum deviance reduction required for a split.
        penalty: Ridge penalty on leaf values.
    """

    rounds: int = 60
    learning_rate: float = 0.1
    bins: int = 256
    pair_bins: int = 16
    pairs: int = 6
    min_gain: float = 3.0
    penalty: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, matrix[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive lookup table terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        logits = np.full(len(matrix), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(matrix)]
        return _sigmoid(logits)

    def to_document(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return {"intercept": self.intercept, "terms": terms}

    @classmethod
    def from_document(cls, document: dict) -> "AdditiveModel":
        raw_terms = document["terms"]
        terms = [
            Term(tuple(cols), tuple(map(np.array, edges)), np.array(table))
            for cols, edges, table in raw_terms
        ]
        return cls(document["intercept"], tuple(terms))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: at quantiles, and in the widest gaps to isolate rare values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    lower_indices = np.unique(
        np.minimum(np.concatenate([quantile_indices, gap_indices]), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _Booster:
    """Training state. Trees are fitted on histograms of stacked per-cell gradient and hessian sums."""

    def __init__(self, matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig):
        self.matrix = matrix
        self.labels = labels
        self.config = config
        self.intercept = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        self.logits = np.full(len(labels), self.intercept)

    def sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        predicted = _sigmoid(self.logits)
        weights = (self.labels - predicted, predicted * (1 - predicted))
        return np.stack(
            [
                np.bincount(cells, weight, term.table.size).reshape(term.table.shape)
                for weight in weights
            ]
        )

    def cycle(
        self, terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray | None]
    ) -> None:
        cells_by_term = [term.cells(self.matrix) for term in terms]
        for _ in range(self.config.rounds):
            updated = False
            for term, cells in zip(terms, cells_by_term):
                if (tree := fit_tree(self.sums(term, cells))) is not None:
                    term.table[...] += self.config.learning_rate * tree
                    self.logits += self.config.learning_rate * tree.ravel()[cells]
                    updated = True
            if not updated:
                return

    def single_tree(self, histogram: np.ndarray, depth: int = 2) -> np.ndarray | None:
        """Fit a tree up to ``depth`` and return each bin's leaf value, or ``None`` if no split has sufficient gain."""
        left = np.cumsum(histogram, axis=1)[:, :-1]
        total = histogram.sum(axis=1, keepdims=True)
        gains = self._worth(left) + self._worth(total - left) - self._worth(total)
        if not depth or gains.max(initial=0) < self.config.min_gain:
            return None
        children = np.split(histogram, [gains.argmax() + 1], axis=1)
        return np.concatenate([self._subtree(child, depth - 1) for child in children])

    def pair_tree(self, histogram: np.ndarray) -> np.ndarray | None:
        """Fit the best tree that splits once on each of the two features, and return each cell's leaf value."""
        gains = self.quadrant_gains(histogram)
        if gains.max(initial=0) < 3 * self.config.min_gain:
            return None
        row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
        halves = np.split(histogram, [row], axis=1)
        return np.block(
            [
                [self._leaf(quadrant) for quadrant in np.split(half, [column], axis=2)]
                for half in halves
            ]
        )

    def quadrant_gains(self, histogram: np.ndarray) -> np.ndarray:
        """Compute the gain from splitting a feature pair's table into quadrants at each candidate split point."""
        cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
        top_left = cumulative[:, :-1, :-1]
        top = cumulative[:, :-1, -1:]
        left = cumulative[:, -1:, :-1]
        total = cumulative[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        return sum(map(self._worth, quadrants)) - self._worth(total)

    def _worth(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[0] ** 2 / (histogram[1] + self.config.penalty)

    def _leaf(self, histogram: np.ndarray) -> np.ndarray:
        return np.full(
            histogram.shape[1:],
            histogram[0].sum() / (histogram[1].sum() + self.config.penalty),
        )

    def _subtree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        tree = self.single_tree(histogram, depth)
        return self._leaf(histogram) if tree is None else tree


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a feature matrix and labels between 0 and 1. With no training rows, it always predicts 0.5."""
    booster = _Booster(matrix, labels, config)
    features = range(matrix.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(col, n) for col in matrix.T]
        for n in (config.bins, config.pair_bins)
    )
    main_terms = [Term.blank((feature,), main_edges) for feature in features]
    booster.cycle(main_terms, booster.single_tree)

    def score_interaction(term: Term) -> float:
        return booster.quadrant_gains(booster.sums(term, term.cells(matrix))).max(
            initial=0
        )

    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    pair_terms = sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]
    booster.cycle(pair_terms, booster.pair_tree)
    return AdditiveModel(
        booster.intercept,
        tuple(term for term in main_terms + pair_terms if term.table.any()),
    )
