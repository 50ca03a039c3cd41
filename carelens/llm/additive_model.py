"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. The
tables are trained by cyclic boosting: each is updated in turn with a shallow tree scaled by the learning rate.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.1
# L2 regularization on leaf values, which keeps trees from overfitting to a few mislabelled rows.
_L2_PENALTY = 10.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Model parameters: the intercept, each feature's bin edges, and lookup tables keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @property
    def is_constant(self) -> bool:
        """Whether every feature has a single bin, as when the training set was empty."""
        return not any(map(len, self.edges))

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        """Serialize the model to JSON for storage or inspection."""
        tables = [[term, table.tolist()] for term, table in self.tables.items()]
        edges = [row.tolist() for row in self.edges]
        return json.dumps(
            {"intercept": self.intercept, "edges": edges, "tables": tables}
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        """Deserialize a model from the output of `to_json`."""
        params = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in params["tables"]}
        return cls(
            params["intercept"], [np.array(row) for row in params["edges"]], tables
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, *, cycles: int = 30, pairs: int = 8
) -> AdditiveModel:
    """Fit a main effect per feature, then the `pairs` pairwise interactions that best explain the residuals.

    If the training set is empty, the model always predicts 0.5.
    """
    num_positives = float(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = AdditiveModel(
        intercept, [_compute_bin_edges(values) for values in features.T], {}
    )
    booster = _Booster(model, model.bins(features), labels)
    booster.boost([(feature,) for feature in range(features.shape[1])], cycles)
    ranked_pairs = sorted(
        combinations(range(features.shape[1]), 2),
        key=booster.interaction_strength,
        reverse=True,
    )
    booster.boost(ranked_pairs[:pairs], cycles)
    return model


class _Booster:
    """Updates a model's lookup tables with Newton steps on the logistic loss."""

    def __init__(
        self, model: AdditiveModel, bins: list[np.ndarray], labels: np.ndarray
    ) -> None:
        self._model = model
        self._bins = bins
        self._labels = labels
        self._move_to(np.full(len(labels), model.intercept))

    def boost(self, terms: list[Term], cycles: int) -> None:
        """Boost the terms round-robin, so that no single term absorbs signal it shares with others."""
        for term in terms * cycles:
            cell_indices, gradient, hessian = self._histograms(term)
            tree = (
                _fit_interval_tree(gradient, hessian)
                if len(term) == 1
                else _fit_quadrant_tree(gradient, hessian)
            )
            step = _LEARNING_RATE * tree
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._move_to(self._log_odds + step.ravel()[cell_indices])

    def interaction_strength(self, pair: Term) -> float:
        """Return the gain (loss reduction) from fitting one quadrant tree to this feature pair."""
        _, gradient, hessian = self._histograms(pair)
        return float((_fit_quadrant_tree(gradient, hessian) * gradient).sum())

    def _move_to(self, log_odds: np.ndarray) -> None:
        probs = _sigmoid(log_odds)
        self._log_odds, self._derivatives = log_odds, (
            self._labels - probs,
            probs * (1 - probs),
        )

    def _histograms(self, term: Term) -> tuple[np.ndarray, ...]:
        """Return each row's flat index into the term's table, and the negative gradient and Hessian sums per cell."""
        shape = tuple(len(self._model.edges[feature]) + 1 for feature in term)
        cell_indices = (
            self._bins[term[0]]
            if len(term) == 1
            else self._bins[term[0]] * shape[1] + self._bins[term[1]]
        )
        return cell_indices, *(
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in self._derivatives
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges, half at quantiles and half evenly spaced so that gaps between clusters are covered."""
    if len(values) == 0:
        return np.empty(0)
    fractions = np.linspace(0, 1, _BINS // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions, method="lower"),
        values.min() + fractions * np.ptp(values),
    )


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (hessian.sum() + _L2_PENALTY))
    cum_grad = np.cumsum(gradient)
    cum_hess = np.cumsum(hessian)
    gains = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
        cum_grad[-1] - cum_grad
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    # Splits across empty bins have equal gain; pick the middle one to maximize the margin.
    best_splits = np.flatnonzero(gains[:-1] == gains[:-1].max())
    split = best_splits[len(best_splits) // 2] + 1
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [
            _fit_interval_tree(gradient[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    grad_sums = _quadrant_sums(gradient)
    hess_sums = _quadrant_sums(hessian) + _L2_PENALTY
    split_row, split_col = np.unravel_index(
        (grad_sums**2 / hess_sums).sum(axis=(0, 1)).argmax(), gradient.shape
    )
    rows, cols = np.indices(gradient.shape)
    return (grad_sums / hess_sums)[
        (rows > split_row).astype(int),
        (cols > split_col).astype(int),
        split_row,
        split_col,
    ]


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the 2x2 quadrant sums for a split after each row and column."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    return np.array(
        [[top_left, top - top_left], [left - top_left, total - top - left + top_left]]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
