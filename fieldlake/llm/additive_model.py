"""A generalised additive model (GAM) with pairwise interactions, trained by cyclic boosting of shallow trees.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013. Each tree uses a single
feature or feature pair, so the ensemble collapses into one small lookup table per term. A row's log-odds is
the sum of one entry from each table, so the tables can be inspected to explain why a text was rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's weight, which shrinks leaves with few rows towards zero.
_LEAF_PRIOR = 5.0

# The column indices of a single feature or a feature pair.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters."""

    bins: int = 32
    rounds: int = 40
    pairs: int = 8
    pair_rounds: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges and per-term lookup tables of log-odds contributions."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row for each column of `features`."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T, strict=True)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges, half of each, so that trees can also split in sparse regions."""
    if not len(values):
        return np.zeros(0)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995])
    return np.unique([np.quantile(values, fractions), low + fractions * (high - low)])


def _find_best_splits(hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split along the last axis and its gain. `hist[0]` holds residuals and `hist[1]` weights.

    Bins below the split form the left leaf and the rest the right. A split after the last bin gives a single leaf.
    """
    left = np.cumsum(hist, axis=-1)
    gain = sum(
        side[0] ** 2 / (side[1] + _LEAF_PRIOR) for side in (left, left[..., -1:] - left)
    )
    return gain.argmax(axis=-1) + 1, gain.max(axis=-1)


def _fit_stump(hist: np.ndarray) -> np.ndarray:
    """Fit a decision stump and return the Newton step for each bin."""
    leaves = np.split(hist, [_find_best_splits(hist)[0]], axis=1)
    return np.concatenate(
        [
            np.full(leaf.shape[1], leaf[0].sum() / (leaf[1].sum() + _LEAF_PRIOR))
            for leaf in leaves
        ]
    )


def _fit_feature_tree(hist: np.ndarray) -> np.ndarray:
    """Fit a depth-2 tree to one feature's histogram and return it as a lookup table."""
    children = np.split(hist, [_find_best_splits(hist)[0]], axis=1)
    return np.concatenate([_fit_stump(child) for child in children if child.size])


def _fit_ordered_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best tree that splits on the first feature, then each child on the second."""
    left = np.cumsum(hist, axis=1)
    right = left[:, -1:] - left
    gain = _find_best_splits(left)[1] + _find_best_splits(right)[1]
    split_bin = gain.argmax()
    is_left = np.arange(hist.shape[1])[:, None] <= split_bin
    return gain[split_bin], np.where(
        is_left, _fit_stump(left[:, split_bin]), _fit_stump(right[:, split_bin])
    )


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    (gain, table), (swapped_gain, swapped_table) = _fit_ordered_pair_tree(
        hist
    ), _fit_ordered_pair_tree(hist.swapaxes(1, 2))
    return (gain, table) if gain >= swapped_gain else (swapped_gain, swapped_table.T)


class _Booster:
    """Trains a model in place and tracks its current log-odds on the training rows."""

    def __init__(
        self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray
    ) -> None:
        self._model = model
        self._bins = model.bins(features)
        self._labels = labels
        self._log_odds = np.full(len(labels), model.intercept)

    def sums(self, term: Term) -> np.ndarray:
        """Build histograms of the logistic-loss residuals and weights (Hessians) over a term's cells."""
        shape = [len(self._model.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([self._bins[feature] for feature in term], shape)
        probs = _sigmoid(self._log_odds)
        stats = self._labels - probs, probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )

    def cycle(self, terms: list[Term], rounds: int, learning_rate: float) -> None:
        """Boost the terms round-robin in small steps, so that effects are shared among correlated features."""
        for term in terms * rounds:
            hist = self.sums(term)
            step = learning_rate * (
                _fit_feature_tree(hist) if len(term) == 1 else _fit_pair_tree(hist)[1]
            )
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a main effect for every feature, then the pairwise interactions that best explain the residuals.

    Labels must be between 0 and 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values, params.bins) for values in features.T],
        intercept,
        {},
    )
    booster = _Booster(model, features, labels)
    columns = range(features.shape[1])
    booster.cycle(
        [(column,) for column in columns], params.rounds, params.learning_rate
    )
    ranked_pairs = sorted(
        combinations(columns, 2),
        key=lambda pair: -_fit_pair_tree(booster.sums(pair))[0],
    )
    booster.cycle(
        ranked_pairs[: params.pairs], params.pair_rounds, params.learning_rate
    )
    return model
