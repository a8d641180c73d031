"""Logistic generalised additive model with lookup tables for main effects and a few feature pairs.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostingConfig:
    """Cyclic boosting hyperparameters. Each cycle adds one shallow tree to every term in turn."""

    bins: int = 32
    cycles: int = 60
    n_pairs: int = 4
    pair_cycles: int = 20
    depth: int = 2
    learning_rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and a log-odds lookup table per term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities for a matrix of shape ``(n_features, n_samples)``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(features.shape[1], self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _logistic(log_odds)

    def score(self, *features: Column) -> Column:
        """Apply ``probabilities`` to the feature columns using an Arrow UDF."""

        @F.arrow_udf("double")
        def probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(np.stack([column.to_numpy() for column in columns]))
            )

        return probability(*features)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Boost the main effects, then select and boost the pairs that best explain the residuals.

    ``features`` has shape ``(n_features, n_samples)``. With no samples, every probability is 0.5.
    """
    edges = [_bin_edges(values, config.bins) for values in features]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    tables: dict[tuple[int, ...], np.ndarray] = {}

    def build_histogram(term: tuple[int, ...]) -> np.ndarray:
        """Sum the log-likelihood gradient and negative Hessian in each cell of a term's table."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        predicted = _logistic(log_odds)
        grad_hess = (labels - predicted, predicted * (1 - predicted))
        return np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in grad_hess]
        )

    def boost(terms: list[tuple[int, ...]], cycles: int) -> None:
        for term in terms * cycles:
            step = config.learning_rate * _fit_tree(
                build_histogram(term), config.depth, config.ridge
            )
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[list(term)])]

    def interaction_gain(pair: tuple[int, int]) -> float:
        return _quadrant_gains(build_histogram(pair), config.ridge).max()

    boost([(feature,) for feature in range(len(features))], config.cycles)
    pairs = sorted(
        combinations(range(len(features)), 2), key=interaction_gain, reverse=True
    )
    boost(pairs[: config.n_pairs], config.pair_cycles)
    return AdditiveModel(intercept, edges, tables)


def _fit_tree(hist: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Fit a regression tree to a histogram and return the Newton step for each cell."""
    if depth and (split := _find_best_split(hist, depth, ridge)):
        axis, split_index = split
        children = np.split(hist, [split_index], axis + 1)
        return np.concatenate(
            [_fit_tree(child, depth - 1, ridge) for child in children], axis
        )
    return np.full(hist.shape[1:], hist[0].sum() / (hist[1].sum() + ridge))


def _find_best_split(
    hist: np.ndarray, depth: int, ridge: float
) -> tuple[int, int] | None:
    """Return the axis and index of the best split, or ``None`` if no split is possible.

    Feature pairs look one split ahead, because a single split cannot reveal an interaction.
    """
    if hist.ndim == 3 and depth > 1 and hist.shape[1] > 1:
        return 0, int(_quadrant_gains(hist, ridge)[:-1].max(axis=1).argmax()) + 1
    candidates = []
    for axis, n_bins in enumerate(hist.shape[1:]):
        left = (
            np.moveaxis(hist, axis + 1, 1)
            .reshape(2, n_bins, -1)
            .sum(axis=2)
            .cumsum(axis=1)
        )
        gains = (_leaf_gain(left, ridge) + _leaf_gain(left[:, -1:] - left, ridge))[:-1]
        if gains.size:
            candidates.append((gains.max(), axis, int(gains.argmax()) + 1))
    return max(candidates)[1:] if candidates else None


def _quadrant_gains(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the gain of splitting both features just after each cell of a pair's histogram."""
    left_both = hist.cumsum(axis=1).cumsum(axis=2)
    left_x = left_both[:, :, -1:]
    left_y = left_both[:, -1:, :]
    total = left_both[:, -1:, -1:]
    quadrants = (
        left_both,
        left_x - left_both,
        left_y - left_both,
        total - left_x - left_y + left_both,
    )
    return sum(_leaf_gain(quadrant, ridge) for quadrant in quadrants)


def _leaf_gain(grad_hess: np.ndarray, ridge: float) -> np.ndarray:
    return grad_hess[0] ** 2 / (grad_hess[1] + ridge)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges midway between distinct values, after each quantile and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins * 3 // 4, endpoint=False))
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    edge_indices = np.union1d(
        distinct[:-1].searchsorted(quantiles, "right") - 1, widest_gaps
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [bin_edges.searchsorted(values) for bin_edges, values in zip(edges, features)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
