"""Unpenalised logistic regression on a 0/1 group flag and covariates, with standard errors.

Spark first aggregates the rows into cells: one per distinct feature combination, with its trial
and success counts. These are sufficient statistics for the likelihood. Each Newton iteration needs
a few sums over the cells, computed on the executors unless the cells are few enough to collect.

Each group has its own intercept, and its sums carry a log scale factor. The fit therefore
converges even when all of a group's probabilities are too extreme for double precision.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many cells are collected to the driver once, avoiding a Spark job per iteration.
MAX_FETCHED_CELLS = 10_000
MAX_ITERATIONS = 200
TOLERANCE = 1e-9
ROUNDING_NOISE = 1e-13

SumsFunction = Callable[[np.ndarray], np.ndarray]

# Indices of each group's sums: success residuals, failure residuals and IRLS weights.
_UP, _DOWN, _WEIGHT = range(3)


@dataclass(frozen=True)
class LogitFit:
    """Fitted estimates, intercept first. Both arrays are None if there is no finite maximum."""

    features: tuple[str, ...]
    coefficients: np.ndarray | None = None
    std_errors: np.ndarray | None = None

    @property
    def converged(self) -> bool:
        return self.coefficients is not None

    @property
    def terms(self) -> tuple[str, ...]:
        return "intercept", *self.features

    def log_odds(self) -> Column:
        """Return the linear predictor as a column, or null if the fit did not converge."""
        if not self.converged:
            return F.lit(None).cast("double")
        intercept, *slopes = self.coefficients.tolist()
        return sum(
            (F.col(x) * slope for x, slope in zip(self.features, slopes)),
            F.lit(intercept),
        )

    def probability(self) -> Column:
        """Return the predicted success probability as a column."""
        return 1 / (1 + F.exp(-self.log_odds()))


def count_cells(rows: DataFrame, label_col: str, features: Sequence[str]) -> DataFrame:
    """Count the ``trials`` and ``successes`` for each feature combination."""
    return rows.groupBy(*features).agg(
        F.count(label_col).alias("trials"), F.sum(label_col).alias("successes")
    )


def fit_logit(cells: DataFrame, features: Sequence[str]) -> LogitFit:
    """Fit the model to ``count_cells`` output, which is read repeatedly and should be materialized.

    The first feature must be the group flag.
    """
    cells = cells.select(
        *(F.col(name).cast("double") for name in ("trials", "successes", *features))
    )
    collected = cells.limit(MAX_FETCHED_CELLS + 1).toArrow()
    if collected.num_rows <= MAX_FETCHED_CELLS:
        batch = collected.to_pandas().to_numpy()
        return _maximise_likelihood(
            lambda params: _make_sums_function(params)(batch)[None], tuple(features)
        )
    return _maximise_likelihood(
        lambda params: _collect_batch_sums(cells, _make_sums_function(params)),
        tuple(features),
    )


def _make_sums_function(params: np.ndarray) -> SumsFunction:
    """Build a function that computes a cell batch's sums, given both intercepts and the slopes.

    Its output holds the log-likelihood, the log scale factor of each of the six sums, and then
    each sum's weighted feature cross-products, with a constant 1 in place of the group flag.
    """

    def compute_sums(batch: np.ndarray) -> np.ndarray:
        trials = batch[:, 0]
        successes = batch[:, 1]
        group = batch[:, 2].astype(int)
        design = np.column_stack([np.ones(len(batch)), batch[:, 3:]])
        log_odds = params[group] + batch[:, 3:] @ params[2:]
        log_p = -np.logaddexp(0, -log_odds)
        log_q = -np.logaddexp(0, log_odds)
        counts = np.stack([successes, trials - successes, trials]) * (
            group == [[[0]], [[1]]]
        )
        log_terms = np.where(counts > 0, [log_q, log_p, log_p + log_q], -np.inf)
        log_scales = log_terms.max(axis=2, initial=-1e300)
        weights = counts * np.exp(log_terms - log_scales[..., None])
        cross_products = np.einsum("gkn,ni,nj->gkij", weights, design, design)
        log_likelihood = successes @ log_p + (trials - successes) @ log_q
        return np.hstack([log_likelihood, log_scales.ravel(), cross_products.ravel()])

    return compute_sums


def _collect_batch_sums(cells: DataFrame, sums: SumsFunction) -> np.ndarray:
    """Collect one row of sums for each Arrow batch of cells."""

    def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"sums": [sums(batch.to_numpy())]})

    batch_sums = cells.mapInPandas(sum_batches, "sums array<double>")
    return np.array([row.sums for row in batch_sums.collect()])


def _maximise_likelihood(
    compute_sums: SumsFunction, features: tuple[str, ...]
) -> LogitFit:
    """Run Newton's method, halving any step that lowers the likelihood or hits a singular Hessian."""
    params = np.zeros(len(features) + 1)
    step = np.zeros(len(features) + 1)
    best_loglik = -np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = _LocalLikelihood(compute_sums(params + step), len(features))
        if (
            candidate.covariance is None
            or candidate.likelihood < best_loglik - TOLERANCE * abs(best_loglik)
        ):
            if not step.any():
                break
            step /= 2
            continue
        params = params + step
        best_loglik = candidate.likelihood
        step = candidate.step()
        # A near-zero coefficient has converged once its step no longer changes typical log odds.
        abs_tolerance = ROUNDING_NOISE / np.hstack([1, 1, candidate.spreads])
        if np.all(np.abs(step) <= TOLERANCE * np.abs(params) + abs_tolerance):
            control_intercept, treatment_intercept, *slopes = params + step
            coefficients = np.array(
                [control_intercept, treatment_intercept - control_intercept, *slopes]
            )
            return LogitFit(features, coefficients, candidate.errors())
    return LogitFit(features)


class _LocalLikelihood:
    """Local approximation of the log-likelihood. Slopes are solved with the intercepts eliminated."""

    def __init__(self, batch_sums: np.ndarray, size: int):
        log_scales = batch_sums[:, 1:7].reshape(-1, 2, 3)
        self.likelihood = batch_sums[:, 0].sum()
        max_log_scales = log_scales.max(axis=0)
        cross_products = batch_sums[:, 7:].reshape(-1, 2, 3, size, size)
        cross_products = np.einsum(
            "bgk,bgkij->gkij", np.exp(log_scales - max_log_scales), cross_products
        )
        self.covariance = None
        if (totals := cross_products[..., 0, 0]).all():
            self._logs = max_log_scales + np.log(totals)
            self._means = cross_products[..., 0, 1:] / totals[..., None]
            self._centres, weights = self._means[:, _WEIGHT], np.exp(
                self._logs[:, _WEIGHT]
            )
            second_moments = (
                cross_products[:, _WEIGHT, 1:, 1:] / totals[:, _WEIGHT, None, None]
            )
            group_covariances = second_moments - np.einsum(
                "gi,gj->gij", self._centres, self._centres
            )
            information = np.einsum("g,gij->ij", weights, group_covariances)
            self.covariance = _invert_information(information)
            self.spreads = np.sqrt(
                np.abs(np.diag(information)) / max(weights.sum(), 1e-300)
            )

    def step(self) -> np.ndarray:
        log_pos_resid, log_neg_resid, log_weight = self._logs.T
        score_terms = np.exp(self._logs)[..., None] * (
            self._means - self._centres[:, None]
        )
        slope_steps = self.covariance @ (
            score_terms[:, _UP] - score_terms[:, _DOWN]
        ).sum(axis=0)
        # Newton's method converges slowly when a group is fitted almost perfectly. Its two residual
        # sums then scale by reciprocal factors, so half their log ratio gives the full step.
        in_tail = np.maximum(log_pos_resid, log_neg_resid) < np.log(1e-3)
        newton_steps = (np.exp(log_pos_resid) - np.exp(log_neg_resid)) / np.maximum(
            np.exp(log_weight), ROUNDING_NOISE
        )
        intercept_steps = np.where(
            in_tail, (log_pos_resid - log_neg_resid) / 2, newton_steps
        )
        return np.hstack([intercept_steps - self._centres @ slope_steps, slope_steps])

    def errors(self) -> np.ndarray:
        """Return standard errors for the first intercept, the intercept difference and the slopes."""
        with np.errstate(over="ignore"):
            conditional_se = np.hypot.accumulate(np.exp(-self._logs[:, _WEIGHT] / 2))
        contrasts = np.stack([self._centres[0], self._centres[1] - self._centres[0]])
        propagated_se = np.sqrt(
            np.einsum("gi,ij,gj->g", contrasts, self.covariance, contrasts)
        )
        return np.hstack(
            [np.hypot(conditional_se, propagated_se), np.sqrt(np.diag(self.covariance))]
        )


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix, or return None if it is singular regardless of feature scale."""
    if not np.all(np.diag(information) > ROUNDING_NOISE):
        return None
    scale = np.sqrt(np.outer(np.diag(information), np.diag(information)))
    if np.linalg.eigvalsh(information / scale).min(initial=1) < ROUNDING_NOISE:
        return None
    return np.linalg.inv(information / scale) / scale
