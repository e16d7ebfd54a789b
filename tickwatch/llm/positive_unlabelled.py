"""Logistic regression for positive-unlabelled (PU) learning.

Given a class prior p (the fraction of positives in the unlabelled set), the negative-class risk is
the loss of classifying the unlabelled set as negative, minus p times the loss of classifying the
positives as negative. Overfitting drives this difference below zero, so it is clamped at zero
(Kiryo et al., 2017).

With logistic loss, this non-negative risk is the maximum of two convex functions. Newton's method
minimises it in a few iterations. Each iteration is one aggregation over all examples, without
sampling them or collecting them to the driver.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 1000
_CONFIDENCE = 0.9
_TOLERANCE = 1e-6
_MAX_PASSES = 50

# Maps a feature matrix (with a leading intercept column) and a positive mask to an additive result.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """A fitted model: the class prior and the weights (intercept first, then one per feature)."""

    prior: float
    weights: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column."""
        intercept, *weights = self.weights.tolist()
        margin = sum(
            (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
        )
        return 1 / (1 + F.exp(-margin))


def _partition_sum(
    statistic: Statistic, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in filter(len, batches):
        features = (
            batch["features"].flatten().to_numpy().astype(float).reshape(len(batch), -1)
        )
        total += statistic(
            np.insert(features, 0, 1, axis=1), np.array(batch["positive"])
        )
    yield pa.record_batch(
        {"place": np.arange(np.size(total)), "value": np.ravel(total)}
    )


def _sum_statistic(examples_df: DataFrame, statistic: Statistic) -> np.ndarray:
    partial_sums_df = examples_df.mapInArrow(
        partial(_partition_sum, statistic), "place long, value double"
    )
    sums = partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("place")["value"].to_numpy()


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _positive_loss(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the logistic loss for positive labels as [[value, gradient], [gradient, Hessian]]."""
    margin = features @ weights
    negative_prob = _sigmoid(-margin)
    gradient = -(negative_prob @ features)
    hessian = (features.T * (negative_prob * (1 - negative_prob))) @ features
    return np.block(
        [[np.logaddexp(0, -margin).sum(), gradient], [gradient[:, None], hessian]]
    )


def _compute_loss_terms(
    weights: np.ndarray, features: np.ndarray, positive: np.ndarray
) -> np.ndarray:
    """Compute losses for positives as positive, positives as negative, and all rows as negative."""
    signed_features = (features[positive], -features[positive], -features)
    return np.stack([_positive_loss(weights, matrix) for matrix in signed_features])


def _newton_step(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two convex quadratics, and the minimum value.

    The step also minimises a convex combination of the two, which is found by bisection.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        alpha = (low + high) / 2
        combined = (1 - alpha) * first + alpha * second
        step = -np.linalg.solve(combined[1:, 1:], combined[0, 1:])
        values = [
            q[0, 0] + q[0, 1:] @ step + step @ q[1:, 1:] @ step / 2
            for q in (first, second)
        ]
        low, high = (alpha, high) if values[1] > values[0] else (low, alpha)
    return step, max(values)


def _minimise(
    examples_df: DataFrame, loss_coefficients: np.ndarray, l2_penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the maximum of two risks plus an L2 penalty.

    Each row of `loss_coefficients` defines a risk as a linear combination of the terms from
    `_compute_loss_terms`.
    """
    weights, step = np.zeros((2, len(l2_penalties)))
    risk = np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        losses = _sum_statistic(
            examples_df, partial(_compute_loss_terms, candidate)
        ).reshape(3, len(candidate) + 1, -1)
        l2_grad = l2_penalties * candidate
        l2_term = np.block(
            [
                [l2_grad @ candidate / 2, l2_grad],
                [l2_grad[:, None], np.diag(l2_penalties)],
            ]
        )
        risks = np.tensordot(loss_coefficients, losses, 1) + l2_term
        if risks[:, 0, 0].max() > risk:
            step = step / 2
            continue
        weights, risk = candidate, risks[:, 0, 0].max()
        step, predicted_risk = _newton_step(*risks)
        if risk - predicted_risk < _TOLERANCE:
            return weights
    _log.warning(
        "the risk was still falling after %d passes, at %.6f", _MAX_PASSES, risk
    )
    return weights


def _score_histograms(
    weights: np.ndarray, features: np.ndarray, positive: np.ndarray
) -> np.ndarray:
    bins = (_sigmoid(features @ weights) * (_SCORE_BINS - 1)).astype(int)
    return np.stack(
        [
            np.bincount(subset, minlength=_SCORE_BINS)
            for subset in (bins[positive], bins)
        ]
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the class prior from score histograms, where higher scores indicate positives.

    Above a threshold that no negative reaches, the ratio of the unlabelled tail fraction to the
    positive tail fraction equals the prior. The threshold with the tightest upper bound is used
    (Garg et al., 2021). Overestimating the prior causes false positives, while underestimating it
    only shrinks the scores, so the estimate is reduced by two standard errors.
    """
    tail_counts = np.cumsum([positive_hist[::-1], unlabelled_hist[::-1]], axis=1)
    tail_counts = tail_counts[:, tail_counts[0] > 0]
    totals = tail_counts[:, -1:]
    tail_fractions = tail_counts / totals
    confidence_margin = np.sqrt(np.log(4 / (1 - _CONFIDENCE)) / (2 * totals)).sum()
    best_idx = np.argmin((tail_fractions[1] + confidence_margin) / tail_fractions[0])
    std_error = np.sqrt(
        ((1 - tail_fractions[:, best_idx]) / tail_counts[:, best_idx]).sum()
    )
    return float(
        tail_fractions[1, best_idx]
        / tail_fractions[0, best_idx]
        * np.exp(-2 * std_error)
    )


def fit(
    examples_df: DataFrame,
    n_features: int,
    l2_penalty: float,
    prior: float | None = None,
) -> Classifier:
    """Fit a classifier on a materialized DataFrame with `features` and `positive` columns.

    All rows count as unlabelled. If `prior` is not given, it is estimated with a preliminary model
    that separates the positives from the full dataset. With no positives, training is skipped and
    every predicted probability is 0.5.
    """
    n_positives, n_total = examples_df.agg(F.count_if("positive"), F.count("*")).first()
    if not n_positives:
        return Classifier(0.0, np.zeros(n_features + 1))
    sample_sizes = np.array([n_positives, n_positives, n_total])
    l2_penalties = np.array([_TOLERANCE, *[l2_penalty] * n_features])
    if prior is None:
        ranking_weights = _minimise(
            examples_df, np.array([[1, 0, 1]] * 2) / sample_sizes, l2_penalties
        )
        histograms = _sum_statistic(
            examples_df, partial(_score_histograms, ranking_weights)
        )
        prior = estimate_prior(*histograms.reshape(2, _SCORE_BINS))
    loss_coefficients = (
        np.array([[prior, 0, 0], [prior, -prior, 1]]) / sample_sizes
    )  # Clamped, unbiased
    return Classifier(prior, _minimise(examples_df, loss_coefficients, l2_penalties))
