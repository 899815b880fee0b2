"""Per-view classifiers fitted on a bounded sample, and an ensemble that blends them."""

from dataclasses import dataclass, replace

import numpy as np

from ledgerloom.llm.batches import Ragged
from ledgerloom.llm.views import N_TOKEN_IDS, View

# A token is selected as a feature if its G-test is significant at roughly p = 0.0001.
_MIN_G_STATISTIC = 15.0
_TOKEN_SMOOTHING_COUNT = 4.0
_MAX_NEWTON_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def compute_log_losses(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds))


@dataclass(frozen=True)
class Blend:
    """Ensemble that takes a weighted sum of base model log odds, given as one column per model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, logits: np.ndarray, labels: np.ndarray) -> "Blend":
        """Fit a logistic regression on held-out rows, which also calibrates the ensemble.

        Prior weights decrease with the square of each model's loss. Small samples stay close to
        the prior, and an empty sample weights all models equally.
        """
        prior_weights = (
            1 + compute_log_losses(logits, labels[:, None]).sum(axis=0)
        ) ** -2.0
        prior_weights /= prior_weights.sum()
        if not len(labels):
            return cls(prior_weights, 0.0)
        scales = np.abs(logits).mean(axis=0) + 1
        coefs, bias = _fit_logistic_regression(
            logits / scales, labels, 0.0, offset=logits @ prior_weights
        )
        return cls(prior_weights + coefs / scales, bias)

    def log_odds(self, logits: np.ndarray) -> np.ndarray:
        return logits @ self.weights + self.bias


@dataclass(frozen=True)
class ViewModel:
    """Logistic regression on a view's numeric features and aggregated token scores."""

    token_ids: np.ndarray
    token_evidence: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, view: View, labels: np.ndarray) -> "ViewModel":
        """Fit the model. ``labels`` must be boolean and contain both classes."""
        ids, scores = _select_informative_tokens(view.tokens, labels)
        features = _build_feature_matrix(view, ids, scores)
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 0.01
        weights, bias = _fit_logistic_regression(
            (features - mean) / std, labels, compute_prior_log_odds(labels)
        )
        return cls(ids, scores, weights / std, bias - mean @ (weights / std))

    def log_odds(self, view: View) -> np.ndarray:
        return (
            _build_feature_matrix(view, self.token_ids, self.token_evidence)
            @ self.weights
            + self.bias
        )

    def calibrated(self, view: View, labels: np.ndarray) -> "ViewModel":
        """Calibrate with Platt scaling on held-out rows. Small samples have little effect."""
        if not len(labels):
            return self
        logits = self.log_odds(view)
        scale = np.abs(logits).mean() + 1
        (coef,), intercept = _fit_logistic_regression(
            logits[:, None] / scale, labels, 0.0, offset=logits
        )
        slope = max(1 + coef / scale, 0.0)
        return replace(
            self, weights=self.weights * slope, bias=self.bias * slope + intercept
        )


def _select_informative_tokens(
    tokens: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select tokens by G-test and return their ids and smoothed log-likelihood ratios."""
    n_positive, n_negative = (np.zeros(N_TOKEN_IDS, np.int32) for _ in range(2))
    np.add.at(n_positive, tokens.only(labels).values, np.int32(1))
    np.add.at(n_negative, tokens.only(~labels).values, np.int32(1))
    ids = np.flatnonzero(n_positive + n_negative > 1)
    observed = np.array([n_positive[ids], n_negative[ids]])
    priors = np.array([[labels.mean()], [1 - labels.mean()]])
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / observed.sum(0) / priors)
    ).sum(0)
    log_counts = np.log(observed / priors + _TOKEN_SMOOTHING_COUNT)
    is_significant = g_statistic >= _MIN_G_STATISTIC
    return ids[is_significant], (log_counts[0] - log_counts[1])[is_significant].astype(
        np.float32
    )


def _build_feature_matrix(
    view: View, token_ids: np.ndarray, token_scores: np.ndarray
) -> np.ndarray:
    """Stack the numeric features with per-class token score aggregates.

    The aggregates are the log-scaled sum, the log-scaled sum of squares and the maximum.
    """
    score_by_id = np.zeros(N_TOKEN_IDS, np.float32)
    score_by_id[token_ids] = token_scores
    scores = Ragged(score_by_id[view.tokens.values], view.tokens.sizes)
    columns = []
    for class_scores in (
        scores.where(scores.values > 0),
        scores.where(scores.values < 0),
    ):
        rows, magnitudes, maxima = (
            class_scores.rows(),
            np.abs(class_scores.values),
            np.zeros(len(class_scores), np.float32),
        )
        np.maximum.at(maxima, rows, magnitudes)
        sums = (
            np.bincount(rows, magnitudes**power, len(class_scores)) for power in (1, 2)
        )
        columns += [*map(np.log1p, sums), maxima]
    return np.column_stack([view.measures, *columns]).astype(np.float64)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    bias: float,
    offset: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by damped Newton steps, with unit normal priors at 0 and ``bias``."""
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features @ weights + bias + offset)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (labels - probs) - weights)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(bias + weights[-1])
