"""Unoptimized NumPy reference implementations of the metrics and logistic regression."""

import numpy as np


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    twice_concordant = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return twice_concordant.mean() / 2 / len(negatives)


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean precision, using each positive example's score as a threshold."""
    true_positives, predicted_positives = _counts_at_thresholds(
        scores, labels, scores[labels == 1]
    )
    return (true_positives / predicted_positives).mean()


def f1_at_thresholds(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray | float
) -> np.ndarray:
    """Return the F1 score at each threshold, predicting positive for scores at or above it."""
    true_positives, predicted_positives = _counts_at_thresholds(
        scores, labels, thresholds
    )
    return 2 * true_positives / (predicted_positives + labels.sum())


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, c: float = 0.1
) -> np.ndarray:
    """Fit class-balanced, L2-regularised logistic regression using Newton's method.

    Return the coefficients of the standardised features, followed by the intercept.
    """
    design = _standardise_with_intercept(features, features)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * weights * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefs
        )
    return coefs


def predict_logistic(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, c: float = 0.1
) -> np.ndarray:
    """Fit a model with `fit_logistic` and return its predicted probabilities for `test_features`."""
    return 1 / (
        1
        + np.exp(
            -_standardise_with_intercept(test_features, features)
            @ fit_logistic(features, labels, c)
        )
    )


def _counts_at_thresholds(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray | float
) -> list[np.ndarray]:
    return [
        len(group) - np.searchsorted(np.sort(group), thresholds)
        for group in (scores[labels == 1], scores)
    ]


def _standardise_with_intercept(
    features: np.ndarray, train_features: np.ndarray
) -> np.ndarray:
    scale = np.where(np.ptp(train_features, axis=0) == 0, 1, train_features.std(axis=0))
    return np.column_stack(
        [(features - train_features.mean(axis=0)) / scale, np.ones(len(features))]
    )
