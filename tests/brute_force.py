"""Naive reference implementations of the models and metrics, sharing no code with the library."""

import hashlib
import math

import numpy as np

from featurelab.schemas import FLOWER_MEASURES


def extract_valid_samples(samples, distinct=True):
    """Return the ids, features and labels of the samples that are valid for training."""
    valid_rows = {}
    for row in sorted(samples, key=lambda row: row["sample_id"]):
        values = tuple(row[name] for name in (*FLOWER_MEASURES, "target"))
        if row["target"] in (0, 1, 2) and all(
            x is not None and math.isfinite(x) for x in values
        ):
            valid_rows.setdefault(
                values if distinct else row["sample_id"], (row["sample_id"], *values)
            )
    table = np.array(list(valid_rows.values()))
    return table[:, 0].astype(int), table[:, 1:-1], table[:, -1].astype(int)


def hash_buckets(ids):
    return np.array(
        [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    )


def build_design_matrix(x, train_x):
    """Standardize `x` with the statistics of `train_x` and prepend an intercept column."""
    return np.column_stack(
        [np.ones(len(x)), (x - train_x.mean(axis=0)) / train_x.std(axis=0)]
    )


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def run_gradient_descent(gradient, x, reg_c):
    """Fit a three-class coefficient matrix by gradient descent with Nesterov momentum."""
    learning_rate = 1 / (1 + reg_c * np.linalg.norm(x, 2) ** 2 / 2)
    weights = prev_weights = np.zeros((3, x.shape[1]))
    for step in range(4_000):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        prev_weights = weights
        weights = lookahead - learning_rate * gradient(lookahead)
    return weights


def fit_one_vs_rest(x, y, reg_c=1.0):
    return run_gradient_descent(
        lambda w: w + reg_c * (sigmoid(x @ w.T) - np.eye(3)[y]).T @ x, x, reg_c
    )


def fit_binary_newton(x, is_positive, reg_c=1.0):
    """Fit binary logistic regression coefficients with damped Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        probs = sigmoid(x @ weights)
        hessian = np.eye(len(weights)) + reg_c * (x.T * probs * (1 - probs)) @ x
        weights -= (
            np.linalg.solve(hessian, weights + reg_c * (probs - is_positive) @ x) / 4
        )
    return weights


def one_vs_rest_objectives(weights, x, y):
    signed_margins = (2 * np.eye(3)[y] - 1) * (x @ weights.T)
    return (weights**2).sum(axis=1) / 2 + np.logaddexp(0, -signed_margins).sum(axis=0)


def fit_multinomial(x, y):
    penalty_mask = np.arange(x.shape[1]) > 0
    return run_gradient_descent(
        lambda w: w * penalty_mask + (softmax(x @ w.T) - np.eye(3)[y]).T @ x, x, 1.0
    )


def multinomial_objective(weights, x, y):
    true_class_probs = softmax(x @ weights.T)[np.arange(len(y)), y]
    return (weights[:, 1:] ** 2).sum() / 2 - np.log(true_class_probs).sum()


def probabilities(weights, x):
    ovr_probs = sigmoid(x @ weights.T)
    return ovr_probs / ovr_probs.sum(axis=1, keepdims=True)


def auc(scores, is_positive):
    """Compute ROC AUC by comparing every positive-negative pair."""
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def metrics(scores, y):
    y_pred = scores.argmax(axis=1)
    f1 = [
        2 * ((y_pred == k) & (y == k)).sum() / ((y_pred == k).sum() + (y == k).sum())
        for k in {*y, *y_pred}
    ]
    return {
        "accuracy": (y_pred == y).mean(),
        "f1_macro": np.mean(f1),
        "auc_ovr": np.mean([auc(scores[:, k], y == k) for k in range(3)]),
    }


def predict_nearest_centroid(train_x, train_y, x):
    centroids = np.array([train_x[train_y == k].mean(axis=0) for k in range(3)])
    return np.linalg.norm(x[:, None] - centroids, axis=2).argmin(axis=1)
