"""Reference regression implementations using dense design matrices and textbook solvers."""

import hashlib

import numpy as np


def hash_key(seed: int, key: int) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


class ReferenceEncoder:
    """Standard scaling and one-hot encoding fitted on training rows."""

    def __init__(self, train_rows: list[dict], columns, categorical):
        self.columns = columns
        self.levels = {}
        self.scales = {}
        for name in columns:
            values = [row[name] for row in train_rows]
            if name in categorical:
                self.levels[name] = sorted(
                    set(values), key=lambda value: (value is None, value)
                )
            else:
                self.scales[name] = (np.mean(values), np.std(values) or 1.0)

    def unseen(self, row: dict) -> int:
        return sum(row[name] not in levels for name, levels in self.levels.items())

    def matrix(self, rows: list[dict]) -> np.ndarray:
        features = []
        for name in self.columns:
            if name in self.levels:
                features += [
                    [row[name] == level for row in rows]
                    for level in self.levels[name][1:]
                ]
            else:
                mean, std = self.scales[name]
                features.append([(row[name] - mean) / std for row in rows])
        return np.array(features, dtype=float).T


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.concatenate([y - y.mean(), np.zeros(x.shape[1])]), rcond=1e-9
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Fit a lasso model using accelerated proximal gradient descent."""
    if alpha == 0:
        return ridge(x, y)
    norms = np.linalg.norm(x - x.mean(axis=0), axis=0)
    norms[norms < 1e-9] = np.inf
    x_normalized = (x - x.mean(axis=0)) / norms
    gram = x_normalized.T @ x_normalized
    xty = x_normalized.T @ (y - y.mean())
    step_size = 1 / np.linalg.norm(gram, 2)
    weights = lookahead = np.zeros(x.shape[1])
    for k in range(4000):
        gradient_update = lookahead - step_size * (gram @ lookahead - xty)
        thresholded = np.sign(gradient_update) * np.maximum(
            np.abs(gradient_update) - step_size * alpha * len(y), 0
        )
        weights, lookahead = thresholded, thresholded + (k % 400) / (k % 400 + 3) * (
            thresholded - weights
        )
    return weights / norms, y.mean() - x.mean(axis=0) @ (weights / norms)


def lasso_objective(x, y, weights, intercept, alpha) -> float:
    penalty = alpha * np.abs(weights) @ np.linalg.norm(x - x.mean(axis=0), axis=0)
    return float(np.mean((y - x @ weights - intercept) ** 2) / 2 + penalty)


def r2(x, y, weights, intercept) -> float | None:
    return (
        float(1 - np.mean((y - x @ weights - intercept) ** 2) / y.var())
        if len(set(y)) > 1
        else None
    )
