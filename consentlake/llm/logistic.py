"""Logistic regression for the classifiers, fitted on bounded samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights for each column and, last, the constant, by Newton's method."""
    x = np.concatenate((x, np.ones((len(x), 1), x.dtype)), axis=1)
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (y - p) - ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_words(row: np.ndarray, column: np.ndarray, columns: int, more: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """`fit` for many columns that are mostly 0: they hold 1 at each (row, column), and the columns of `more` follow.

    Newton's steps are solved by conjugate gradients, to a hundredth, so no matrix of columns by columns is made; the next step mends the rest.
    """
    more = np.concatenate((more, np.ones((len(y), 1))), axis=1)
    ridge = np.full(columns + more.shape[1], penalty)
    ridge[-1] = 1e-3
    by_row = lambda w: np.bincount(row, w[column], len(y)) + more @ w[columns:]
    by_column = lambda r, x: np.concatenate((np.bincount(column, r[row], columns), r @ x))
    w = np.zeros(len(ridge))
    for _ in range(steps):
        p = sigmoid(by_row(w))
        spread = p * (1 - p)
        rest = by_column(y - p, more) - ridge * w
        scale = by_column(spread, more**2) + ridge
        step, way, size, least = np.zeros_like(w), rest / scale, rest @ (rest / scale), 1e-4 * (rest @ (rest / scale))
        for _ in range(len(w)):
            if size <= least:
                break
            curve = by_column(spread * by_row(way), more) + ridge * way
            move = size / (way @ curve)
            step += move * way
            rest = rest - move * curve
            size, last = rest @ (rest / scale), size
            way = rest / scale + size / last * way
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The log-odds of each row."""
    return x @ w[:-1] + w[-1]


def sampled(rows: DataFrame, most: int) -> Column:
    """A condition that takes about `most` of the rows (all, if there are fewer), by a hash of doc_id."""
    rate = most / max(rows.count(), 1)
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(min(rate, 1.0) * (1 << 30))
