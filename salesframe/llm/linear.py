"""Logistic regression on sparse binary features, for samples that fit on one machine."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from salesframe.llm import word_codes as wc


class Features:
    """The distinct features of some texts, one text after another, and their bounds."""

    def __init__(self, columns: np.ndarray, owner: np.ndarray, texts: int, dims: int):
        keys = np.unique(owner.astype(np.int64) * dims + columns)
        self.columns, self.owner, self.texts, self.dims = keys % dims, keys // dims, texts, dims

    @classmethod
    def joined(cls, parts: Sequence[Features]) -> Features:
        """The features of several runs of texts as those of one."""
        first = np.cumsum([0, *(p.texts for p in parts)])
        whole = cls(np.zeros(0, np.int64), np.zeros(0, np.int64), int(first[-1]), parts[0].dims)
        whole.columns = np.concatenate([p.columns for p in parts])
        whole.owner = np.concatenate([p.owner + k for p, k in zip(parts, first)])
        return whole

    def with_more(self, columns: np.ndarray, owner: np.ndarray) -> Features:
        """Also the given features, which no text has yet."""
        more = Features(np.zeros(0, np.int64), np.zeros(0, np.int64), self.texts, self.dims)
        more.columns, more.owner = np.append(self.columns, columns), np.append(self.owner, owner)
        return more

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The summed weight of every text's features."""
        return np.bincount(self.owner, weights[self.columns], self.texts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For every feature, the sum of ``values`` over the texts that have it."""
        return np.bincount(self.columns, values[self.owner], self.dims)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def word_features(texts: list[str], dims: int) -> Features:
    """Hashed distinct lower-cased words of each text."""
    parts = []
    for p in [*wc.chunks([len(t) for t in texts])] or [slice(0, 0)]:
        words = wc.text_words(texts[p])
        parts.append(Features((words.hashes % np.uint64(dims)).astype(np.int64), words.owner, len(texts[p]), dims))
    return Features.joined(parts)


def fit_logistic(
    features: Features, wanted: np.ndarray, importance: np.ndarray, penalty: float, rounds: int = 300, rate: float = 0.3
) -> tuple[np.ndarray, float]:
    """Weights and intercept for probabilities ``wanted``, with a quadratic penalty; fixed rounds of Adam."""
    weights, total = np.zeros(features.dims + 1), max(importance.sum(), 1e-9)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        error = (sigmoid(features.dot(weights[:-1]) + weights[-1]) - wanted) * importance / total
        slope = np.append(features.spread(error) + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate / np.sqrt(k) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-7)
    return weights[:-1], float(weights[-1])


def calibrated(scores: np.ndarray, wanted: np.ndarray, times: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into probabilities (Platt scaling, smoothed targets).

    Each score counts so many ``times``.
    """
    yes, no = (wanted * times).sum(), ((1 - wanted) * times).sum()
    target = np.where(wanted > 0.5, (yes + 1) / (yes + 2), 1 / (no + 2))
    scale = max(float(np.abs(scores).max(initial=0)), 1e-9)
    x, a, b = scores / scale, 1.0, 0.0
    for _ in range(100):
        p = sigmoid(a * x + b)
        r, w = (p - target) * times, (p * (1 - p) + 1e-9) * times
        h = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(h, [(r * x).sum() + 1e-3 * a, r.sum()])
        a, b = a - float(np.clip(step[0], -5, 5)), b - float(np.clip(step[1], -5, 5))
    return a / scale, b
