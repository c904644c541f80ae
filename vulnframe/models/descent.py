"""Logistic regression and neural networks, fitted by gradients.

Inputs are divided by their root mean square, so that one step size suits all of them.
Penalties still hold for the weights of the values as given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vulnframe.models.blocks import SEED, Rows, Sum


@dataclass(frozen=True)
class Features:
    """Cells are the values that aren't 0."""

    number: int

    def cells(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, feature = np.nonzero(values)
        return row, feature, values[row, feature]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def scales(rows: Rows, n: int, total: Sum) -> np.ndarray:
    """Root mean square of every feature; 1 for those that are always 0."""
    squares = total(np.append(np.bincount(rows.at, np.square(rows.value), n), len(rows.label)))
    return np.sqrt(np.where(squares[:-1] > 0, squares[:-1], squares[-1]) / squares[-1])


@dataclass(frozen=True)
class WeightModel:
    """Layers of (weights, offsets); the last one gives the log odds of label 1."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    def scores(self, values: np.ndarray) -> np.ndarray:
        for weights, offsets in self.layers[:-1]:
            values = np.maximum(values @ weights + offsets, 0)
        weights, offsets = self.layers[-1]
        return chance(values @ weights + offsets)[:, 0]

    def importances(self) -> np.ndarray | None:
        """Absolute coefficients; a network has none."""
        return np.abs(self.layers[0][0][:, 0]) if len(self.layers) == 1 else None


def regress(rows: Rows, features: Features, fold: int, params: dict, sets: dict[int, dict], total: Sum, steps: int = 2000, tolerance: float = 1e-5):
    """Penalised logistic regression by accelerated proximal steps.

    Minimises C times the summed loss plus half the squared weights (l2) or the absolute ones
    (l1). Yields (set, scores of all rows), then (None, model).
    """
    n = features.number
    scale = scales(rows, n, total)
    row, at = rows.row.astype(np.intp), rows.at.astype(np.intp)  # as indexing needs them, once for all steps
    value, teach = rows.value / scale[at], (rows.fold != fold).astype(float)
    size = len(teach)

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * w[at], size) + w[n]

    def back(errors: np.ndarray) -> np.ndarray:
        return total(np.append(np.bincount(at, value * errors[row], n), errors.sum()))

    probe = np.ones(n + 1)
    for _ in range(30):  # the steepest curvature of the loss, by power iteration
        probe = back(teach * margins(probe / np.linalg.norm(probe)))
    slope = 0.25 * np.linalg.norm(probe) * 1.05
    for s, p in sets.items():
        c, lasso = float(p["C"]), p["penalty"] == "l1"
        penalty = np.append((1 / scale if lasso else 1 / np.square(scale)) / c, 0)
        w = ahead = np.zeros(n + 1)
        speed = 1.0
        for _ in range(steps):
            moved = ahead - back(teach * (chance(margins(ahead)) - rows.label)) / slope
            new = np.sign(moved) * np.maximum(np.abs(moved) - penalty / slope, 0) if lasso else moved / (1 + penalty / slope)
            if ((ahead - new) * (new - w)).sum() > 0:  # the momentum points uphill
                speed = 1.0
            faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
            ahead, change = new + (speed - 1) / faster * (new - w), np.abs(new - w).max()
            w, speed = new, faster
            if change < tolerance:
                break
        yield s, chance(margins(w))
    yield None, WeightModel([((w[:n] / scale)[:, None], w[n:])])


#: Weights that one step moves at a time: few enough that all numbers between stay in the cache.
MOVED = 16_384


def _move(w: np.ndarray, at: np.ndarray | slice, slope: np.ndarray, mean: np.ndarray, square: np.ndarray, rate: float) -> None:
    """One adaptive step. ``slope`` has the rows ``at`` of the weights; all others have slope 0."""
    every, some = np.zeros_like(w), max(1, MOVED // w[0].size)
    every[at] = slope
    for start in range(0, len(w), some):
        part = slice(start, start + some)
        g, m, v = every[part], mean[part], square[part]
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        w[part] -= (rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)


def learn(rows: Rows, features: Features, fold: int, params: dict, sets: dict[int, dict], total: Sum, rounds: int = 12):
    """A feed-forward network by mini-batches with adaptive steps of the size
    ``learning_rate``. Each block learns from its own rows; after every round all go on from
    the mean of their weights. Yields (set, scores of all rows), then (None, model)."""
    n, size = features.number, len(rows.label)
    scale = np.maximum(scales(rows, n, total), 1).astype(np.float32)  # rare features stay small
    inputs = np.zeros((size, n), np.float32)
    inputs[rows.row, rows.at] = np.clip(rows.value / scale[rows.at], -10, 10)
    order, blocks = np.flatnonzero(rows.fold != fold), float(total(np.ones(1))[0])
    label = rows.label.astype(np.float32)[:, None]
    for s, p in sets.items():
        draw = np.random.default_rng(SEED)
        widths = [n, *map(int, p["hidden_layers"]), 1]
        weights = [draw.normal(0, np.sqrt(2 / a), (a, b)).astype(np.float32) for a, b in zip(widths, widths[1:])]
        weights += [np.zeros(b, np.float32) for b in widths[1:]]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        layers, step, batch = len(widths) - 1, 0, int(p["batch_size"])

        def forward(x: np.ndarray) -> list[np.ndarray]:
            out = [x]
            for i in range(layers):
                x = out[-1] @ weights[i] + weights[layers + i]
                out.append(np.maximum(x, 0) if i < layers - 1 else chance(x))
            return out

        for _ in range(rounds):
            draw.shuffle(order)
            for start in range(0, len(order), batch):
                chosen, step = order[start : start + batch], step + 1
                out = forward(inputs[chosen])
                used = np.flatnonzero(out[0].any(axis=0))  # few features aren't 0 in all of these rows
                error, slopes = (out[-1] - label[chosen]) / len(chosen), [None] * len(weights)
                for i in reversed(range(layers)):
                    slopes[i], slopes[layers + i] = (out[i] if i else out[0][:, used]).T @ error, error.sum(axis=0)
                    error = (error @ weights[i].T) * (out[i] > 0) if i else None
                rate = float(p["learning_rate"]) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for i, (w, g, m, v) in enumerate(zip(weights, slopes, mean, square)):
                    _move(w, slice(None) if i else used, g, m, v, rate)
            if blocks > 1:
                for w in weights:
                    w[...] = total(w) / blocks
        yield s, forward(inputs)[-1][:, 0]
    weights[0] = weights[0] / scale[:, None]
    yield None, WeightModel([(weights[i].astype(float), weights[layers + i].astype(float)) for i in range(layers)])
