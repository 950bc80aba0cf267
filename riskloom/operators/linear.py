"""Penalised logistic regressions for many settings and folds at once.

Each pass over the rows gives loss, gradient and curvature of every model; a
Newton step with the exact penalty is then solved on a matrix as wide as the inputs.  A step
that would raise the objective is halved, so that all models reach their optimum in
the same few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes after which a fit that still moves is an error.
MOST_PASSES = 200


@dataclass(frozen=True)
class Penalty:
    """Minimise ``c * (sum of log-losses)`` plus ``|w|_1`` ('l1') or ``|w|^2 / 2`` ('l2')."""

    kind: str
    c: float = 1.0

    def __post_init__(self):
        if self.kind not in ("l1", "l2") or not self.c > 0:
            raise ValueError(f"penalty must be 'l1' or 'l2' with c above 0, not {self.kind!r} with {self.c!r}")

    def value(self, w: np.ndarray) -> float:
        return float(np.abs(w[1:]).sum() if self.kind == "l1" else (w[1:] ** 2).sum() / 2)

    def step(self, w: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """The weights at which the quadratic model of the objective is lowest."""
        h = self.c * curvature + np.eye(len(w)) * 1e-10
        g = self.c * gradient
        if self.kind == "l2":
            free = np.r_[0.0, np.ones(len(w) - 1)]
            return w - np.linalg.solve(h + np.diag(free), g + free * w)
        out, slope = w.copy(), g.copy()  # slope: the model's gradient at ``out``
        for _ in range(10_000):
            moved = 0.0
            for i in range(len(w)):
                wanted = out[i] - slope[i] / h[i, i]
                if i:
                    wanted = np.sign(wanted) * max(abs(wanted) - 1 / h[i, i], 0.0)
                change = wanted - out[i]
                if change:
                    out[i] = wanted
                    slope += h[:, i] * change
                    moved = max(moved, abs(change))
            if moved < 1e-12 * (1 + np.abs(out).max()):
                break
        return out


def _sums(weights: np.ndarray, held_out: np.ndarray):
    """A task's loss, gradient and curvature for each model, as one row of numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, d = weights.shape
        total = np.zeros((m, 1 + d + d * d))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.asarray(batch.column("features").flatten(), float).reshape(batch.num_rows, -1)
            x = np.column_stack([np.ones(len(x)), x])
            y, fold = np.asarray(batch.column("label"), float), np.asarray(batch.column("fold"))
            for i, w in enumerate(weights):
                mine = fold != held_out[i]
                xi, yi = x[mine], y[mine]
                margin = xi @ w
                p = 0.5 * (1 + np.tanh(margin / 2))
                total[i, 0] += (np.logaddexp(0, margin) - yi * margin).sum()
                total[i, 1:d + 1] += xi.T @ (p - yi)
                total[i, d + 1:] += ((xi * (p * (1 - p))[:, None]).T @ xi).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])
    return run


def fit_logistic_models(rows: DataFrame, penalties: list[Penalty], folds: list[int]) -> np.ndarray:
    """Weights (penalty, fold, 1 + inputs), intercept first, of models that leave out one fold each.

    ``rows`` are staged (label, fold, features array<double>), without missing or infinite values.
    """
    models = [(p, k) for p in penalties for k in folds]
    first = rows.select(F.size("features")).first()
    if first is None:
        raise ValueError("no rows to learn from")
    d, held = first[0] + 1, np.array([k for _, k in models])
    best, at = np.zeros((len(models), d)), np.full(len(models), np.inf)
    tried, moving = best.copy(), np.ones(len(models), bool)
    for _ in range(MOST_PASSES):
        asked = np.flatnonzero(moving)
        sums = (rows.select("label", "fold", "features").mapInArrow(_sums(tried[asked], held[asked]), "sums binary")
                .rdd.map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add))
        for i, found in zip(asked, sums.reshape(len(asked), -1)):
            penalty, w = models[i][0], tried[i]
            value = penalty.c * found[0] + penalty.value(w)
            if value > at[i] * (1 + 1e-13) + 1e-13:
                tried[i] = (best[i] + w) / 2
            else:
                best[i], at[i] = w, value
                tried[i] = penalty.step(w, found[1:d + 1], found[d + 1:].reshape(d, d))
            moving[i] = np.abs(tried[i] - best[i]).max() > 1e-9 * (1 + np.abs(best[i]).max())
        if not moving.any():
            return best.reshape(len(penalties), len(folds), d)
    raise ArithmeticError(f"logistic regressions did not converge in {MOST_PASSES} passes")


def logistic_probability(features: str, weights: np.ndarray) -> Column:
    """Probability of the positive class under one model's weights, as an expression."""
    slopes = F.array(*[F.lit(float(w)) for w in weights[1:]])
    products = F.zip_with(F.col(features), slopes, lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(float(weights[0])), lambda total, x: total + x)))
