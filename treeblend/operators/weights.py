"""Blend weights: normal-equation statistics and the weight solvers.

The Gram statistics of a prediction matrix H (N rows, M trees) with labels y
are G = H'H / N, b = H'y / N and c = y'y / N. They take one pass over the
rows: each task reduces its Arrow batches with NumPy to one partial sum per
(i, j), and a grouped sum adds the partials, so only O(M^2) numbers per task
are shuffled and the driver receives an M x M matrix.

Every full-batch solver then runs on these small matrices: the gradient of
mean((Hw - y)^2) / 2 is Gw - b, and the loss is (w'Gw - 2 w'b + c) / 2.
The leading k x k block is the statistics of the first k trees, so one pass
serves every ensemble size of a learning curve.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from treeblend.functions.draws import numbers_drawn
from treeblend.operators.trees import spread

# The per-batch reducers below run in Python workers; ship them by value so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM_SCHEMA = "i int, j int, g double, rows bigint"


def _partial_gram(batches, num_trees: int):
    m = num_trees
    total = np.zeros((m + 1, m + 1))
    count = 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        h = np.stack(pdf["preds"].to_numpy()).astype(float).reshape(len(pdf), m)
        a = np.hstack([h, pdf["label"].to_numpy(dtype=float).reshape(-1, 1)])
        total += a.T @ a
        count += len(pdf)
    if count == 0:
        return
    idx = np.arange(m + 1)
    ii, jj = np.meshgrid(idx, idx, indexing="ij")
    yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "g": total.ravel(), "rows": count})


def gram_sums(matrix: DataFrame, num_trees: int) -> DataFrame:
    """Sums (not means) of products: i, j in 0..M where index M is the label."""
    m = num_trees
    data = matrix.select(F.col("preds").cast("array<double>").alias("preds"), F.col("label").cast("double").alias("label"))
    partial = data.mapInPandas(lambda it: _partial_gram(it, m), GRAM_SCHEMA)
    return partial.groupBy("i", "j").agg(F.sum("g").alias("g"), F.sum("rows").alias("rows"))


@dataclass
class Gram:
    """Mean products of a prediction matrix: G (M x M), b (M), c, and N."""

    G: np.ndarray
    b: np.ndarray
    c: float
    n: int

    def prefix(self, k: int) -> "Gram":
        return Gram(self.G[:k, :k], self.b[:k], self.c, self.n)

    def subset(self, trees: list[int]) -> "Gram":
        return Gram(self.G[np.ix_(trees, trees)], self.b[trees], self.c, self.n)

    def half_mse(self, w: np.ndarray) -> float:
        """mean((Hw - y)^2) / 2, robust to very large weights."""
        w = np.asarray(w, dtype=float)
        if not np.all(np.isfinite(w)):
            return math.inf
        s = float(np.max(np.abs(w))) if w.size else 0.0
        if s == 0.0:
            return self.c / 2.0
        v = w / s
        with np.errstate(over="ignore", invalid="ignore"):
            inner = float(v @ self.G @ v) - 2.0 * float(v @ self.b) / s + self.c / (s * s)
            value = 0.5 * (s * s) * max(inner, 0.0)
        return value if math.isfinite(value) else math.inf


def collect_gram(matrix: DataFrame, num_trees: int) -> Gram:
    """Run the one-pass aggregate and return the means as NumPy arrays."""
    m = num_trees
    rows = gram_sums(matrix, m).collect()
    if not rows:
        return Gram(np.zeros((m, m)), np.zeros(m), 0.0, 0)
    full = np.zeros((m + 1, m + 1))
    n = 0
    for r in rows:
        full[r["i"], r["j"]] = r["g"]
        n = r["rows"]
    full /= n
    return Gram(full[:m, :m], full[:m, m], float(full[m, m]), int(n))


def gram_table(spark, gram: Gram) -> DataFrame:
    """(i, j, g, rows): tree-by-tree means, plus j = -1 for tree-by-label means."""
    m = gram.G.shape[0]
    out = [(i, j, float(gram.G[i, j]), gram.n) for i in range(m) for j in range(m)]
    out += [(i, -1, float(gram.b[i]), gram.n) for i in range(m)]
    return spark.createDataFrame(out, GRAM_SCHEMA)


def solve_exact(gram: Gram) -> np.ndarray:
    """Least-squares weights, no intercept or penalty (minimum norm if not unique)."""
    m = gram.G.shape[0]
    if m == 0 or gram.n == 0:
        return np.zeros(m)
    w, *_ = np.linalg.lstsq(gram.G, gram.b, rcond=None)
    return w


def normalize_regularizer(name: str | None) -> str | None:
    if name is None:
        return None
    low = str(name).strip().lower()
    if low in ("", "none"):
        return None
    if low not in ("l1", "l2"):
        raise ValueError(f"unknown regularizer {name!r}; use None, 'l1' or 'l2'")
    return low


def penalty(w: np.ndarray, regularizer: str | None, reg_weight: float) -> float:
    reg = normalize_regularizer(regularizer)
    if reg == "l2":
        return reg_weight / 2.0 * float(np.dot(w, w))
    if reg == "l1":
        return reg_weight * float(np.sum(np.abs(w)))
    return 0.0


def _update(w, grad, eta, regularizer, reg_weight):
    if regularizer == "l2":
        return (1.0 - eta * reg_weight) * w - eta * grad
    v = w - eta * grad
    if regularizer == "l1":
        return np.sign(v) * np.maximum(np.abs(v) - eta * reg_weight, 0.0)
    return v


def _converged(prev, cur, tol):
    return float(np.linalg.norm(prev - cur)) < tol * max(float(np.linalg.norm(cur)), 1.0)


def sgd_full_batch(gram: Gram, niters=100, step_size=1.0, regularizer=None, reg_weight=1.0, tol=0.001, trace=False):
    """Full-batch gradient descent from w = 0 with step step_size / sqrt(t).

    Returns (weights, steps taken, per-step losses when ``trace``).
    Stops, from the second step on, when |dw| < tol * max(|w|, 1).
    """
    reg = normalize_regularizer(regularizer)
    m = gram.G.shape[0]
    w = np.zeros(m)
    losses = [gram.half_mse(w)] if trace else []
    norms = [0.0] if trace else []
    steps = 0
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, niters + 1):
            grad = gram.G @ w - gram.b
            new = _update(w, grad, step_size / math.sqrt(t), reg, reg_weight)
            steps = t
            done = t > 1 and tol > 0 and _converged(w, new, tol)
            w = new
            if trace:
                losses.append(gram.half_mse(w))
                nrm = float(np.linalg.norm(w))
                norms.append(nrm if math.isfinite(nrm) else math.inf)
            if done:
                break
    return w, steps, (losses, norms)


def batch_grams(matrix: DataFrame, num_trees: int, niters: int, batch_fraction: float, seed=42) -> dict[int, Gram]:
    """Per step t, the Gram statistics of its keyed mini-batch, in one pass.

    Row r is in step t's batch when u('batch', row_id, t) < batch_fraction.
    Each row travels once; its draws are made where it is reduced, with partial
    sums per step as in ``gram_sums``.
    """
    m = num_trees
    data = spread(matrix).select(F.col("row_id").cast("string").alias("row_id"), F.col("preds").cast("array<double>").alias("preds"), F.col("label").cast("double").alias("label"))

    def per_step(batches):
        total, count = np.zeros((niters + 1, m + 1, m + 1)), np.zeros(niters + 1, np.int64)
        for pdf in batches:
            if not len(pdf):
                continue
            h = np.stack(pdf["preds"].to_numpy()).astype(float).reshape(len(pdf), m)
            a = np.hstack([h, pdf["label"].to_numpy(dtype=float).reshape(-1, 1)])
            drawn = [numbers_drawn(batch_fraction, niters, seed, "batch", row_id) for row_id in pdf["row_id"]]
            steps = np.array([t for row in drawn for t in row], np.int64)
            rows = np.repeat(np.arange(len(pdf)), [len(row) for row in drawn])[np.argsort(steps, kind="stable")]
            sizes = np.bincount(steps, minlength=niters + 1)
            count += sizes
            for t, chosen in enumerate(np.split(rows, np.cumsum(sizes)[:-1])):
                total[t] += a[chosen].T @ a[chosen]
        idx = np.arange(m + 1)
        ii, jj = np.meshgrid(idx, idx, indexing="ij")
        for t in np.flatnonzero(count).tolist():
            yield pd.DataFrame({"t": t, "i": ii.ravel(), "j": jj.ravel(), "g": total[t].ravel(), "rows": count[t]})

    partial = data.mapInPandas(per_step, "t int, i int, j int, g double, rows bigint")
    sums = partial.groupBy("t", "i", "j").agg(F.sum("g").alias("g"), F.sum("rows").alias("rows")).collect()
    out: dict[int, Gram] = {}
    fulls: dict[int, list] = {}
    for r in sums:
        cur = fulls.setdefault(r["t"], [np.zeros((m + 1, m + 1)), 0])
        cur[0][r["i"], r["j"]] = r["g"]
        cur[1] = r["rows"]
    for t, (full, n) in fulls.items():
        full = full / n
        out[t] = Gram(full[:m, :m], full[:m, m], float(full[m, m]), int(n))
    return out


def sgd_mini_batch(step_grams: dict[int, Gram], num_trees: int, niters=300, step_size=1e-5, regularizer=None, reg_weight=1.0, tol=0.0, k: int | None = None):
    """Mini-batch gradient descent on per-step batch statistics.

    A step whose batch is empty leaves w unchanged. ``k`` restricts to the
    first k trees (leading blocks of the same statistics).
    """
    reg = normalize_regularizer(regularizer)
    m = num_trees if k is None else k
    w = np.zeros(m)
    steps = 0
    for t in range(1, niters + 1):
        g = step_grams.get(t)
        steps = t
        if g is None or g.n == 0:
            continue
        gk = g.prefix(m)
        grad = gk.G @ w - gk.b
        new = _update(w, grad, step_size / math.sqrt(t), reg, reg_weight)
        done = t > 1 and tol > 0 and _converged(w, new, tol)
        w = new
        if done:
            break
    return w, steps


def _partial_gram_by_key(batches, key: str):
    """Per key value in the batches: sums of products of [preds..., label] and the row count."""
    acc: dict = {}
    for pdf in batches:
        for k, grp in pdf.groupby(key):
            h = np.stack(grp["preds"].to_numpy()).astype(float)
            a = np.hstack([h, grp["label"].to_numpy(dtype=float).reshape(-1, 1)])
            cur = acc.get(k)
            if cur is None:
                acc[k] = [a.T @ a, len(grp)]
            else:
                cur[0] += a.T @ a
                cur[1] += len(grp)
    for k, (tot, cnt) in acc.items():
        m1 = tot.shape[0]
        ii, jj = np.meshgrid(np.arange(m1), np.arange(m1), indexing="ij")
        yield pd.DataFrame({key: k, "i": ii.ravel(), "j": jj.ravel(), "g": tot.ravel(), "rows": cnt})


def grams_by_key(matrix: DataFrame, key: str) -> dict:
    """Gram statistics of every group of a matrix whose preds width may differ per group.

    One pass: each task reduces its batches per group to (M+1)^2 partial sums,
    and a grouped sum adds the partials. Returns {key value: Gram}.
    """
    data = matrix.select(
        F.col(key).cast("string").alias(key),
        F.col("preds").cast("array<double>").alias("preds"),
        F.col("label").cast("double").alias("label"),
    )
    partial = data.mapInPandas(lambda it: _partial_gram_by_key(it, key), f"{key} string, i int, j int, g double, rows bigint")
    sums = partial.groupBy(key, "i", "j").agg(F.sum("g").alias("g"), F.sum("rows").alias("rows")).collect()
    fulls: dict = {}
    for r in sums:
        cur = fulls.setdefault(r[key], {})
        cur[(r["i"], r["j"])] = (r["g"], r["rows"])
    out = {}
    for k, cells in fulls.items():
        m1 = max(i for i, _ in cells) + 1
        full = np.zeros((m1, m1))
        n = 0
        for (i, j), (g, rows) in cells.items():
            full[i, j] = g
            n = rows
        full /= n
        m = m1 - 1
        out[k] = Gram(full[:m, :m], full[:m, m], float(full[m, m]), int(n))
    return out


def solve_penalized(gram: Gram, regularizer: str | None = None, reg_weight: float = 0.0) -> np.ndarray:
    """Weights minimising half-MSE plus ``penalty``, from the Gram means.

    No penalty: least squares. 'l2': the closed form (G + reg_weight I) w = b.
    'l1': see ``solve_l1``.
    """
    reg = normalize_regularizer(regularizer)
    m = gram.G.shape[0]
    if reg is None or reg_weight == 0.0 or m == 0 or gram.n == 0:
        return solve_exact(gram)
    if reg == "l2":
        return np.linalg.solve(gram.G + reg_weight * np.eye(m), gram.b)
    return solve_l1(gram, reg_weight)


def solve_l1(gram: Gram, reg_weight: float, tolerance: float = 1e-6) -> np.ndarray:
    """Weights minimising half-MSE plus reg_weight x sum |w|, by an active-set search.

    Trees come in one at a time, the one whose error slope exceeds the penalty
    most first. With the signs of the chosen weights fixed, the best weights solve
    a linear system; a weight that would change its sign on the way there leaves at
    zero. Every step lowers the objective, so no set of signs comes twice, and
    nearly equal trees cost no more steps than others. The search ends when no
    slope exceeds the penalty or rounding hides any gain. ``l1_gap`` must then prove
    the objective to be within ``tolerance`` of the best one, relative to the loss
    without any tree.
    """
    w, sign = np.zeros(len(gram.b)), np.zeros(len(gram.b))
    before = np.inf
    while (objective := gram.half_mse(w) + penalty(w, "l1", reg_weight)) < before:
        before = objective
        slope = gram.G @ w - gram.b
        outside = np.where(sign == 0, np.abs(slope), 0.0)
        if outside.max() <= reg_weight:
            break
        entering = int(outside.argmax())
        sign[entering] = -np.sign(slope[entering])
        while (chosen := np.flatnonzero(sign)).size:
            target = np.linalg.lstsq(gram.G[np.ix_(chosen, chosen)], gram.b[chosen] - reg_weight * sign[chosen], rcond=1e-12)[0]
            crossing = target * sign[chosen] < 0
            if not crossing.any():
                w[chosen] = target
                break
            now = w[chosen]
            share = np.where(crossing, now / np.where(crossing, now - target, 1.0), np.inf)
            w[chosen] = now + share.min() * (target - now)
            leaving = chosen[share == share.min()]
            w[leaving], sign[leaving] = 0.0, 0.0
    gap = l1_gap(gram, w, reg_weight)
    if gap > tolerance * gram.c / 2.0:
        raise ArithmeticError(f"the l1 weights stayed up to {gap:.3g} above the lowest objective")
    return w


def l1_gap(gram: Gram, w: np.ndarray, reg_weight: float) -> float:
    """An upper bound on how far the l1 objective at ``w`` lies above its minimum.

    The residuals, shrunk until no tree's slope exceeds the penalty, give a lower
    bound on the minimum (the dual objective).
    """
    slope = gram.b - gram.G @ w
    squares = gram.c - 2.0 * float(w @ gram.b) + float(w @ gram.G @ w)
    shrink = min(1.0, reg_weight / max(float(np.abs(slope).max()), np.finfo(float).tiny))
    lower = shrink * (gram.c - float(w @ gram.b)) - 0.5 * shrink**2 * squares
    return 0.5 * squares + reg_weight * float(np.abs(w).sum()) - lower


def forward_selection(gram: Gram, least_gain: float) -> Iterator[tuple[int, np.ndarray, float]]:
    """Adds the tree that lowers the half-MSE most, again and again: yields it, the weights of all chosen so far and their loss.

    Ends before a tree that would lower the loss by less than ``least_gain`` of its
    value. Losses within 1e-9 of each other are equal, and the first tree wins.

    What the chosen trees explain is swept out of the statistics of the others, so
    the gain of every candidate is known without fitting it.
    """
    left, slope, loss, chosen = gram.G.copy(), gram.b.copy(), gram.c / 2.0, []
    while len(chosen) < len(gram.b):
        own = np.diag(left)
        free = own > 1e-12 * np.diag(gram.G)
        free[chosen] = False
        gains = np.where(free, slope**2 / np.where(free, 2.0 * own, 1.0), 0.0)
        best = int(np.flatnonzero(loss - gains <= (loss - gains.max()) * (1 + 1e-9))[0])
        w = solve_exact(gram.subset([*chosen, best]))
        lower = gram.subset([*chosen, best]).half_mse(w)
        if not free[best] or loss - lower < least_gain * loss:
            return
        chosen, loss = [*chosen, best], lower
        yield best, w, loss
        column = left[:, best] / left[best, best]
        slope = slope - column * slope[best]
        left = left - np.outer(column, left[best])


@dataclass
class BlendOptions:
    """How blend weights are fitted.

    solver: 'exact' for the weights of lowest loss plus penalty, 'sgd' for gradient
        descent with the settings below.
    regularizer: None, 'l1' or 'l2'; without one, reg_weight has no effect.
    batch_fraction: the share of rows drawn for each step; 1 uses all of them.
    tol: descent stops once a step changes the weights by less; 0 runs every step.
    """

    solver: str = "exact"
    regularizer: str | None = None
    reg_weight: float = 1.0
    niters: int = 100
    step_size: float = 1.0
    batch_fraction: float = 1.0
    tol: float = 0.001
    seed: int = 42


def fit_prefixes(matrix: DataFrame, num_trees: int, sizes: list[int], options: BlendOptions) -> dict[int, tuple[np.ndarray, float]]:
    """For each k of ``sizes``: the weights of the first k trees and their half-MSE on the matrix.

    Statistics are gathered once for all sizes. Warns where gradient descent ends
    above the loss it began with.
    """
    if options.solver not in ("exact", "sgd"):
        raise ValueError(f"unknown solver {options.solver!r}; use 'exact' or 'sgd'")
    if not 0 < options.batch_fraction <= 1:
        raise ValueError("batch_fraction must be above 0 and at most 1")
    gram = collect_gram(matrix, num_trees)
    descent = {"niters": options.niters, "step_size": options.step_size, "regularizer": options.regularizer, "reg_weight": options.reg_weight, "tol": options.tol}
    batches = None
    if options.solver == "sgd" and options.batch_fraction < 1:
        batches = batch_grams(matrix, num_trees, options.niters, options.batch_fraction, options.seed)
    fitted = {}
    for k in sizes:
        part = gram.prefix(k)
        if options.solver == "exact":
            w = solve_penalized(part, options.regularizer, options.reg_weight)
        elif batches is None:
            w = sgd_full_batch(part, **descent)[0]
        else:
            w = sgd_mini_batch(batches, num_trees, k=k, **descent)[0]
        loss = part.half_mse(w)
        if options.solver == "sgd" and loss > part.c / 2.0:
            warnings.warn(f"gradient descent on {k} trees diverged: half-MSE {loss:.3g} after starting at {part.c / 2.0:.3g}; lower step_size", stacklevel=2)
        fitted[k] = (w, loss)
    return fitted
