"""Blend-weight statistics and solvers against direct NumPy computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeblend.functions.draws import keyed_uniform, numbers_drawn
from treeblend.operators import weights as W


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(3)
    h = rng.normal(size=(50, 3))
    y = h @ np.array([0.5, -1.0, 2.0]) + rng.normal(scale=0.3, size=50)
    return h, y


def frame(spark, h, y):
    rows = [(f"r{i}", float(y[i]), [float(v) for v in h[i]]) for i in range(len(y))]
    return spark.createDataFrame(rows, "row_id string, label double, preds array<double>")


def test_gram_matches_numpy(spark, matrix):
    h, y = matrix
    g = W.collect_gram(frame(spark, h, y), 3)
    assert g.n == 50
    np.testing.assert_allclose(g.G, h.T @ h / 50, rtol=1e-12)
    np.testing.assert_allclose(g.b, h.T @ y / 50, rtol=1e-12)
    assert g.c == pytest.approx(float(y @ y) / 50)


def test_exact_weights_are_least_squares(spark, matrix):
    h, y = matrix
    w = W.solve_exact(W.collect_gram(frame(spark, h, y), 3))
    want, *_ = np.linalg.lstsq(h, y, rcond=None)
    np.testing.assert_allclose(w, want, rtol=1e-8)


def brute_sgd(h, y, niters, step, reg=None, lam=0.0, tol=0.0):
    w = np.zeros(h.shape[1])
    steps = 0
    for t in range(1, niters + 1):
        g = h.T @ (h @ w - y) / len(y)
        eta = step / math.sqrt(t)
        if reg == "l2":
            new = (1 - eta * lam) * w - eta * g
        elif reg == "l1":
            v = w - eta * g
            new = np.sign(v) * np.maximum(np.abs(v) - eta * lam, 0)
        else:
            new = w - eta * g
        steps = t
        stop = t > 1 and tol > 0 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w, steps


@pytest.mark.parametrize("reg,lam", [(None, 0.0), ("L2", 0.1), ("l1", 0.05)])
def test_full_batch_descent_matches_brute_force(spark, matrix, reg, lam):
    h, y = matrix
    g = W.collect_gram(frame(spark, h, y), 3)
    w, steps, _ = W.sgd_full_batch(g, 100, 0.1, reg, lam, tol=0.001)
    want, want_steps = brute_sgd(h, y, 100, 0.1, reg and reg.lower(), lam, tol=0.001)
    assert steps == want_steps
    np.testing.assert_allclose(w, want, rtol=1e-9, atol=1e-12)


def test_half_mse_from_statistics(spark, matrix):
    h, y = matrix
    g = W.collect_gram(frame(spark, h, y), 3)
    w = np.array([0.3, 0.1, -0.2])
    assert g.half_mse(w) == pytest.approx(float(np.mean((h @ w - y) ** 2) / 2), rel=1e-10)
    assert g.prefix(2).half_mse(w[:2]) == pytest.approx(float(np.mean((h[:, :2] @ w[:2] - y) ** 2) / 2), rel=1e-10)


def test_divergence_reports_infinity(spark, matrix):
    h, y = matrix
    g = W.collect_gram(frame(spark, h * 1e3, y), 3)
    _, _, (losses, norms) = W.sgd_full_batch(g, 100, 1.0, None, 0.0, tol=0.0, trace=True)
    assert len(losses) == 101 and losses[-1] > losses[0]
    assert all(v == math.inf or v >= 0 for v in losses)


def test_minibatch_matches_brute_force(spark, matrix):
    import hashlib

    h, y = matrix
    grams = W.batch_grams(frame(spark, h, y), 3, 20, 0.3, seed=42)
    w, _ = W.sgd_mini_batch(grams, 3, 20, 0.05, None, 0.0, tol=0.0)
    want = np.zeros(3)
    for t in range(1, 21):
        pick = [
            i
            for i in range(len(y))
            if int(hashlib.md5(f"42:batch:r{i}:{t}".encode()).hexdigest()[:8], 16) / 2**32 < 0.3
        ]
        if not pick:
            continue
        g = h[pick].T @ (h[pick] @ want - y[pick]) / len(pick)
        want = want - 0.05 / math.sqrt(t) * g
    np.testing.assert_allclose(w, want, rtol=1e-9)


def test_numbers_drawn_in_a_task_equal_the_draws_of_columns(spark):
    keys = spark.createDataFrame([("a",), ("é:1",), ("",), (None,)], "row_id string")
    draws = keys.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(300)))).withColumn("u", keyed_uniform(42, "batch", "row_id", "t")).collect()
    for share in (0.0, 1e-9, 0.1, draws[0]["u"], 1.0):
        for key in ("a", "é:1", "", None):
            assert numbers_drawn(share, 300, 42, "batch", key) == sorted(r["t"] for r in draws if r["row_id"] == key and r["u"] < share)


def test_grams_by_key_handle_widths(spark):
    rows = [("a", 1.0, [1.0, 2.0]), ("a", 2.0, [0.0, 1.0]), ("b", 3.0, [2.0])]
    df = spark.createDataFrame(rows, "k string, label double, preds array<double>")
    grams = W.grams_by_key(df, "k")
    np.testing.assert_allclose(grams["a"].G, np.array([[1.0, 2.0], [2.0, 5.0]]) / 2)
    assert grams["b"].b[0] == 6.0 and grams["b"].n == 1


def test_regularizer_names():
    assert W.normalize_regularizer(None) is None
    assert W.normalize_regularizer("None") is None
    assert W.normalize_regularizer("L1") == "l1"
    with pytest.raises(ValueError):
        W.normalize_regularizer("elastic")


def test_forward_selection_equals_fitting_every_candidate():
    rng = np.random.default_rng(4)
    h = rng.normal(size=(300, 7))
    h[:, 5] = h[:, 2]  # an exact copy never helps twice
    y = h @ np.array([0.1, 0.0, 2.0, -1.0, 0.5, 0.0, 0.01]) + rng.normal(scale=0.3, size=300)
    gram = W.Gram(h.T @ h / 300, h.T @ y / 300, float(y @ y / 300), 300)

    def loss_of(trees):
        return np.mean((h[:, trees] @ np.linalg.lstsq(h[:, trees], y, rcond=None)[0] - y) ** 2) / 2

    chosen, loss = [], np.mean(y**2) / 2
    for learner, w, found in W.forward_selection(gram, 0.001):
        losses = {j: loss_of([*chosen, j]) for j in range(7) if j not in chosen}
        want = min(j for j in losses if losses[j] <= min(losses.values()) * (1 + 1e-9))
        assert learner == want and abs(found - losses[want]) < 1e-9 and len(w) == len(chosen) + 1
        assert loss - found >= 0.001 * loss
        chosen, loss = [*chosen, learner], found
    assert {2, 3, 4} <= set(chosen) and 5 not in chosen
    assert loss - min(loss_of([*chosen, j]) for j in range(7) if j not in chosen) < 0.001 * loss
    assert not list(W.forward_selection(W.Gram(np.zeros((2, 2)), np.zeros(2), 1.0, 5), 0.001))
