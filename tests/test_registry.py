"""Retraining every model family on a small hand-built registry and example table."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeblend.operators import weights as W
from treeblend.plans import registry
from treeblend.sources import storage

REGISTRY_SCHEMA = (
    "model_id string, model_name string, version int, trained_at timestamp, num_learners int, "
    "max_depth int, min_samples_leaf int, regularizer string, reg_weight double, label_index int, "
    "test_ratio double, seed bigint, notes string"
)


def examples(spark):
    rows = []
    for i in range(300):
        x = [((i * 7 + j * 13) % 50) / 10.0 for j in range(8)]
        rows.append((f"r{i:03d}", 3.0 * x[0] - 2.0 * (x[1] > 2.5) + 1.0, x))
    rows.append(("bad1", None, [1.0] * 8))  # left out: no label
    rows.append(("bad2", 1.0, [1.0] * 7))  # left out: seven features
    return spark.createDataFrame(rows, "row_id string, label double, features array<double>")


def test_penalized_solutions_minimise_their_objectives():
    rng = np.random.default_rng(3)
    h = rng.normal(size=(200, 4))
    y = h @ np.array([1.0, -2.0, 0.0, 0.5]) + rng.normal(scale=0.1, size=200)
    gram = W.Gram(h.T @ h / 200, h.T @ y / 200, float(y @ y / 200), 200)
    for reg, lam in (("l2", 0.3), ("L1", 0.2), (None, 0.0)):
        w = W.solve_penalized(gram, reg, lam)
        best = gram.half_mse(w) + W.penalty(w, reg, lam)
        for _ in range(50):
            nearby = w + rng.normal(scale=0.01, size=4)
            assert gram.half_mse(nearby) + W.penalty(nearby, reg, lam) >= best - 1e-9
    w1 = W.solve_penalized(gram, "l1", 0.2)
    assert w1[2] == 0.0


@pytest.mark.parametrize("noise", [0.0, 1e-7, 1e-3, 0.5])
def test_l1_weights_of_nearly_equal_trees_are_optimal(noise):
    # Made-up outputs: 60 trees that all say nearly the same, some with the sign flipped.
    rng = np.random.default_rng(6)
    y = rng.normal(size=400) * 10 + 5
    shared = 0.8 * y + rng.normal(size=400)
    h = shared[:, None] * rng.choice([1.0, -1.0], 60) * rng.uniform(0.2, 1.0, 60) + noise * rng.normal(size=(400, 60))
    gram = W.Gram(h.T @ h / 400, h.T @ y / 400, float(y @ y / 400), 400)
    for lam in (1e-6, 0.01, 1.0, 50.0, 1e5):
        w = W.solve_l1(gram, lam)
        assert W.l1_gap(gram, w, lam) <= 1e-7 * gram.c
        slope = gram.b - gram.G @ w
        assert np.abs(slope).max() <= lam + 1e-4 and np.abs(slope - lam * np.sign(w))[w != 0].max(initial=0) < 1e-4
    assert not W.solve_l1(gram, 1e5).any()
