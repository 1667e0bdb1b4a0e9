"""The three jobs from text files to a learning curve, on small made-up files."""

import hashlib
import os
import random

import numpy as np
import pytest

from treeblend.operators.trees import TreeParams
from treeblend.operators.weights import BlendOptions
from treeblend.plans.stored_runs import evaluate_stored, prepare_text, train_stored
from treeblend.sources import storage, text_files
from treeblend.sources.text_files import read_numeric_text


def write(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write("".join(line + "\n" for line in lines))
    return folder


def draw(row_id):
    return int(hashlib.md5(f"42:split:{row_id}".encode()).hexdigest()[:8], 16) / 2**32


def made_up_lines(count, separator):
    rng = random.Random(1)
    rows = [[rng.uniform(-2, 2), rng.randrange(9), -rng.random()] for _ in range(count)]
    return [separator.join(f"{v:.3f}" for v in (3 * a + (b > 4) + rng.gauss(0, 0.1), a, b, c)) for a, b, c in rows]


def test_ids_do_not_depend_on_files_or_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_files, "REPEATS_AT_ONCE", 3)
    lines = ["1,2,3", "4,5e-1,-6", "1,2,3", " 7 ,8,9\r"] + ["0,0,0"] * 8
    one = read_numeric_text(spark, write(f"{scratch}/one", {"a": lines}), "c").collect()
    two = read_numeric_text(spark, write(f"{scratch}/two", {"b": lines[::2], "c": lines[1::2]}), "c").collect()
    assert sorted(map(str, one)) == sorted(map(str, two))
    repeated = hashlib.md5(b"0,0,0").hexdigest()
    assert {r["row_id"] for r in one if r["values"] == [0, 0, 0]} == {f"{repeated}-{k}" for k in range(8)}
    assert len(one) == 12 and [4.0, 0.5, -6.0] in [r["values"] for r in one] and [7.0, 8.0, 9.0] in [r["values"] for r in one]


@pytest.mark.parametrize("line, message", [("1,2", "fields"), ("1,2,x", "finite"), ("1,2,nan", "finite"), ("1,2,1e999", "finite"), ("1,,3", "finite"), ("", "fields")])
def test_bad_lines_and_separators_are_refused(spark, scratch, line, message):
    path = write(f"{scratch}/bad", {"a": ["1,2,3", line, "4,5,6"]})
    with pytest.raises(ValueError, match=message):
        read_numeric_text(spark, path, "c")
    with pytest.raises(ValueError, match="separator"):
        read_numeric_text(spark, path, ";")


def test_prepared_rows_are_split_and_scaled(spark, scratch):
    lines = made_up_lines(300, "\t")
    path = write(f"{scratch}/tabs", {"a": lines})
    rows = prepare_text(spark, path, f"{scratch}/prepared", "t", label_index=-4, test_ratio=0.3).collect()
    values = {f"{hashlib.md5(line.encode()).hexdigest()}-0": [float(v) for v in line.split("\t")] for line in lines}
    assert {r["row_id"]: r["is_test"] for r in rows} == {k: draw(k) <= 0.3 for k in values}
    largest = np.max([v[1:] for k, v in values.items() if draw(k) > 0.3], axis=0)
    for r in rows:
        assert r["label"] == values[r["row_id"]][0] and np.allclose(r["features"], np.array(values[r["row_id"]][1:]) / largest)
    last = prepare_text(spark, path, f"{scratch}/unscaled", "t", label_index=-1, normalize=False).collect()
    assert all([*r["features"], r["label"]] == values[r["row_id"]] for r in last)
    with pytest.raises(ValueError, match="no lines"):
        prepare_text(spark, write(f"{scratch}/none", {"a": []}), f"{scratch}/nothing")


def test_a_stored_run_is_evaluated_without_growing_trees(spark, scratch, monkeypatch):
    prepared, run = f"{scratch}/prepared", f"{scratch}/run"
    prepare_text(spark, write(f"{scratch}/commas", {"a": made_up_lines(400, ",")}), prepared)
    train_stored(spark, prepared, run, 4, TreeParams(max_depth=3, min_samples_leaf=5, max_features=2))
    monkeypatch.setattr("treeblend.operators.trees.grow_and_place", None)
    curve = {r["num_learners"]: r for r in evaluate_stored(spark, prepared, run, increment=2).collect()}
    assert set(curve) == {2, 4} and {r["train_rows"] + r["test_rows"] for r in curve.values()} == {400}
    matrix = storage.load_matrix(spark, f"{run}/matrix", 4).collect()
    h, y = np.array([r["preds"] for r in matrix]), np.array([r["label"] for r in matrix])
    for k, r in curve.items():
        w = np.linalg.lstsq(h[:, :k], y, rcond=None)[0]
        assert abs(r["train_half_mse"] - np.mean((h[:, :k] @ w - y) ** 2) / 2) < 1e-9
        assert r["test_half_mse"] < np.var(y) / 2
    assert curve[4]["train_half_mse"] <= curve[2]["train_half_mse"] + 1e-12 <= np.var(y) / 2
    saved = storage.load_models(spark, run).weights.orderBy("learner_id").collect()
    assert np.allclose([r["weight"] for r in saved], np.linalg.lstsq(h, y, rcond=None)[0])


def test_descent_that_diverges_is_reported(spark, scratch):
    prepared, run = f"{scratch}/prepared", f"{scratch}/run"
    prepare_text(spark, write(f"{scratch}/commas", {"a": [f"{100 * k},{k}" for k in range(60)]}), prepared)
    with pytest.warns(UserWarning, match="diverged"):
        train_stored(spark, prepared, run, 2, TreeParams(max_depth=2), BlendOptions(solver="sgd"))
    with pytest.warns(UserWarning, match="diverged"):
        evaluate_stored(spark, prepared, run, 1, BlendOptions(solver="sgd", step_size=1.0, batch_fraction=0.5, tol=0))
    slow = evaluate_stored(spark, prepared, run, 1, BlendOptions(solver="sgd", step_size=1e-8, regularizer="l2")).collect()
    assert len(slow) == 2
