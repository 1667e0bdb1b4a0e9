"""Tree growing checked against a brute-force least-squares tree on small data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeblend.operators import trees as T
from treeblend.session import Workspace


def brute_force_tree(x, y, max_depth, min_leaf=1, min_split=2, allowed=None, cuts=None):
    """Level-by-level CART with dense numbering: returns {node_id: (depth, feat, thr, n, value)}."""
    nodes = {}
    frontier = [(0, np.arange(len(y)))]
    next_id = 1
    depth = 0
    while frontier:
        new_frontier = []
        for node_id, idx in frontier:
            t = y[idx]
            best = None
            can = (max_depth is None or depth < max_depth) and len(idx) >= min_split and t.min() != t.max()
            if can:
                for j in range(x.shape[1]):
                    if allowed is not None and j not in allowed(node_id):
                        continue
                    v = x[idx, j]
                    cands = sorted(set(v)) if cuts is None else [c for c in cuts[j] if c < v.max()]
                    vals = sorted(set(v))
                    for a, b in zip(vals, vals[1:]) if cuts is None else [(c, None) for c in cands]:
                        thr = (a + b) / 2 if cuts is None else a
                        left = v <= thr
                        nl, nr = left.sum(), (~left).sum()
                        if nl < min_leaf or nr < min_leaf:
                            continue
                        score = t[left].sum() ** 2 / nl + t[~left].sum() ** 2 / nr
                        if best is None or score > best[0] + 1e-12:
                            best = (score, j, thr, left)
            if best is None:
                nodes[node_id] = (depth, None, None, len(idx), t.mean())
            else:
                _, j, thr, left = best
                nodes[node_id] = (depth, j, thr, len(idx), t.mean())
                new_frontier.append((next_id, idx[left]))
                new_frontier.append((next_id + 1, idx[~left]))
                next_id += 2
        frontier = new_frontier
        depth += 1
    return nodes


def gain(t, left):
    return t[left].sum() ** 2 / left.sum() + t[~left].sum() ** 2 / (~left).sum()


def check_gain_maximal(tree, x, y, allowed):
    """Each split uses an allowed feature and its gain is the best allowed within 1e-9."""
    members = {0: np.arange(len(y))}
    for node_id in sorted(tree):
        r = tree[node_id]
        idx = members[node_id]
        assert r.n == len(idx)
        assert r.value == pytest.approx(y[idx].mean(), rel=1e-9, abs=1e-12)
        if r.feature_idx is None:
            continue
        assert r.feature_idx in allowed(node_id)
        left = x[idx, r.feature_idx] <= r.threshold
        chosen = gain(y[idx], left)
        best = max(
            gain(y[idx], x[idx, j] <= (a + b) / 2)
            for j in allowed(node_id)
            for a, b in zip(sorted(set(x[idx, j])), sorted(set(x[idx, j]))[1:])
        )
        assert chosen >= best - 1e-9 * abs(best)
        members[r.left_id] = idx[left]
        members[r.right_id] = idx[~left]


def make_rows(spark, x, ys):
    rows = []
    for m, y in enumerate(ys):
        for i in range(len(y)):
            rows.append((m, float(y[i]), [float(v) for v in x[i]]))
    return spark.createDataFrame(rows, "learner_id int, target double, features array<double>")


def grown(spark, x, ys, params):
    nodes = T.grow_trees(make_rows(spark, x, ys), params, x.shape[1]).collect()
    out = {}
    for r in nodes:
        out.setdefault(r.learner_id, {})[r.node_id] = r
    return out


def assert_same(got, want, strict=True):
    """Same nodes, counts and values; with ``strict``, also the same split features.

    Small nodes can have several features that cut their rows identically;
    such ties may go either way, and then only the partition must agree.
    """
    assert set(got) == set(want)
    for node_id, (depth, feat, thr, n, value) in want.items():
        r = got[node_id]
        assert r.depth == depth and r.n == n
        assert r.value == pytest.approx(value, rel=1e-9, abs=1e-12)
        assert (r.feature_idx is None) == (feat is None)
        if strict or r.feature_idx == feat:
            assert r.feature_idx == feat
        else:
            continue
        if thr is None:
            assert r.threshold is None and r.left_id is None
        else:
            assert r.threshold == pytest.approx(thr, rel=1e-12)


@pytest.fixture(autouse=True, params=[0, 45, 1_000_000])
def subtree_values(request, monkeypatch):
    """Grows every tree level by level, with subtrees finished from 15 rows of 3 values on, and whole in one task."""
    monkeypatch.setattr(T, "SUBTREE_VALUES", request.param)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 3)).round(3)
    y0 = (x[:, 0] > 0) * 2.0 + x[:, 1] + rng.normal(scale=0.1, size=60)
    y1 = np.where(rng.random(60) < 0.5, -y0, y0)
    return x, [y0, y1]


def test_exact_trees_match_brute_force(spark, data):
    x, ys = data
    got = grown(spark, x, ys, T.TreeParams(max_depth=3))
    for m, y in enumerate(ys):
        assert_same(got[m], brute_force_tree(x, y, 3))


@pytest.fixture()
def many_blocks(spark):
    """Keeps small blocks apart, so a feature's values lie in several of them as they do in large inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_sums_over_several_blocks_match_brute_force(spark, data, many_blocks):
    x, ys = data
    got = grown(spark, x, ys, T.TreeParams(max_depth=3))
    for m, y in enumerate(ys):
        assert_same(got[m], brute_force_tree(x, y, 3))
    limited = grown(spark, x, ys, T.TreeParams(max_depth=4, min_samples_leaf=7))
    for m, y in enumerate(ys):
        assert_same(limited[m], brute_force_tree(x, y, 4, min_leaf=7))


def test_leaf_and_split_limits(spark, data):
    x, ys = data
    got = grown(spark, x, ys, T.TreeParams(max_depth=4, min_samples_leaf=7, min_samples_split=20))
    for m, y in enumerate(ys):
        want = brute_force_tree(x, y, 4, min_leaf=7, min_split=20)
        assert_same(got[m], want)
        for r in got[m].values():
            assert r.n >= 7
            if r.left_id is not None:
                assert r.n >= 20


def test_unlimited_depth_reproduces_targets(spark, data):
    x, ys = data
    got = grown(spark, x, ys[:1], T.TreeParams(max_depth=None))
    tree = got[0]
    y = ys[0]
    leaves = [r for r in tree.values() if r.left_id is None]
    assert sum(r.n for r in leaves) == len(y)
    for r in tree.values():
        if r.left_id is not None:
            assert tree[r.left_id].n + tree[r.right_id].n == r.n
            assert tree[r.left_id].depth == r.depth + 1
    # Feature vectors are distinct, so the grown tree reproduces every target.
    for i in range(len(y)):
        node = tree[0]
        while node.left_id is not None:
            node = tree[node.left_id] if x[i, node.feature_idx] <= node.threshold else tree[node.right_id]
        assert node.value == pytest.approx(y[i], abs=1e-12)


def test_rows_without_target_reach_leaves_but_do_not_shape_trees(spark, data):
    x, ys = data
    rows = make_rows(spark, x, ys).withColumn("held", F.lit(False))
    extra = np.array([[-9.0, 0.0, 0.0], [0.1, 0.2, 0.3], [9.0, 9.0, 9.0]])
    held = make_rows(spark, extra, [np.zeros(3), np.zeros(3)]).withColumn("target", F.lit(None).cast("double")).withColumn("held", F.lit(True))
    every = rows.unionByName(held).withColumn("x", F.col("features"))
    nodes, placed = T.grow_and_place(every, T.TreeParams(max_depth=2), 3, keep=("held", "x"))
    trees = {}
    for r in nodes.collect():
        trees.setdefault(r.learner_id, {})[r.node_id] = r
    alone = grown(spark, x, ys, T.TreeParams(max_depth=2))
    assert {m: {k: tuple(r) for k, r in tree.items()} for m, tree in trees.items()} == {
        m: {k: tuple(r) for k, r in tree.items()} for m, tree in alone.items()
    }
    found = placed.collect()
    assert len(found) == 2 * (len(x) + len(extra)) and sum(r.held for r in found) == 2 * len(extra)
    for r in found:
        node = trees[r.learner_id][0]
        while node.left_id is not None:
            node = trees[r.learner_id][node.left_id if r.x[node.feature_idx] <= node.threshold else node.right_id]
        assert r.value == node.value


def test_max_features_uses_keyed_subset(spark, data):
    import hashlib

    x, ys = data

    def allowed_for(m):
        def allowed(node_id):
            draws = []
            for j in range(x.shape[1]):
                text = f"42:feature:{m}:{node_id}:{j}"
                draws.append((int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32, j))
            return {j for _, j in sorted(draws)[:2]}

        return allowed

    got = grown(spark, x, ys, T.TreeParams(max_depth=3, max_features=2, seed=42))
    for m, y in enumerate(ys):
        check_gain_maximal(got[m], x, y, allowed_for(m))


def test_binned_thresholds_are_cut_points(spark, data):
    x, ys = data
    cuts = [sorted(set(np.quantile(x[:, j], [0.25, 0.5, 0.75]).round(3))) for j in range(x.shape[1])]
    got = grown(spark, x, ys, T.TreeParams(max_depth=2, cuts=cuts))
    for m, y in enumerate(ys):
        assert_same(got[m], brute_force_tree(x, y, 2, cuts=cuts))


def test_constant_targets_make_one_leaf(spark):
    x = np.arange(10, dtype=float).reshape(-1, 1)
    got = grown(spark, x, [np.ones(10)], T.TreeParams(max_depth=3))
    assert list(got[0]) == [0] and got[0][0].left_id is None and got[0][0].value == 1.0


def test_quantile_cuts_are_values(spark, data):
    x, _ = data
    df = spark.createDataFrame([([float(v) for v in row],) for row in x], "features array<double>")
    cuts = T.quantile_cuts(df, 3, bins=4)
    for j in range(3):
        assert set(cuts[j]) <= set(x[:, j])
        assert cuts[j] == sorted(cuts[j])
    assert F  # the module uses Spark functions through the operators


def test_only_drawn_features_become_candidates(spark, data, monkeypatch):
    rows = spark.createDataFrame([(0, 0, float(k % 5), [float(k * j % 11) for j in range(1, 7)]) for k in range(40)], "learner_id int, node_id long, target double, features array<double>")
    seen = []
    monkeypatch.setattr(T, "_running_sums", lambda agg, space, found=T._running_sums: seen.append(agg) or found(agg, space))
    T._level_decisions(rows, T.TreeParams(max_features=2), 6, False, Workspace(spark, "candidates")).collect()
    assert seen[0].select("feature_idx").distinct().count() == 2
