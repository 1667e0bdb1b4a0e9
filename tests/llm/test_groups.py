"""Near-duplicate documents, vectors and lines against brute-force versions."""

import random
import re

import numpy as np

from treeblend.llm.components import connected_components
from treeblend.llm.embedding_neighbours import audited_recall, linked_vectors
from treeblend.session import Workspace

WORDS = [f"w{k}" for k in range(400)]


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert dict(map(tuple, found.collect())) == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)}


def test_vector_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    rows = [(base[k % 60] + rng.standard_normal(16) * 0.12).tolist() for k in range(300)] + [base[0].tolist()] * 3
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = linked_vectors(vectors, 0.9)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    truth = smallest_reachable(range(len(rows) + len(odd)), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    links = near.sum(axis=1).tolist() + [0] * len(odd)
    assert sum(got[k] == (links[k], truth[k]) for k in got) >= 0.98 * len(got)
    assert all(got[k] == (0, k) for k in range(len(rows), len(got)))
    assert audited_recall(vectors, found, 0.9) >= 0.9


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_dense_clumps_that_are_linked_form_one_group(spark):
    rng = np.random.default_rng(5)
    first, second = np.eye(32)[0], 0.93 * np.eye(32)[0] + (1 - 0.93**2) ** 0.5 * np.eye(32)[1]
    rows = [(centre + rng.standard_normal(32) * 0.01).tolist() for centre in (first, second) for _ in range(30)]
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()
    found = linked_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), 0.9)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {k: (links[k], 0) for k in range(60)}
