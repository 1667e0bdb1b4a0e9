"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from treeblend.llm import ranked_search
from treeblend.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_by_scoring_all(docs, items, most):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * c.total() * n_docs // max(1, total)
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))), c[t]) for t in terms(text) if t in c)
            if score := sum(w * (1_000_000_000 * tf // (1000 * tf + 8 * m)) for w, tf in weights):
                scores.append((-score, doc is None, doc))
        yield from ((item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:most]))


@pytest.mark.parametrize("shard_terms", [ranked_search.SHARD_TERMS, 3000])
def test_hits_equal_those_of_scoring_all(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", shard_terms)
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "é", "日本", "A1b"]
    shares = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [(k * 3 % 1000, " ".join(rng.choices(vocabulary, shares, k=rng.randrange(1, 60)))) for k in range(1000)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w250 w251"), (2003, "w1 " * 30000), *docs[:20], *((3000 + k, "W7-w9") for k in range(40))]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for k in range(40)] + [(50, "w7 w9 w9"), (51, None), (52, "nowhere"), (53, " "), (54, "w1")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    found = best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    want = list(best_by_scoring_all(docs, items, 10))
    assert sorted(found, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2]) and len({r[0] for r in want}) == 42


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (2, "c"), (None, "z"), (4, "q")], "item_id long, text string")
    whole = sorted(map(str, best_documents(docs, items, 10).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 2)
    assert sorted(map(str, best_documents(docs, items, 10).collect())) == whole and len(whole) == 4
    assert best_documents(docs.limit(0), items, 10).count() == best_documents(docs, items.limit(0), 10).count() == 0
