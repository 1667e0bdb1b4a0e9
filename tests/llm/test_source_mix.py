"""Mixes of small made-up sources, against targets found by repeated resharing."""

import random
import re

from pyspark.sql import functions as F

from treeblend.llm.source_mix import mix, queued_documents, words_taken
from treeblend.session import Workspace

WEIGHT = "(source_no - 1) % 3 + 1"


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reshared(sizes):
    """Targets by source: shares by weight, and what exceeds three times a source goes to the others until none does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_weight = sum(weights[s] for s in names if s not in full)
        above = [s for s in names if s not in full and left * weights[s] > 3 * sizes[s] * open_weight]
        if not above:
            return full | {s: left * weights[s] / open_weight for s in names if s not in full}
        for s in above:
            full[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(full.values())


def made_up(rng):
    """Unequal sources, one of them named by null, with odd texts and repeated rows."""
    rows = [(k, " ".join("w" * rng.randrange(1, 30)), rng.choice(["a", "b", "b", "b", "b", "é", None, "c"])) for k in range(600)]
    odd = [(700, None, "a"), (701, "", "b"), (702, " \t\n\x0b\x0c\r ", "c"), (703, "x y", "small"), (None, "no id", "b"), (None, None, None), (704, None, "empty")]
    return rows + odd + rows[:5] + [(705, "long " * 900, "b")]


def test_sources_come_near_their_targets(spark):
    rows = made_up(random.Random(2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x")).withColumn("upto", F.lit(1))
    found = words_taken(docs, WEIGHT).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["source"] or "") for r in found) == sorted((i or -1, words(t), s or "") for i, t, s in rows)
    sizes = {s: sum(words(t) for _, t, name in rows if name == s) for s in {s for _, _, s in rows}}
    targets = reshared(sizes)
    for source, target in targets.items():
        part = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in part} == {sizes[source]} and all(abs(r["target"] - target) < 1e-6 for r in part)
        assert abs(sum(r["taken"] for r in part) - target) <= max(r["size"] for r in part)
    assert sum(r["taken"] for r in found) == sum(sizes.values()) and all(r["taken"] <= 3 * r["size"] for r in found)
    again = words_taken(docs.repartition(7), WEIGHT).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_every_stretch_of_the_mix_holds_all_sources(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, "w " * rng.randrange(1, 9), "ab"[k % 4 == 0]) for k in range(2000)], "doc_id long, text string, source string")
    mixed = mix(queued_documents(docs, "source_no", Workspace(spark, "test"))).orderBy("begins").collect()
    ends = [r["begins"] + r["words"] for r in mixed]
    assert [r["begins"] for r in mixed] == [0, *ends[:-1]]
    for half in (mixed[: len(mixed) // 2], mixed[len(mixed) // 2 :]):
        second = sum(r["words"] for r in half if r["source_no"] == 2) / sum(r["words"] for r in half)
        assert abs(second - 2 / 3) < 0.02


def test_no_documents_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert words_taken(docs.limit(0), WEIGHT).count() == 0
    assert {(r["taken"], r["target"]) for r in words_taken(docs, WEIGHT).collect()} == {(0, 0.0)}
