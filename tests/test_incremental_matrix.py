"""The stored prediction matrix kept current across landings and restarts."""

import datetime

from pyspark.sql import functions as F

from treeblend.operators import lines as OL
from treeblend.operators import scoring as SC
from treeblend.streaming.matrix import IncrementalMatrix

RAW_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"
NODES = "learner_id int, node_id bigint, depth int, feature_idx int, threshold double, left_id bigint, right_id bigint, value double, n bigint"


def packed_stumps(spark):
    nodes = spark.createDataFrame(
        [
            (0, 0, 0, 0, 5.0, 1, 2, 1.5, 4),
            (0, 1, 1, None, None, None, None, 1.0, 2),
            (0, 2, 1, None, None, None, None, 2.0, 2),
            (1, 0, 0, None, None, None, None, 0.5, 4),
        ],
        NODES,
    )
    scales = spark.createDataFrame([], "model_id string, feature_idx int, max_value double")
    return SC.pack_models(["stumps"], nodes.withColumn("model_id", F.lit("stumps")), scales)


def line(label, first):
    return ",".join(str(v) for v in [label, first, 1, 2, 3, 4, 5, 6, 7])


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/raw_lines.parquet")


def brute_force(spark, folder, packed):
    raw = spark.read.parquet(f"{folder}/raw_lines.parquet")
    good = OL.good_examples(OL.current_lines(raw))
    return sorted((r["row_id"], r["label"], tuple(r["preds"])) for r in SC.prediction_matrix(good, packed).collect())


def test_matrix_follows_redeliveries_across_restarts(spark, scratch):
    folder = f"{scratch}/tables"
    out = f"{scratch}/out"
    t0 = datetime.datetime(2026, 3, 1, 8)
    t1 = t0 + datetime.timedelta(hours=5)
    earlier = t0 - datetime.timedelta(hours=5)
    packed = packed_stumps(spark)
    land(
        spark,
        folder,
        [
            ("a/2026-03-01/f.csv", 1, line(10.0, 3.0), t0),
            ("a/2026-03-01/f.csv", 2, line(20.0, 9.0), t0),
            ("a/2026-03-01/f.csv", 2, line(20.0, 9.0), t0),  # an exact repeat
            ("a/2026-03-01/f.csv", 3, "label,x1,x2", t0),  # a header: bad
            ("b/2026-03-01/g.tsv", 1, "\t".join(["5", "1"] + ["0"] * 7), t0),
        ],
    )
    IncrementalMatrix(spark, folder, packed, out, buckets=4).run()
    first = IncrementalMatrix(spark, folder, packed, out, buckets=4).matrix()
    assert sorted(r["row_id"] for r in first.collect()) == ["a/2026-03-01/f.csv#1", "a/2026-03-01/f.csv#2", "b/2026-03-01/g.tsv#1"]
    land(
        spark,
        folder,
        [
            ("a/2026-03-01/f.csv", 1, line(11.0, 7.0), t1),  # changed content
            ("a/2026-03-01/f.csv", 2, "nan,1,2,3,4,5,6,7,8", t1),  # turns bad
            ("a/2026-03-01/f.csv", 3, line(30.0, 1.0), t1),  # turns good
            ("b/2026-03-01/g.tsv", 1, line(99.0, 9.0), earlier),  # older: loses
            ("c/2026-03-02/h.csv", 1, line(1.0, 6.0), t1),
        ],
    )
    IncrementalMatrix(spark, folder, packed, out, buckets=4).run()
    again = IncrementalMatrix(spark, folder, packed, out, buckets=4)
    got = sorted((r["row_id"], r["label"], tuple(r["preds"])) for r in again.matrix().collect())
    assert got == brute_force(spark, folder, packed)
    assert [g[0] for g in got] == ["a/2026-03-01/f.csv#1", "a/2026-03-01/f.csv#3", "b/2026-03-01/g.tsv#1", "c/2026-03-02/h.csv#1"]
    assert dict((g[0], g[2]) for g in got)["a/2026-03-01/f.csv#1"] == (2.0, 0.5)
    again.run()  # nothing new: unchanged
    assert sorted((r["row_id"], r["label"], tuple(r["preds"])) for r in again.matrix().collect()) == got


def test_replayed_batch_changes_nothing(spark, scratch):
    folder = f"{scratch}/tables"
    out = f"{scratch}/out"
    t0 = datetime.datetime(2026, 3, 1, 8)
    rows = [("a/2026-03-01/f.csv", i, line(float(i), float(i)), t0) for i in range(1, 30)]
    land(spark, folder, rows)
    packed = packed_stumps(spark)
    inc = IncrementalMatrix(spark, folder, packed, out, buckets=4)
    batch = spark.createDataFrame(rows, RAW_SCHEMA)
    inc.merge_batch(batch, 0)
    once = sorted(tuple(r) for r in inc.matrix().collect())
    inc.merge_batch(batch, 0)
    assert sorted(tuple(r) for r in inc.matrix().collect()) == once
    assert len(once) == 29
