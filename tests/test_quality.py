"""Example-quality reports on small hand-built tables with awkward values."""

import math

from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from treeblend.plans import quality

SCHEMA = StructType(
    [
        StructField("row_id", StringType()),
        StructField("label", DoubleType()),
        StructField("features", ArrayType(DoubleType())),
    ]
)
NAN = float("nan")
INF = float("inf")
EIGHT = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_duplicates_treat_signed_zero_and_nan_as_equal(spark):
    rows = [
        ("b", 1.0, [0.0, NAN]),
        ("a", 1.0, [-0.0, NAN]),
        ("c", 1.0, [0.0, NAN, 1.0]),  # longer vector: not a copy
        ("d", 2.0, [0.0, NAN]),  # other label: not a copy
        ("e", None, [0.0, NAN]),  # null label: left out
        ("f", 3.0, [None, 1.0]),  # null element: left out
        ("g", 3.0, [None, 1.0]),
        ("h", NAN, [5.0]),
        ("i", NAN, [5.0]),
    ]
    got = sorted(tuple(r) for r in quality.duplicate_groups(frame(spark, rows)).collect())
    assert got[0] == ("a", 2, 1.0)
    assert got[1][:2] == ("h", 2) and math.isnan(got[1][2])
    assert len(got) == 2


def test_conflicts_need_two_distinct_labels_on_clean_rows(spark):
    neg = [-0.0] + EIGHT[1:]
    pos = [0.0] + EIGHT[1:]
    rows = [
        ("r2", 1.0, pos),
        ("r1", 2.0, neg),
        ("r3", 2.0, pos),
        ("r4", INF, pos),  # infinite label: left out
        ("r5", 5.0, EIGHT),
        ("r6", 5.0, EIGHT),  # same label twice: no conflict
        ("r7", 1.0, EIGHT[:7]),  # wrong width: left out
    ]
    got = [tuple(r) for r in quality.label_conflicts(frame(spark, rows)).collect()]
    assert got == [("r1", 3, 2, 1.0, 2.0)]


def test_first_defect_wins(spark):
    rows = [
        ("a", None, None),
        ("b", NAN, [1.0]),
        ("c", 1.0, None),
        ("d", 1.0, EIGHT[:7]),
        ("e", 1.0, EIGHT[:7] + [None]),
        ("f", 1.0, EIGHT[:7] + [INF]),
        ("g", 1.0, EIGHT),
        ("h", 1.0, EIGHT),
        ("A", None, EIGHT),
    ]
    got = {r["defect"]: (r["rows"], r["example_row_id"]) for r in quality.defect_counts(frame(spark, rows)).collect()}
    assert got == {
        "null_label": (2, "A"),
        "nonfinite_label": (1, "b"),
        "wrong_width": (2, "c"),
        "null_feature": (1, "e"),
        "nonfinite_feature": (1, "f"),
        "clean": (2, "g"),
    }


def test_cardinality_within_bound_of_exact(spark):
    rows = [(f"r{i}", float(i % 700), [float(i % 997), float(i % 3)]) for i in range(5000)]
    rows += [("n1", None, [None, 1.0]), ("n2", 1.0, [1.0, None]), ("n3", 1.0, [1.0]), ("n4", 1.0, [NAN, 1.0])]
    exact_vectors = len({(i % 997, i % 3) for i in range(5000)}) + 4
    row = quality.cardinality(frame(spark, rows)).collect()[0]
    assert row["rows"] == 5004
    assert abs(row["distinct_vectors"] - exact_vectors) <= 0.05 * exact_vectors
    assert abs(row["distinct_labels"] - 700) <= 0.05 * 700
