"""Landed-line choice, validation and parsing on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from treeblend.operators import lines as OL

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
T1 = dt.datetime(2026, 3, 2, 10, 0, 0)
GOOD = "1,2,3,4,5,6,7,8,9"

# Made-up landed lines covering redeliveries, exact repeats and every bad-line reason.
ROWS = [
    ("landing/a/2026/03/01/f.csv", 1, GOOD, T0),
    ("landing/a/2026/03/01/f.csv", 1, GOOD, T0),
    ("landing/a/2026/03/01/f.csv", 2, "1,2,3", T0),
    ("landing/a/2026/03/01/f.csv", 2, " 2 ,2,3,4,5,6,7,8,9\r", T1),
    ("landing/a/2026/03/01/f.csv", 3, GOOD, T0),
    ("landing/a/2026/03/01/f.csv", 3, "nan,2,3,4,5,6,7,8,9", T1),
    ("landing/a/2026/03/01/f.csv", 4, "   ", T0),
    ("landing/a/2026/03/01/f.csv", 5, "N/A,2,3,4,5,6,7,8,9", T0),
    ("landing/a/2026/03/01/f.csv", 6, "1,2,,4,5,6,7,8,9", T0),
    ("landing/b/ledger.tsv", 1, "1\t2\t3\t4\t5\t6\t7\t8\t-Inf", T0),
    ("landing/b/ledger.tsv", 2, "1\t2\t3\t4\t5\t6\t7\t8\t1e-3", T0),
    ("landing/b/ledger.tsv", 3, GOOD, T0),
    ("landing/a/2026/03/01/f.csv", 7, "9,2,3,4,5,6,7,8,9", T0),
    ("landing/a/2026/03/01/f.csv", 7, "1,2,3,4,5,6,7,8,9", T0),
]


def raw(spark):
    return spark.createDataFrame(ROWS, "file_name string, line_no bigint, value string, landed_at timestamp")


def test_current_lines_latest_then_greatest_value(spark):
    cur = {(r.file_name, r.line_no): r.value for r in OL.current_lines(raw(spark)).collect()}
    assert cur[("landing/a/2026/03/01/f.csv", 2)] == " 2 ,2,3,4,5,6,7,8,9\r"
    assert cur[("landing/a/2026/03/01/f.csv", 3)].startswith("nan")
    assert cur[("landing/a/2026/03/01/f.csv", 7)] == "9,2,3,4,5,6,7,8,9"
    assert len(cur) == 10


def test_quarantine_reasons_in_order(spark):
    bad = {(r.file_name, r.line_no): r.reason for r in OL.quarantine(OL.current_lines(raw(spark))).collect()}
    assert bad == {
        ("landing/a/2026/03/01/f.csv", 3): "not_finite",
        ("landing/a/2026/03/01/f.csv", 4): "blank",
        ("landing/a/2026/03/01/f.csv", 5): "not_a_number",
        ("landing/a/2026/03/01/f.csv", 6): "not_a_number",
        ("landing/b/ledger.tsv", 1): "not_finite",
        ("landing/b/ledger.tsv", 3): "field_count",
    }


def test_good_examples_parse_label_and_features(spark):
    good = {r.row_id: r for r in OL.good_examples(OL.current_lines(raw(spark))).collect()}
    assert set(good) == {
        "landing/a/2026/03/01/f.csv#1",
        "landing/a/2026/03/01/f.csv#2",
        "landing/a/2026/03/01/f.csv#7",
        "landing/b/ledger.tsv#2",
    }
    row = good["landing/a/2026/03/01/f.csv#2"]
    assert row.label == 2.0 and row.features == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    assert good["landing/b/ledger.tsv#2"].features[-1] == 1e-3


def test_parse_numeric_keeps_every_row(spark):
    parsed = OL.parse_numeric(raw(spark)).collect()
    assert len(parsed) == len(ROWS)
    by_value = [(r.values is None) for r in parsed]
    assert sum(by_value) == 6


def test_extract_label_negative_index(spark):
    values = OL.good_line_values(OL.current_lines(raw(spark)))
    out = {r.row_id: r for r in OL.extract_label(values, -1).collect()}
    row = out["landing/a/2026/03/01/f.csv#1"]
    assert row.label == 9.0 and row.features == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    first = {r.row_id: r.label for r in OL.extract_label(values, -9).collect()}
    assert first["landing/a/2026/03/01/f.csv#7"] == 9.0


def test_extract_label_rejects_out_of_range(spark):
    values = OL.good_line_values(OL.current_lines(raw(spark)))
    for bad in (9, -10):
        try:
            OL.extract_label(values, bad)
        except ValueError:
            continue
        raise AssertionError("expected an error")


def test_business_date_and_source(spark):
    from treeblend.functions import lines as L

    df = raw(spark).select(L.source_of(F.col("file_name")).alias("s"), L.business_date_of(F.col("file_name")).alias("d"))
    rows = {(r.s, r.d) for r in df.collect()}
    assert ("a", dt.date(2026, 3, 1)) in rows and ("b", None) in rows
