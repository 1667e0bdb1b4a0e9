"""Restartable ingestion: stopping and resuming gives the one-run result."""

import datetime as dt
import os

from treeblend.operators import lines as OL
from treeblend.plans import streams
from treeblend.streaming.ingest import LineIngestion

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
T1 = dt.datetime(2026, 3, 3, 10, 0, 0)
SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"

# Made-up deliveries: the second batch redelivers one line as bad and one as changed.
FIRST = [
    ("landing/a/2026/03/01/f.csv", 1, "1,2,3,4,5,6,7,8,9", T0),
    ("landing/a/2026/03/01/f.csv", 2, "2,2,3,4,5,6,7,8,9", T0),
    ("landing/a/2026/03/01/f.csv", 3, "3,2,3,4,5,6,7,8,9", T0),
]
SECOND = [
    ("landing/a/2026/03/01/f.csv", 2, "x,2,3,4,5,6,7,8,9", T1),
    ("landing/a/2026/03/01/f.csv", 3, "4,2,3,4,5,6,7,8,9", T1),
    ("landing/a/2026/03/01/f.csv", 1, "1,2,3,4,5,6,7,8,9", T0),
]


def test_stop_and_resume_matches_batch(spark, scratch):
    table = os.path.join(scratch, "tables", "raw_lines.parquet")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(table)
    out = os.path.join(scratch, "ingest")
    ingestion = LineIngestion(spark, os.path.join(scratch, "tables"), out, files_per_trigger=1).run()
    first = {r.row_id for r in ingestion.publish().collect()}
    assert len(first) == 3
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    ingestion.run()
    ingestion.run()
    got = {r.row_id: r.label for r in ingestion.publish().collect()}
    batch = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    want = {r.row_id: r.label for r in OL.good_examples(OL.current_lines(batch)).collect()}
    assert got == want == {"landing/a/2026/03/01/f.csv#1": 1.0, "landing/a/2026/03/01/f.csv#3": 4.0}
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "not_a_number")]


def test_repeating_a_job_in_its_folder_resumes_it(spark, scratch):
    folder, out = os.path.join(scratch, "tables"), os.path.join(scratch, "ingest")
    table = os.path.join(folder, "raw_lines.parquet")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(table)
    assert [r.lines for r in streams.streaming_daily_counts(spark, folder, out).collect()] == [3]
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    resumed = streams.streaming_daily_counts(spark, folder, out).collect()
    assert resumed == streams.streaming_daily_counts(spark, folder).collect()
    assert [(r.source, r.lines, r.label_sum) for r in resumed] == [("a", 2, 5.0)]
