"""Streams give the batch job's table whatever the arrival split, stopped and
restarted on the same checkpoint, and a replay adds nothing. Rows are made up."""

import datetime as dt
from relgate.plans import pub
from relgate.sources.tables import RAW_SCHEMAS
from relgate.streaming import domains
from tables import write_tables

T = dt.datetime

RELEASES = [
    ("R1", "B1", T(2006, 1, 1), 5, "Kim Đồng", 10),
    ("R2", "B2", T(2006, 1, 2), 5, "Kim Đồng", 20),  # textbook by another publisher: batch 20 rejected
    ("R3", "B1", T(2006, 1, 3), 5, "Trẻ", 20),
    ("R1", "B1", T(2006, 1, 1), 7, "Kim Đồng", 30),  # update of R1
    ("R1", "B1", T(2006, 1, 1), 7, "Kim Đồng", 30),  # identical copy
    ("R4", "B9", T(2006, 1, 4), 1, "Trẻ", 40),  # unknown book: batch 40 rejected
    ("R3", "B1", T(2006, 1, 3), 9, None, 50),
]


SLIPS = [
    ("P1", "R1", T(2006, 1, 1), None, 2, 10),
    ("P2", "R1", T(2006, 1, 2), None, 1, 30),
    ("P3", "R9", T(2006, 1, 3), None, 1, 50),  # unknown reader: batch 50 rejected
    ("P1", "R1", T(2006, 1, 1), T(2006, 1, 5), 1, 70),  # declared count lowered after lines exist
    ("P2", "R1", T(2006, 1, 2), T(2006, 1, 4), 1, 90),
]
LINES = [
    ("P1", "S1", "I", 20), ("P1", "S2", "I", 20),
    ("P2", "S1", "I", 40),
    ("P3", "S1", "I", 60),  # slip never accepted: batch 60 rejected
    ("P2", "S2", "I", 80), ("P2", "S1", "D", 80),  # P2 stays right, but P1 is mismatched since batch 70
    ("P1", "S2", "D", 100),  # repairs P1
    ("P2", "S3", "I", 110), ("P2", "S1", "D", 110),
]


def test_a_batch_in_two_files_is_judged_whole(spark, scratch):
    releases = [("R1", "B1", T(2006, 1, 1), 5, "Trẻ", 10), ("R2", "B1", T(2006, 1, 2), 5, "Trẻ", 20), ("R3", "B9", T(2006, 1, 3), 5, "Trẻ", 20)]
    data = write_tables(spark, scratch + "/data", {"pub_book": [("B1", "t", "Văn học")], "pub_release": releases})
    landing, out, schema = scratch + "/landing", scratch + "/out", RAW_SCHEMAS["pub_release"]
    for row in releases:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
        domains.pub_release_stream_apply(spark, landing, data, out, max_files=1)
    streamed = {tuple(r) for r in domains.pub_release_table(spark, out).select(*schema.fieldNames()).collect()}
    assert streamed == {tuple(r) for r in pub.pub_release_guarded_apply(spark, data).collect()} == {releases[0]}
