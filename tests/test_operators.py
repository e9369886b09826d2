"""Generic operators on hot keys and massive ties (values are made up)."""

from pyspark.sql import functions as F

from relgate.operators.integrity import key_violations
from relgate.operators.relational import divide, group_leaders, top_with_ties
from relgate.sources.feeds import current_lines, latest_per_key
from relgate.sources.media import media_rental_line


def test_leaders_keep_every_tied_row_of_a_hot_group(spark):
    rows = [("hot", i, 5) for i in range(3000)] + [("hot", 9999, 4)] + [("cold", 1, 1), ("cold", 2, 2), (None, 3, 9)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    top = group_leaders(df, ["g"], "v")
    assert top.where("g = 'hot'").count() == 3000
    assert [tuple(r) for r in top.where("g = 'cold'").collect()] == [("cold", 2, 2)]
    assert top.where(F.col("g").isNull()).count() == 0
    low = group_leaders(df, ["g"], "v", lowest=True)
    assert sorted(r.id for r in low.collect()) == [1, 9999]


def test_top_with_ties_ranks_like_counting_higher_rows(spark):
    values = [10, 10, 9, 8, 8, 8, 7, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = sorted((r.v, r["rank"]) for r in top_with_ties(df, "v", 4).collect())
    assert got == [(8, 4), (8, 4), (8, 4), (9, 3), (10, 1), (10, 1)]
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v int")
    assert top_with_ties(nulls, "v", 1).count() == 2


def test_latest_per_key_with_one_key_holding_most_rows(spark):
    rows = [("K", b, f"v{b}") for b in range(5000)] + [("K", 4999, "v4999"), ("L", 1, "x")]
    df = spark.createDataFrame(rows, "k string, batch_id long, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect()) == [("K", 4999, "v4999"), ("L", 1, "x")]


def test_current_lines_treat_unknown_codes_as_removal(spark):
    rows = [("P", "S1", "I", 1), ("P", "S1", "X", 2), ("P", "S2", "D", 1), ("P", "S2", "I", 3), ("P", "S3", "I", 4)]
    df = spark.createDataFrame(rows, "rental_id string, book_id string, change string, batch_id long")
    assert sorted(tuple(r) for r in current_lines(df).collect()) == [("P", "S2", 3), ("P", "S3", 4)]


def test_division_keeps_candidate_multiplicity_and_ignores_extra_items(spark):
    cands = spark.createDataFrame([("D1", "E1"), ("D2", "E1"), ("D3", "E2")], "dept string, e string")
    pairs = spark.createDataFrame([("E1", "a"), ("E1", "b"), ("E1", "z"), ("E2", "a"), ("E2", "a")], "e string, item string")
    divisor = spark.createDataFrame([("a",), ("b",), (None,)], "item string")
    assert sorted(r.dept for r in divide(cands, "e", pairs, "item", divisor).collect()) == ["D1", "D2"]
    empty = spark.createDataFrame([], "item string")
    assert divide(cands, "e", pairs, "item", empty).count() == 3


def test_key_violations_group_nulls_and_keep_pairs_apart(spark):
    rows = [("a", "b/c"), ("a/b", "c"), ("x", "y"), ("x", "y"), (None, "y"), ("q", None)]
    df = spark.createDataFrame(rows, "k1 string, k2 string")
    got = sorted((r.key_value or "", r.row_count) for r in key_violations(df, ["k1", "k2"]).collect())
    assert got == [("", 2), ("x/y", 2)]


def test_lines_of_a_large_table_are_dealt_out_and_keep_their_key_check(spark):
    rows = [(order, part) for order in range(30) for part in (order, order, None)]
    lineitem = spark.createDataFrame(rows, "l_orderkey long, l_partkey long")
    lines = media_rental_line(lineitem, task_rows=9)
    assert lines.rdd.getNumPartitions() == 11
    assert lines.count() == 60
    found = key_violations(lines, ["rental_id", "item_id"])
    assert [(r.key_value, r.row_count) for r in found.collect()] == [(None, 30)]
