"""Overlap counts equal all pairs, also for a resource that holds a third of all intervals."""

import random
from collections import Counter

from pyspark.sql import functions as F

from relgate.operators.intervals import overlap_counts


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        start = rng.randrange(200)
        rows.append(("busy" if i % 3 == 0 else f"v{rng.randrange(30)}", i, start, start + rng.randrange(1, 12)))
    expected = Counter({(r, i): 0 for r, i, _, _ in rows})
    for r, i, a, b in rows:
        expected[r, i] += sum(s == r and j != i and c < b and a < d for s, j, c, d in rows)
    df = spark.createDataFrame(rows, "r string, i int, a int, b int")
    for width in (1, 7, 1000):
        got = overlap_counts(df, ["r"], "i", "a", "b", F.floor(F.col("at") / width)).collect()
        assert {(x.r, x.i): x.overlaps for x in got} == expected
    totals = Counter()
    for x in got:
        totals[x.r] += x.overlaps
    assert all(n % 2 == 0 for n in totals.values())
