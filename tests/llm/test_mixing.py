"""Targets and copies of the source mix."""

import random

import pytest

from relgate.llm.mixing import mixed, source_targets, with_copies


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = left / (sum(weight[s] for s in names if s not in full) or 1)
        more = {s for s in names if s not in full and share * weight[s] > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else share * weight[s] for s in names}
        full |= more


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 900, "c": 5, None: 40, "é": 7, "z": 0}, {"x": 5}, {"x": 0, "y": 0}]
)
def test_targets_share_what_small_sources_cannot_take(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == plain_targets(sizes)


def test_copies_follow_the_rates(spark):
    rows = [(i, "one two\tthree" if i % 3 else None, "ab"[i % 2], i) for i in range(4000)] + [(None, "w", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = with_copies(docs).selectExpr("doc.source", "size", "source_size", "target", "copies", "doc.doc_id").collect()
    for source in "ab":
        own = [r for r in taken if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.06)
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1}
    mix = mixed(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in taken)
    assert sorted(map(str, taken)) == sorted(
        map(str, with_copies(docs.repartition(7)).selectExpr("doc.source", "size", "source_size", "target", "copies", "doc.doc_id").collect())
    )
    assert mixed(docs.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark):
    """Also small sources whose documents differ a lot in length."""
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.2)), f"s{i % 40 if i % 3 else 0}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = with_copies(docs).selectExpr("doc.source", "size", "size * copies taken", "target").toPandas()
    for source, part in taken.groupby("source"):
        target = part["target"].iloc[0]
        assert abs(part["taken"].sum() - target) <= max(0.02 * target, part["size"].max()), source
