"""The curve visits every cell in single steps; shards are complete, even and narrow."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from relgate.llm.curve_shards import document_shards, hilbert_index, running_sums, sharded, write_shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_sums_run_across_partitions(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 v", "1L one").repartition(5)
    got = running_sums(rows, ["id"], ["v", "one"]).orderBy("id").collect()
    assert [r.one_before for r in got] == list(range(1000))
    assert [r.v_before for r in got] == np.r_[0, np.cumsum(np.arange(1000) % 7)[:-1]].tolist()


SCHEMA = "id long, lang string, source string, size long, shard string, slot int"


def check_whole(got, sizes, shards):
    assert len(got) == len(sizes)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert set(slots) <= set(range(shards))


def test_shards_are_even_and_prune_in_every_dimension(spark, scratch):
    rng = np.random.default_rng(3)
    # Source s0 holds a third of all rows; ``shard`` and ``slot`` are columns of the input.
    data = [
        (i, str(rng.choice(["de", "en", "fr", "es"])), f"s{rng.integers(12) if i % 3 else 0}", int(rng.integers(1, 900)), "x", 5)
        for i in range(4000)
    ]
    rows = spark.createDataFrame(data, SCHEMA)
    got = sharded(rows, ["lang", "source", "size"], 16, "size").collect()
    check_whole(got, data, 16)
    assert {tuple(r.row) for r in got} == set(data)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.row["size"]
    mean = sum(sizes.values()) / 16
    assert all(abs(s - mean) <= 900 for s in sizes.values())
    for column in ("lang", "source", "size"):
        limits = defaultdict(list)
        for r in got:
            limits[r.shard].append(r.row[column])
        values = [r.row[column] for r in got]
        read = np.mean([sum(min(x) <= v <= max(x) for x in limits.values()) for v in values[::37]])
        assert read < 0.75 * 16, column  # rows in random order: all 16
    write_shards(rows.drop("shard", "slot"), scratch, ["lang", "source", "size"], 16, "size")
    assert spark.read.parquet(scratch).count() == len(data)


def test_odd_rows(spark):
    same = [(1, None, None, None, None, None)] * 20
    data = same + [(2, "en", None, 10**12, None, None), (None, "", "", 0, "", 0)]
    got = sharded(spark.createDataFrame(data, SCHEMA), ["lang", "source"], 4, "size").collect()
    check_whole(got, data, 4)
    nothing = spark.createDataFrame(same, SCHEMA)
    check_whole(sharded(nothing, ["lang"], 4, "size").collect(), same, 4)
    assert sharded(nothing.limit(0), ["lang", "source"], 4, "size").count() == 0


def test_documents(spark, data_root):
    got = document_shards(spark, f"{data_root}/odd").collect()
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    assert sorted(r.size for r in got) == sorted(len((t or "").encode()) + 8 for t in texts)
    assert {r.law for r in got} == {"bytes"}
