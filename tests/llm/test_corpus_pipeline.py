"""Each stage's decisions take effect, and the stages fit together."""

import random

import pytest

import corpus_pipeline
from relgate.llm.phrase_copies import cut_copies
from relgate.llm.simhash import without_near_copies


def test_near_copies_and_passages_are_removed(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(120)) for _ in range(4)]
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, texts[0], 9), (2, texts[0], 9), (3, f"{texts[1]}\n\n{passage}\n{texts[2]}", 9), (4, f"{passage}\t{texts[3]}", 9), (5, passage, 9), (None, None, 9), (6, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = without_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, None}
    got = {r.doc_id: (r.text, r.n_chars) for r in cut_copies(kept).collect()}
    assert got == {
        1: (texts[0], len(texts[0])), 3: (rows[2][1], len(rows[2][1])), 4: (texts[3], len(texts[3])), None: (None, None), 6: ("", 0)
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_fit_together(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/{folder}").schema == docs.schema, name
    packed = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
    assert packed.count() > 50
    assert packed.where("ids is null or size(ids) != length").isEmpty()
