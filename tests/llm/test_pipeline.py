"""The corpus pipeline on rows that repeat, lack an id or are missing altogether. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tablelens.session import new_output_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, docs, labels=(), benchmark=()):
    folder = new_output_dir(spark, "pipeline-test")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_one_row_of_each_text_is_packed(spark):
    question = text("question", 30)
    docs = [
        (1, text(1)), (1, text(1)), (2, text(2)), (7, text(2) + " end"),  # a repeated row, a near copy
        (None, text(3)), (None, text(3)), (None, text(4)), (4, None), (5, ""),
        (6, text(6) + "\n" + question), (8, text(8)), (8, text(9)),
    ]
    folder = tables(spark, [(i, t, "en", "web", len(t or "")) for i, t in docs], [(2, 1, 0), (2, 0, 0), (None, 1, 1)], [(1, question)])
    packed = corpus_pipeline.run(spark, folder).where("piece = 0").collect()
    assert sorted(str(r.doc_id) for r in packed) == ["1", "2", "4", "5", "8", "8", "None", "None"]


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, [])).collect() == []
