"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns documents with the columns
it was given, except the last, which says where each document's tokens go. The
result of a stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import leaks, near_text, packing, repeats, toxicity
from tablelens.llm.names import unused
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 1,000 at a time.

    Spark's 10,000 whole documents take hundreds of megabytes of an executor's
    memory outside its heap. The setting must last until the stage is written, so
    it stays with the session; a smaller one is kept.
    """
    spark.conf.set(BATCH, str(min(1000, int(spark.conf.get(BATCH)))))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't find toxic."""
    _small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    (score,) = unused(docs, "toxicity")
    return toxicity.score(docs, model, out=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the one with the smallest id.

    Of rows that repeat both id and text, one stays. Rows without an id are
    compared by their text alone.
    """
    _small_batches(spark)
    groups = near_text.near_duplicates(docs, size=5, threshold_percent=80)
    gone = groups.where("not kept").select("doc_id").distinct()
    (row,) = unused(docs, "row")
    rows = docs.withColumn(row, F.concat_ws(":", F.xxhash64("text"), F.length("text"), "doc_id"))
    repeated = rows.groupBy(row).count().where("count > 1").select(row)
    once = rows.join(repeated, row, "left_anti").unionByName(rows.join(repeated, row, "left_semi").dropDuplicates([row]))
    return once.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier documents hold; those left empty go."""
    _small_batches(spark)
    kept = repeats.remove_repeats(docs, length=50, layout=True).where("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _small_batches(spark)
    return leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in sequences of 2,048 tokens."""
    _small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
