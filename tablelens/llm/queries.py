"""Ready jobs over a folder of tables: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import common_lines, languages, leaks, licenses, near_text, near_vectors, packing, repeats, sharding, token_store, toxicity
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of texts that share 80% of their four-word shingles."""
    return near_text.near_duplicates(read_table(spark, base_dir, "documents"), size=4, threshold_percent=80)


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words lost to 13-word passages of earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), length=13)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def _remainder(parts: int):
    """What the CRC-32 of a document's id, as text, leaves when divided by ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; the model never sees the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = languages.fit(docs.where(~held_out).select("text", "lang"))
    return languages.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; the model never sees the labels of the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, changed numbers and names included."""
    return leaks.leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("row")


def _tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), _tokenizer(), capacity=2048)


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a token store, and list what the store holds."""
    folder = new_output_dir(spark, "token-store")
    return token_store.read_documents(token_store.write_tokens(read_table(spark, base_dir, "documents"), folder, _tokenizer()))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's links to vectors of its label with a cosine of 0.98 or more."""
    return near_vectors.near_duplicates(read_table(spark, base_dir, "embeddings"), threshold=0.98)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_notices(read_table(spark, base_dir, "documents"), licenses.license_templates(spark))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard, of 64, in which each document belongs."""
    docs = read_table(spark, base_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, [f"shard-{i:02d}" for i in range(64)], "doc_id")


def common_line_removal(spark: SparkSession, base_dir: str, deliveries: int = 8) -> DataFrame:
    """Per document, the lines lost because at least 10 documents hold them, and a digest of the rest.

    The files of the table are counted as so many successive deliveries.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    runs = common_lines.LineRuns(spark, min_docs=10, min_chars=1)
    files = sorted(docs.inputFiles())
    size = max(1, -(-len(files) // deliveries))
    for i in range(0, len(files), size):
        runs.add(spark.read.schema(docs.schema).parquet(*files[i : i + size]))
    kept = common_lines.drop_lines(docs, runs.common(), runs.min_chars)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
