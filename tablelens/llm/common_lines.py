"""Lines that many documents share, counted over successive deliveries of a corpus.

``LineRuns`` keeps what earlier deliveries held as runs: tables of line digests
with the number of documents that hold the line, bucketed and sorted by digest,
so that runs meet by a merge without being shuffled again. A new delivery is
counted, loses the lines that some run already knows to be common (a merge
anti-join), and becomes a run of its own. When a level holds ``fanout`` runs, they
are merged into one run of the next level, so a delivery's counts are rewritten
once per level, not once per delivery.

A line's key is the line without white space (space, tab to carriage return) at
both ends, with A-Z in lower case. Keys are compared by 128-bit digests.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter, defaultdict
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.names import unused
from tablelens.llm.words import blocks, string_bytes
from tablelens.session import new_output_dir


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _texts(column: pa.Array):
    """``(first row, texts as bytes)`` of each block of a string column; null texts are empty."""
    data, off = string_bytes(column)
    raw = memoryview(data)
    for a, b in blocks(off):
        yield a, [bytes(raw[off[i] : off[i + 1]]) for i in range(a, b)]


def _keys(text: bytes, min_chars: int) -> set[bytes]:
    """Distinct keys of a text's lines. ``bytes.strip`` and ``bytes.lower`` change ASCII only."""
    keys = {line.strip().lower() for line in text.split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)}


def _count(min_chars: int):
    def run(batches):
        for batch in batches:
            for _, texts in _texts(batch.column(0)):
                found = Counter()
                for text in texts:
                    found.update(_keys(text, min_chars))
                yield pa.RecordBatch.from_arrays([pa.array(map(_digest, found), pa.binary()), pa.array(found.values(), pa.int64())], ["line", "n"])

    return run


class LineRuns:
    """Line counts of all deliveries so far. The runs are tables of the session's
    catalog whose files lie in a new folder of the cluster's shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, min_chars: int = 1, fanout: int = 4, buckets: int | None = None):
        self.spark, self.min_docs, self.min_chars, self.fanout = spark, min_docs, min_chars, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_output_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def _runs(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionAll, [self.spark.table(name) for name in names])

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        rows = counts.repartition(self.buckets, "line")
        rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Count a delivery. Every row is a document of its own."""
        counts = docs.select(F.col(text_col).cast("string")).mapInArrow(_count(self.min_chars), "line binary, n long")
        counts = counts.groupBy("line").agg(F.sum("n").alias("n"))
        known = [name for level in self.levels for name in level]
        if known:
            counts = counts.join(self._runs(known).where(F.col("n") >= self.min_docs), "line", "left_anti")
        self.levels[0].append(self._write(counts))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                return
            merged = self._write(self._runs(level).groupBy("line").agg(F.sum("n").alias("n")))
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(merged)
            self.levels[i] = []
            for name in level:  # unregisters the merged runs; their files stay for jobs that still read them
                self.spark.sql(f"DROP TABLE {name}")

    def common(self) -> DataFrame:
        """Digests of the lines found in at least ``min_docs`` documents."""
        known = [name for level in self.levels for name in level]
        if not known:
            return self.spark.createDataFrame([], "line binary")
        return self._runs(known).groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= self.min_docs).select("line")


def _holders(min_chars: int):
    """Each distinct line of a block once, with the documents of the block that hold it."""

    def run(batches):
        for batch in batches:
            ids = batch.column(1)
            for a, texts in _texts(batch.column(0)):
                holders = defaultdict(list)
                for i, text in enumerate(texts, a):
                    for key in _keys(text, min_chars):
                        holders[key].append(i)
                rows = pa.array([i for who in holders.values() for i in who], pa.int64())
                offsets = [0]
                for who in holders.values():
                    offsets.append(offsets[-1] + len(who))
                docs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.take(rows))
                yield pa.RecordBatch.from_arrays([pa.array(map(_digest, holders), pa.binary()), docs], ["line", "docs"])

    return run


def drop_lines(docs: DataFrame, lines: DataFrame, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose digests are in ``lines``, plus ``n_lines`` and ``n_dropped``.

    The other lines stay as they are, joined by line feeds. A null or empty text
    has one empty line; a null text stays null. Rows may repeat an id or lack one:
    rows equal in id and text lose the same lines. Columns of ``docs`` named
    n_lines or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    text = F.col(text_col).cast("string")
    key = F.concat_ws(":", F.xxhash64(text), F.col(id_col).cast("string"))  # never null, so that rows without an id can join
    held = docs.select(text, key).mapInArrow(_holders(min_chars), "line binary, docs array<string>")
    found = held.join(lines, "line").select("line", F.explode("docs").alias("row")).groupBy("row").agg(F.collect_set("line").alias("lines"))
    row, gone = unused(docs, "row", "gone")
    found = found.select(F.col("row").alias(row), F.col("lines").alias(gone))
    joined = docs.withColumn(row, key).join(found, row, "left").select(*docs.columns, gone)
    schema = docs.withColumns({text_col: text, "n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            column, common = batch.column(at), batch.column(batch.num_columns - 1)
            out, total, dropped = [], [], []
            for a, texts in _texts(column):
                for text, digests in zip(texts, common.slice(a, len(texts)).to_pylist(), strict=True):
                    lines = text.split(b"\n")
                    kept = lines
                    if digests:
                        digests = set(digests)
                        kept = [x for x in lines if _digest(x.strip().lower()) not in digests]
                    out.append(b"\n".join(kept))
                    total.append(len(lines))
                    dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            kept = pa.array(out, pa.binary()).cast(pa.string())
            columns[at] = pc.if_else(column.is_null(), pa.scalar(None, pa.string()), kept)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    return joined.mapInArrow(run, schema)

