"""Packing documents into training sequences of a fixed number of tokens.

Every document is encoded and closed by an end token. Documents longer than a
sequence are cut into full pieces, with a shorter first piece. The pieces are
then placed by the sum-of-squares rule (Csirik et al. 2006): each goes where the
sum over all gap sizes of (open sequences with that gap)**2 becomes smallest,
which avoids many sequences with the same, unusable gap.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.tokens import encoded_blocks
from tablelens.llm.words import ranges
from tablelens.session import new_output_dir

GROUP = 50_000  #: pieces placed together by one task
LOOSE = 8  #: tokens a sequence may leave free before its pieces are placed once more

_PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its place in the document, its length and the CRC-32 of its ids (32-bit little-endian).

    row is a hash of the text, which tells apart documents that share an id.
    """

    def run(batches):
        for batch in batches:
            for a, b, ids, n in encoded_blocks(batch.column(2), tokenizer, end):
                count = -(-n // capacity)
                doc = np.repeat(np.arange(b - a), count)
                piece = ranges(np.zeros(b - a, int), count)
                length = np.where(piece == 0, n[doc] - capacity * (count[doc] - 1), capacity)
                upto = np.concatenate([[0], np.cumsum(length)])
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(raw[4 * i : 4 * j]) for i, j in zip(upto[:-1], upto[1:], strict=True)]
                at = pa.array(a + doc)
                start = upto[:-1] - (np.cumsum(n) - n)[doc]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "row", "piece", "start", "length", "ids_crc32"],
                )

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), text.alias("text")).mapInArrow(run, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, placed in the order given."""
    open_ = np.zeros(capacity + 1, np.int64)  # sequences by the gap they have left; full ones don't count
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, n in enumerate(lengths.tolist()):
        here = open_[n:capacity]
        change = open_[: capacity - n] - here  # half the growth of the sum, less one
        if n < capacity:
            change[0] = -here[0] - (here[0] > 0)
        change = np.where(here > 0, change, capacity * len(lengths))
        k = int(change.argmin()) if len(change) else 0
        if len(change) and here[k] > 0 and change[k] <= open_[capacity - n]:
            gap = n + k
            at = by_gap[gap].pop()
            open_[gap] -= 1
        else:
            gap, at = capacity, made
            made += 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > n:
            open_[gap - n] += 1
            by_gap[gap - n].append(at)
    return sequence, offset


def _place(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("row", "ascending"), ("piece", "ascending"), ("start", "ascending")])
        lengths = table["length"].to_numpy()
        sequence, offset = sum_of_squares(lengths, capacity)
        free = capacity - np.bincount(sequence, lengths, int(sequence.max(initial=0)) + 1).astype(np.int64)
        group = table["group"].to_numpy()
        out = table.drop_columns(["group"]).append_column("sequence_id", pa.array(group * (1 << 32) + sequence))
        return out.append_column("offset", pa.array(offset)).append_column("free", pa.array(free[sequence]))

    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    A null or empty text has the end token only. Rows that repeat an id are
    packed one by one. Groups of about GROUP pieces are placed apart; pieces of
    sequences that stay loose are placed again together with those of other groups.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "text-pieces")
    pieces(docs, tokenizer, capacity, end, id_col, text_col).write.parquet(path)
    every = spark.read.parquet(path)
    full = every.where(F.col("length") == capacity)
    rest = every.where(F.col("length") < capacity)
    schema = f"{_PIECES}, sequence_id long, offset long, free long"
    key = F.xxhash64("doc_id", "row", "piece")

    def placed(part: DataFrame, first: int) -> DataFrame:
        groups = max(1, -(-part.count() // GROUP))
        return part.withColumn("group", F.pmod(key, F.lit(groups)) + first).groupBy("group").applyInArrow(_place(capacity), schema)

    once = new_output_dir(spark, "packed-once")
    placed(rest, 1).write.parquet(once)
    once = spark.read.parquet(once)
    again = placed(once.where(F.col("free") > LOOSE).select(*every.columns), 1 << 24)
    # a full piece is a sequence of its own; numbers below zero are left to them
    alone = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "free": F.lit(0).cast("long")})
    return once.where(F.col("free") <= LOOSE).unionByName(again).unionByName(alone).drop("row", "free")
