"""A store of token ids: shard files that give constant-time access by document key.

Shards hold ascending ranges of keys. A shard file is one header, then

- payload: the ids of its documents one after another, 16 bits each when the
  vocabulary allows, else 32, little-endian;
- documents: key and end position (in ids) of each, in ascending key order;
- index: a minimal perfect hash of the distinct keys. Level by level, keys that
  meet no other key at their hashed bit are done, the others go on to the next
  level. The rank of a key's bit is its number, under which a fingerprint and
  the key's first document are stored.

A lookup reads a few bits, one fingerprint and one document row, whatever the
shard's size; a key that isn't there fails its fingerprint or its stored key.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.tokens import encoded_blocks, encoder
from tablelens.llm.words import blocks, mix, ranges

MAGIC = b"TOKSHRD1"
HEADER = "<8sQQQQQ"  #: magic, bytes per id, ids, documents, distinct keys, levels
NO_KEY = -(2**63)  #: stands for a null key, which sorts before all others
DOC = np.dtype([("key", "<i8"), ("end", "<u8")])
ENTRY = np.dtype([("mark", "<u4"), ("doc", "<u4")])

_MANIFEST = "shard int, path string, documents long, ids long"


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def build_index(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of the levels, and the number of each (distinct) key."""
    levels, number, done = [], np.zeros(len(keys), np.int64), 0
    left = np.arange(len(keys))
    while len(left):
        size = max(64, 2 * len(left))
        slot = (_hash(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(alone)
        ok = alone[slot]
        number[left[ok]] = done + np.cumsum(alone)[slot[ok]] - 1
        done += int(alone.sum())
        left = left[~ok]
    return levels, number


class Shard:
    """One shard file, read through Arrow's file systems; ``find`` and ``ids`` are the keyed access.

    Opening it reads the document rows and the index. Of the payload, only the
    ids asked for are read.
    """

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        magic, self.width, ids, docs, keys, levels = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        rows = struct.calcsize(HEADER) + ids * self.width
        raw, at = self.file.read_at(self.file.size() - rows, rows), 0

        def take(dtype, n):
            nonlocal at
            out = np.frombuffer(raw, dtype, n, at)
            at += out.nbytes
            return out

        self.docs = take(DOC, docs)
        self.entries = take(ENTRY, keys)
        sizes = take("<u8", levels)
        self.levels, before = [], 0
        for n in sizes.astype(int):
            bits = np.unpackbits(take("u1", -(-n // 8)), count=n).astype(bool)
            self.levels.append((bits, before + np.cumsum(bits) - 1))
            before += int(bits.sum())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """First document row of each key, -1 where the shard lacks it."""
        keys = np.asarray(keys, np.int64)
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (bits, rank) in enumerate(self.levels):
            h = _hash(keys[left], level)
            slot = (h % np.uint64(len(bits))).astype(np.int64)
            hit = bits[slot]
            entry = self.entries[rank[slot[hit]]]
            who = left[hit]
            doc = entry["doc"].astype(np.int64)
            same = (entry["mark"] == _mark(keys[who])) & (self.docs["key"][doc] == keys[who])
            out[who[same]] = doc[same]
            left = left[~hit]
        return out

    def payload(self, start: int, end: int) -> np.ndarray:
        """Ids from one place of the payload to another."""
        raw = self.file.read_at((end - start) * self.width, struct.calcsize(HEADER) + start * self.width)
        return np.frombuffer(raw, f"<u{self.width}")

    def ids(self, row: int) -> np.ndarray:
        """Token ids of a document row."""
        return self.payload(int(self.docs["end"][row - 1]) if row else 0, int(self.docs["end"][row]))


def _mark(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, -1) >> np.uint64(32)).astype(np.uint32)


def _write(folder: str, tokenizer: str, end: int):
    """Writes one partition, sorted by key, as one shard file. A repeated attempt replaces the file as a whole."""

    def run(batches):
        context = TaskContext.get()
        shard = context.partitionId()
        path = f"{folder}/shard-{shard:06d}.tokens"
        system, name = fs.FileSystem.from_uri(path)
        part = f"{name}.{context.taskAttemptId()}.part"
        width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
        keys, counts = [], []
        with system.open_output_stream(f"{part}.payload") as out:
            for batch in batches:
                for a, b, ids, n in encoded_blocks(batch.column(1), tokenizer, end):
                    out.write(ids.astype(f"<u{width}").tobytes())
                    keys.append(batch.column(0).slice(a, b - a).fill_null(NO_KEY).to_numpy())
                    counts.append(n)
        docs = np.zeros(sum(map(len, keys)), DOC)
        if len(docs):
            docs["key"], docs["end"] = np.concatenate(keys), np.cumsum(np.concatenate(counts))
        distinct, first = np.unique(docs["key"], return_index=True)
        levels, number = build_index(distinct)
        entries = np.zeros(len(distinct), ENTRY)
        entries["mark"][number], entries["doc"][number] = _mark(distinct), first
        total = int(docs["end"][-1]) if len(docs) else 0
        with system.open_output_stream(part) as out:
            out.write(struct.pack(HEADER, MAGIC, width, total, len(docs), len(distinct), len(levels)))
            with system.open_input_stream(f"{part}.payload") as payload:
                while block := payload.read(1 << 22):
                    out.write(block)
            for x in (docs, entries, np.array([len(x) for x in levels], "<u8"), *map(np.packbits, levels)):
                out.write(x.tobytes())
        system.delete_file(f"{part}.payload")
        system.move(part, name)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path], "documents": [len(docs)], "ids": [total]})

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts into shard files under ``folder`` (new, and seen by all executors).

    Returns the manifest, one row per shard: ``shard, path, documents, ids``,
    also kept as Parquet in the folder. Documents are in ascending key order,
    null keys first, equal keys by text. Each document ends with the id ``end``;
    null and empty texts have only that.
    """
    spark = docs.sparkSession
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    where = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(where)
    folder = str(where.toUri()).replace("file:/", "file:///", 1) if str(where).startswith("file:/") else str(where)
    text = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = text.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(_write(folder, tokenizer, end), _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the shard files.

    start counts the ids of all documents before; ids_crc32 is taken over the
    ids as 32-bit little-endian integers. The rows of a shard are found by
    looking its keys up in its index.
    """

    def run(batches):
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(path)
                keys, repeats = np.unique(shard.docs["key"], return_counts=True)
                row = shard.find(keys)
                if (row < 0).any():
                    raise ValueError(f"the index of {path} does not lead to its documents")
                row = ranges(row, repeats)
                key, end = shard.docs["key"][row], shard.docs["end"][row].astype(np.int64)
                bound = np.concatenate([[0], end])
                start, crc = bound[:-1], []
                for a, b in blocks(bound):
                    ids = shard.payload(int(bound[a]), int(bound[b])).astype("<u4")
                    crc += [zlib.crc32(ids[i:j]) for i, j in zip(start[a:b] - bound[a], end[a:b] - bound[a], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, mask=key == NO_KEY), pa.array(base + start), pa.array(end - start), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.where("documents > 0").select("path", before.alias("base"))
    # a number keeps the shards apart: by itself, Spark would read so short a list of files in one task
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def look_up(spark: SparkSession, manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, ids`` for each of ``keys`` (column ``key``) that the store holds, through the shards' indexes.

    Every shard tests the keys it is given with its own index, so the keys are
    sent to all shards; use it for few keys.
    """

    def run(batches):
        for batch in batches:
            for path, wanted in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard, wanted = Shard(path), wanted.values.to_numpy()
                row = shard.find(wanted)
                found = np.flatnonzero(row >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted[found]), pa.array([shard.ids(i).astype(np.int64) for i in row[found]], pa.list_(pa.int64()))], ["key", "ids"])

    asked = [r.key for r in keys.where("key is not null").select(F.col("key").cast("long")).distinct().toLocalIterator()]
    return manifest.select("path", F.array(*map(F.lit, asked)).cast("array<long>").alias("keys")).mapInArrow(run, "key long, ids array<long>")
