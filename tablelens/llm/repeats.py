"""Passages that repeat across documents: seeds from winnowing, extended window by window.

A window of ``length`` words is a repeat when the same words also form a window
of a document with a smaller id. Every window has one anchor: the smallest hash
among its runs of ANCHOR words. Equal windows have equal anchors, so documents
meet on shared anchors (the seeds), and each seed is extended to the left and
right by comparing 64-bit hashes of the windows around it. Repeats that follow one another merge
into maximal passages.

Before anything is shuffled, a block of texts settles the windows that repeat
within the block: only the copy with the smallest id is sent on. A passage held
by very many documents therefore reaches its task once per block, not once per
document.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.names import unused
from tablelens.llm.words import block_words, blocks, inside, ranges, string_bytes, window_hashes

ANCHOR = 5
BLOCK_BYTES = 1 << 22
PARTS_PER_PARTITION = 4  #: anchor ranges per shuffle partition; a task handles one range at a time

RUN = np.dtype([("doc", "<u4"), ("at", "<u4"), ("n", "u1")])
DOC = np.dtype([("rank", "<i8"), ("row", "<i8")])
SPAN = np.dtype([("start", "<u4"), ("n", "<u4")])

_SENT = "part int, rank long, row long, spans binary, docs binary, runs binary, windows binary"
_FOUND = "rank long, row long, spans binary"


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column: ``counts`` says how many values each cell takes."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _merged(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows, from windows in order of document and position."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    span = np.zeros(len(first), SPAN)
    span["start"], span["n"] = at[first], np.diff(np.append(first, len(doc)))
    return doc[first], span


def _later(key: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which windows also occur in a document with a smaller rank."""
    order = np.argsort(key)
    k = key[order]
    first = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])) if len(k) else np.zeros(0, int)
    out = np.zeros(len(key), bool)
    if len(k):
        least = np.minimum.reduceat(rank[order], first)
        out[order] = rank[order] > np.repeat(least, np.diff(np.append(first, len(k))))
    return out


def _send(length: int, parts: int):
    """Per block: settle what repeats inside it, and send the other windows to their anchors."""
    anchor = min(ANCHOR, length)

    def rows(rank, row, data, off):
        w = block_words(data, off)
        at = inside(w.first, length)
        if not len(at):
            return
        n_docs = len(w.first) - 1
        doc = np.repeat(np.arange(n_docs), np.maximum(np.diff(w.first) - length + 1, 0))
        window = window_hashes(w.hash, length)[at]
        seeds = window_hashes(w.hash, anchor)
        least = seeds[: len(w.hash) - length + 1].copy()
        for i in range(1, length - anchor + 1):
            np.minimum(least, seeds[i : i + len(least)], out=least)
        least, at = least[at], at - w.first[doc]
        later = _later(window, rank[doc])
        if later.any():
            who, span = _merged(doc[later], at[later])
            docs, counts = np.unique(who, return_counts=True)
            empty = pa.nulls(len(docs), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array((docs % parts).astype(np.int32)), pa.array(rank[docs]), pa.array(row[docs]), _binary(span, counts), empty, empty, empty], names)
        doc, at, window, least = (x[~later] for x in (doc, at, window, least))
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]) | (at[1:] % 128 == 0)  # n has 8 bits
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(doc)))
        part = (least[first] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part.astype(np.int32), kind="stable")
        first, n, part = first[order], n[order], part[order]
        number, start = np.unique(part, return_index=True)
        count = np.diff(np.append(start, len(part)))
        # the documents of each part, once each
        owner = doc[first] + n_docs * np.repeat(np.arange(len(number)), count)
        own, slot = np.unique(owner, return_inverse=True)
        per_part = np.bincount(own // n_docs, minlength=len(number))
        run = np.zeros(len(first), RUN)
        run["at"], run["n"] = at[first], n
        run["doc"] = slot - np.repeat(np.cumsum(per_part) - per_part, count)
        docs = np.zeros(len(own), DOC)
        docs["rank"], docs["row"] = rank[own % n_docs], row[own % n_docs]
        none = pa.nulls(len(number), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(number.astype(np.int32)), none, none, pa.nulls(len(number), pa.binary()), _binary(docs, per_part), _binary(run, count), _binary(window[ranges(first, n)], np.add.reduceat(n, start))], names)

    names = ["part", "rank", "row", "spans", "docs", "runs", "windows"]

    def run(batches):
        for batch in batches:
            rank, row = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, off = string_bytes(batch.column(2))
            for a, b in blocks(off, BLOCK_BYTES):
                yield from rows(rank[a:b], row[a:b], data, off[a : b + 1])

    return run


def _found(docs: list[bytes], runs: list[bytes], windows: list[bytes]) -> pa.RecordBatch:
    """Windows of one part that repeat one of a document with a smaller rank."""
    doc = np.frombuffer(b"".join(docs), DOC)
    run = np.frombuffer(b"".join(runs), RUN)
    shift = np.cumsum([0] + [len(x) // DOC.itemsize for x in docs[:-1]])
    owner = run["doc"] + np.repeat(shift, [len(x) // RUN.itemsize for x in runs])
    n = run["n"].astype(np.int64)
    who = np.repeat(owner, n)
    later = _later(np.frombuffer(b"".join(windows), "<u8"), doc["rank"][who])
    who, at = who[later], ranges(run["at"], n)[later]
    same, first = np.unique(doc, return_inverse=True)
    order = np.lexsort((at, first[who])) if len(who) else np.zeros(0, int)
    who, span = _merged(first[who][order], at[order])
    docs_, counts = np.unique(who, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(same["rank"][docs_]), pa.array(same["row"][docs_]), _binary(span, counts)], ["rank", "row", "spans"])


def _compare(batches):
    """Pass on what blocks have settled, and compare the windows of each part."""
    part, held = None, ([], [], [])
    for batch in batches:
        settled = batch.filter(pc.is_valid(batch.column("spans")))
        if len(settled):
            yield settled.select(["rank", "row", "spans"])
        sent = batch.filter(pc.is_null(batch.column("spans")))
        for i, number in enumerate(sent.column("part").to_pylist()):
            if number != part and held[0]:
                yield _found(*held)
                held = ([], [], [])
            part = number
            for keep, name in zip(held, ("docs", "runs", "windows"), strict=True):
                keep.append(sent.column(name)[i].as_py())
    if held[0]:
        yield _found(*held)


def _identity(id_col: str, text_col: str) -> tuple[Column, Column]:
    """What orders rows (null ids last) and what tells them apart."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)), F.xxhash64(F.col(text_col).cast("string"))


def repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``rank, row, spans``: window starts that repeat a document with a smaller id.

    rank is the id (null ids rank after all others), row a hash of the text, and
    spans holds (first window, number of windows) as pairs of 32-bit integers. A
    document may have several rows; none if nothing in it repeats.
    """
    parts = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(*_identity(id_col, text_col), F.col(text_col).cast("string"))
    sent = rows.mapInArrow(_send(length, parts), _SENT)
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(_compare, _FOUND)


def _covered(n: int, spans: list[bytes], length: int) -> np.ndarray:
    """Which of n words some repeated window covers."""
    edge = np.zeros(n + 1, np.int64)
    for x in spans:
        span = np.frombuffer(x, SPAN).astype([("start", int), ("n", int)])
        np.add.at(edge, span["start"], 1)
        np.add.at(edge, span["start"] + span["n"] + length - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = 13, layout: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words covered by repeated windows, plus ``n_words`` and ``n_removed``.

    The text becomes its kept words joined by one space; with ``layout``, texts
    that lose nothing stay as they are. A null text stays null and has no words.
    Windows are judged on the texts as given, not on what is left of them. Rows
    that repeat an id never remove each other's words. Columns of ``docs`` named
    n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    rank, row, found = unused(docs, "rank", "row", "spans")
    spans = repeated_passages(docs, length, id_col, text_col).groupBy(F.col("rank").alias(rank), F.col("row").alias(row)).agg(F.collect_list("spans").alias(found))
    joined = docs.withColumns(dict(zip((rank, row), _identity(id_col, text_col), strict=True))).join(spans, [rank, row], "left").select(*docs.columns, found)
    schema = docs.withColumn(text_col, F.col(text_col).cast("string")).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    at = docs.columns.index(text_col)

    def rewritten(batch, data, off):
        raw = memoryview(data)
        null = batch.column(at).is_null().to_pylist()
        out, total, removed = [], [], []
        for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            text = bytes(raw[off[i] : off[i + 1]])
            words = text.split()
            total.append(len(words))
            if spans:
                cover = _covered(len(words), spans, length)
                words = list(itertools.compress(words, ~cover))
            removed.append(total[-1] - len(words))
            out.append(None if null[i] else text if layout and not removed[-1] else b" ".join(words))
        columns = batch.columns[:-1]
        columns[at] = pa.array(out, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    def run(batches):
        for batch in batches:
            data, off = string_bytes(batch.column(at))
            for a, b in blocks(off):
                yield rewritten(batch.slice(a, b - a), data, off[a : b + 1])

    return joined.mapInArrow(run, schema)
