"""Near-duplicate texts: SetSketch registers propose, full shingle sets decide.

A text's words (A-Z folded to lower case) give a set of shingles, and two texts
are linked when the Jaccard similarity of their sets reaches a threshold. A
sketch of a set holds minima of hashed shingles on an exponential scale, cut off
at 16 bits (SetSketch, Ertl 2021). Runs of registers ("bands") bring similar
texts into families; inside a family the registers estimate the similarity by
maximum likelihood, and pairs that may reach the threshold are compared on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import inside, mix, text_blocks, window_hashes
from tablelens.operators.graph import connected_components
from tablelens.session import new_output_dir

BANDS, ROWS = 30, 5  #: at similarity 0.8, all bands miss one pair in 150,000
BASE, RATE, TOP = 1.001, 20.0, 65535  #: register scale
BLOCK = 1000  #: texts of a family compared at once

_factors = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS).astype(np.uint64) | np.uint64(1)
_band = np.random.default_rng(8).integers(1, 2**63, (BANDS, ROWS)).astype(np.uint64) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: their sets one after another (each sorted), and the sets' sizes.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    for _, _, w in text_blocks(texts, lower=True):
        n = np.diff(w.first)
        runs = window_hashes(w.hash, size)
        at = np.maximum(n - size + 1, 0)
        out, sizes = [], np.zeros(len(n), np.int64)
        for i, a in enumerate(w.first[:-1]):
            if at[i]:
                s = np.unique(runs[a : a + at[i]])
            elif n[i]:
                s = window_hashes(w.hash[a : a + n[i]], int(n[i]), seed=int(n[i]) * 2 + 1)
            else:
                continue
            sizes[i] = len(s)
            out.append(s)
        yield np.concatenate(out) if out else np.zeros(0, np.uint64), sizes


def registers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers (texts x registers, 16 bits); an empty set has zeros.

    The smallest of n uniform hashes is turned into the smallest of n
    exponential ones, whose logarithm to BASE is the register. Registers of a
    union are the maxima of the parts' registers.
    """
    out = np.zeros((len(sizes), len(_factors)), np.uint16)
    full = np.flatnonzero(sizes)
    if len(full):
        start = (np.cumsum(sizes) - sizes)[full]
        for i, f in enumerate(_factors):
            low = (np.minimum.reduceat(shingles * f, start).astype(float) + 0.5) / 2.0**64
            out[full, i] = np.clip(1 - np.log(-np.log1p(-np.minimum(low, 1 - 1e-16)) / RATE) / np.log(BASE), 0, TOP)
    return out


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of values, for runs of the given sizes (zero included)."""
    upto = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    end = np.cumsum(sizes)
    return upto[end] - upto[end - sizes]


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def sketches(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: set size, 128-bit set hash, and a key for each band of registers."""

    def run(batches):
        for batch in batches:
            ids, at = batch.column(0), 0
            for s, n in shingle_sets(batch.column(1), size):
                regs = registers(s, n)
                low, high = (totals(mix(s ^ np.uint64(k)), n) for k in (1, 2))
                keys = np.stack([mix((regs[:, b * ROWS : (b + 1) * ROWS] * _band[b]).sum(1) + _band[b, 0]) for b in range(BANDS)], 1)
                full = n > 0
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()), _long(keys[full].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(n)), pa.array(n), _long(low), _long(high), keys],
                    ["doc_id", "n_shingles", "low", "high", "bands"],
                )
                at += len(n)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, SKETCH)


def _family_links(size: int, threshold_percent: int):
    """Links inside one block of a family: enough of them to connect all that similarity connects."""
    grid = np.linspace(0, 1, 51)

    def likely(regs: np.ndarray, sizes: np.ndarray, i: int, other: np.ndarray) -> np.ndarray:
        """Most likely similarity of text i with others, from how often each one's register is the larger."""
        more = (regs[i] > regs[other]).sum(1)[:, None]
        less = (regs[i] < regs[other]).sum(1)[:, None]
        same = regs.shape[1] - more - less
        u = (sizes[i] / (sizes[i] + sizes[other]))[:, None]
        v = 1 - u
        top = np.minimum(u / v, v / u)
        j = grid * top
        step = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        p, q = step(u - v * j), step(v - u * j)
        p, q = np.clip(p, 1e-9, 1), np.clip(q, 1e-9, 1)
        score = more * np.log(p) + less * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-9, 1))
        return np.take_along_axis(j, score.argmax(1)[:, None], 1)[:, 0]

    def run(key, table):
        i_block, j_block = key[1].as_py(), key[2].as_py()
        ids = table["doc_id"].to_numpy()
        block = table["block"].to_numpy()
        parts = [part for chunk in table["text"].chunks for part in shingle_sets(chunk, size)]
        regs = np.concatenate([registers(s, n) for s, n in parts])
        sizes = np.concatenate([n for _, n in parts])
        codes = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)[1]
        start = np.cumsum(sizes) - sizes
        there = np.zeros(codes.max(initial=-1) + 1, bool)
        root = np.arange(len(ids))
        links = []
        slack = 100 * 5 * np.sqrt(0.16 / regs.shape[1])  # five standard errors of the estimate
        for i in np.flatnonzero(sizes):
            other = np.flatnonzero((root != root[i]) & (np.arange(len(ids)) > (i if i_block == j_block else -1)) & (sizes > 0))
            if i_block != j_block:
                if block[i] != i_block:
                    continue
                other = other[block[other] == j_block]
            close = 100 * np.minimum(sizes[other], sizes[i]) >= threshold_percent * np.maximum(sizes[other], sizes[i])
            other = other[close]
            if len(other):
                other = other[100 * likely(regs, sizes, i, other) >= threshold_percent - slack]
            if not len(other):
                continue
            mine = codes[start[i] : start[i] + sizes[i]]
            there[mine] = True
            if len(other) * 4 > len(ids):
                common = totals(there[codes].astype(np.int64), sizes)[other]
            else:
                common = np.array([there[codes[start[k] : start[k] + sizes[k]]].sum() for k in other])
            there[mine] = False
            for k in other[100 * common >= threshold_percent * (sizes[i] + sizes[other] - common)]:
                if root[k] != root[i]:
                    links.append((ids[i], ids[k]))
                    root[root == root[k]] = root[i]
        a = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": a[:, 0], "b": a[:, 1]})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, threshold_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    component_id is the smallest id reachable over links (the row's own id
    included), kept marks the row whose id it is. Texts without words, null
    texts and rows with a null id are linked with nothing; a null id stays null
    and is kept. Rows that repeat an id are one document with the links of all.

    Texts with equal sets are one node from the start. Families of more than
    BLOCK nodes are compared block by block, so no task holds more than two
    blocks of texts.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "text-sketches")
    sketches(docs, size, id_col, text_col).write.parquet(path)
    sketch = spark.read.parquet(path)
    same = ["n_shingles", "low", "high"]
    full = sketch.where("n_shingles > 0 and doc_id is not null")
    node = full.groupBy(*same).agg(F.min("doc_id").alias("node"))
    keys = full.join(node, same).where("doc_id = node").select("node", F.explode("bands").alias("band"))
    bucket = keys.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("band", "hub")
    pairs = keys.join(bucket, "band").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.checkpoint()
    ends = pairs.select(F.col("a").alias("v")).union(pairs.select("b")).distinct()
    member = connected_components(ends, pairs).toDF("doc_id", "family").checkpoint()
    blocks = member.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    member = member.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    placed = texts.join(member, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "text")
    links = placed.groupBy("family", "i", "j").applyInArrow(_family_links(size, threshold_percent), "a long, b long").checkpoint()
    own = full.join(node, same).select("doc_id", "node").distinct()
    repeated = own.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("doc_id")
    links = links.union(own.join(repeated, "doc_id"))
    label = connected_components(node.select(F.col("node").alias("v")).distinct(), links).toDF("node", "component")
    out = sketch.select("doc_id", *same).join(node, same, "left").join(label, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
