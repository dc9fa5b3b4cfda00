"""Random forests whose trees grow level by level, all with the same pass over the rows.

Each feature is cut into at most 32 bins, so a row takes a byte for each feature. A pass adds
up, tree by tree, the targets by open node, feature and bin; these sums are brought together
for each tree, in a task of its own, which finds the best split of every open node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
CHUNK = 1 << 16  #: rows that go down a tree at once
TASK = 1_000_000  #: rows of a task, about, when there are more than one for each core
BIN_SAMPLE = 50_000  #: rows, about, whose quantiles bound the bins
LEAF = 255  #: a cut that sends every row left
NOISE = 1e-12  #: gains below this share of a node's own sum are rounding errors

# How often a row is drawn into a bootstrap sample (Poisson with mean 1), by a random 16-bit number.
_CHANCES = np.exp(-1) / np.cumprod([1.0, *range(1, 12)])
DRAWN = np.searchsorted(_CHANCES.cumsum(), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Forest:
    """Grown trees, used like a forest of MLlib. Node i has the children 2i and 2i + 1."""

    bounds: list[np.ndarray]  #: upper bounds of each feature's bins, without the last
    feature: np.ndarray  #: by tree and node
    cut: np.ndarray  #: last bin that goes left, by tree and node
    value: np.ndarray  #: mean target or class shares, by tree and place on the lowest level
    featureImportances: DenseVector
    numClasses: int = 0

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean of all trees for each row: a target, or a share for each class."""
        bins, at = _binned(x, self.bounds).ravel(), np.arange(len(x)) * len(self.bounds)
        total = np.zeros((len(x), self.value.shape[2]))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            total += value[_place(bins, at, feature, cut, len(value).bit_length() - 1)]
        return total / len(self.value)

    def transform(self, frame: DataFrame) -> DataFrame:
        """``frame`` with the target or the number of the class predicted from ``vec`` as ``prediction``."""

        def predicted(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series(dtype="float64")
            found = self.predict(np.stack(x))
            return pd.Series(found.argmax(1).astype(float) if self.numClasses else found[:, 0])

        return frame.withColumn("prediction", F.pandas_udf(predicted, "double")(vector_to_array("vec")))


def _bounds(values: np.ndarray) -> np.ndarray:
    """The values themselves where there are few, else their quantiles."""
    distinct = np.unique(values)
    if len(distinct) > BINS:
        return np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))
    return distinct[:-1]


def _binned(x: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(b, x[:, i]) for i, b in enumerate(bounds)]).astype(np.uint8)


def _place(bins: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where rows, whose bins start ``at`` these positions, stand on a level of the tree."""
    node = np.ones(len(at), np.int64)
    for _ in range(levels):
        right = bins[at + feature[node]] > cut[node]
        node += node
        node += right
    return node - (1 << levels)


@dataclass
class _Tried:
    """The features, drawn anew for each node, among which it seeks its split."""

    seed: int
    features: int
    count: int

    def __call__(self, tree: int, level: int, nodes: int) -> np.ndarray:
        order = np.random.default_rng([self.seed, tree, level]).random((nodes, self.features)).argsort(1)
        return np.sort(order[:, : self.count], axis=1)


def _best(sums: np.ndarray, tried: np.ndarray, classes: int) -> np.ndarray:
    """For each node: feature (-1: none), cut and gain of its best split, rows left and right,
    and the means of itself, its left and its right side."""
    moments, n = (sums, sums.sum(0)) if classes else (sums[1:], sums[0])
    left, left_n = moments.cumsum(-1), n.cumsum(-1)
    own, own_n = left[..., -1:], left_n[..., -1:]
    right, right_n = own - left, own_n - left_n
    with np.errstate(divide="ignore", invalid="ignore"):
        before = (own**2).sum(0) / own_n
        gain = (left**2).sum(0) / left_n + (right**2).sum(0) / right_n - before
        gain[~((left_n > 0) & (right_n > 0) & (gain > NOISE * before))] = 0
        node, best = np.arange(len(tried)), gain.reshape(len(tried), -1).argmax(1)
        j, cut = np.divmod(best, BINS)
        pick = (node, j, cut)
        means = [own[:, node, j, 0] / own_n[node, j, 0], left[:, *pick] / left_n[pick], right[:, *pick] / right_n[pick]]
    feature = np.where(gain[pick] > 0, tried[node, j], -1)
    return np.column_stack([feature, cut, gain[pick], left_n[pick], right_n[pick], *(m.T for m in means)])


def _packed(rows: DataFrame, bounds: list[np.ndarray], scaled: Callable) -> DataFrame:
    """Blocks of rows: their number, the bins and the targets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(b for b in batches if b.num_rows):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y = scaled(batch.column(1).to_numpy(zero_copy_only=False))
            block = [[part << 32 | i], [_binned(x, bounds).tobytes()], [y.tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in block], ["block", "bins", "target"])

    return rows.mapInArrow(run, "block long, bins binary, target binary")


def _sums(blocks: DataFrame, level: int, opened: list[np.ndarray], feature: np.ndarray, cut: np.ndarray, tried: _Tried, classes: int) -> DataFrame:
    """For each tree and task: weights (and weighted targets, or by class) by open node, feature and bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), key=lambda r: r[0])
        if not held:
            return
        bins = np.frombuffer(b"".join(r[1] for r in held), np.uint8)
        target = np.frombuffer(b"".join(r[2] for r in held))
        width = len(bins) // len(target)
        for tree, nodes in enumerate(opened):
            if not len(nodes):
                continue
            draws = [np.random.default_rng([tried.seed, tree, r[0]]).bytes(len(r[2]) // 4) for r in held]
            weight = DRAWN[np.frombuffer(b"".join(draws), np.uint16)]
            rows, choice = np.flatnonzero(weight), tried(tree, level, len(nodes))
            slots = np.full(1 << level, -1)
            slots[nodes - (1 << level)] = np.arange(len(nodes))
            size = choice.size * BINS
            total = np.zeros((classes or 2) * size)
            for i in range(0, len(rows), CHUNK):
                some = rows[i : i + CHUNK]
                slot = slots[_place(bins, some * width, feature[tree], cut[tree], level)]
                some, slot = some[slot >= 0], slot[slot >= 0]
                w, y = weight[some].astype(float), target[some]
                base = slot * (choice.shape[1] * BINS) + (y.astype(np.int64) * size if classes else 0)
                for j in range(choice.shape[1]):
                    cell = base + j * BINS + bins[some * width + choice[slot, j]]
                    if classes:
                        total += np.bincount(cell, w, len(total))
                    else:
                        total[:size] += np.bincount(cell, w, size)
                        total[size:] += np.bincount(cell, w * y, size)
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([total.tobytes()])], ["tree", "sums"])

    return blocks.mapInArrow(run, "tree int, sums binary")


def _splits(sums: DataFrame, level: int, sizes: list[int], tried: _Tried, classes: int) -> DataFrame:
    """For each tree what ``_best`` finds for its open nodes, by all tasks' sums."""

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        choice = tried(tree, level, sizes[tree])
        total = sum(np.frombuffer(s) for s in parts["sums"]).reshape(-1, *choice.shape, BINS)
        return pd.DataFrame({"tree": [tree], "found": [_best(total, choice, classes).tobytes()]})

    return sums.groupBy("tree").applyInPandas(run, "tree int, found binary")


def grow(train: DataFrame, target: str, trees: int, depth: int, seed: int, classes: int = 0, tried: Callable[[int], int] = int) -> Forest:
    """A forest that predicts ``target`` from ``vec``: the number of a class if there are ``classes``, else a value.

    Each node seeks its split among ``tried`` (number of features) features. Targets are held as
    whole numbers whose sums are exact, so the order of adding doesn't change a tree.
    """
    rows = train.select(vector_to_array("vec").alias("x"), F.col(target).cast("double").alias("y"))
    n, low, high = rows.agg(F.count("y"), F.min("y"), F.max("y")).first()
    if not n:
        raise ValueError("There are no rows to learn from.")
    middle, unit = (0.0, 1.0) if classes else (low / 2 + high / 2, (high / 2 - low / 2) / (2.0**50 / n) or 1.0)
    sample = rows.select("x").sample(min(1.0, BIN_SAMPLE / n), seed).toPandas()["x"]
    bounds = [_bounds(column) for column in np.stack(sample).T]
    pick = _Tried(seed, len(bounds), tried(len(bounds)))
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, n // TASK)
    blocks = _packed(rows, bounds, lambda y: np.rint((y - middle) / unit)).repartition(tasks).persist()

    feature, cut = np.zeros((trees, 1 << depth), np.int64), np.full((trees, 1 << depth), LEAF, np.uint8)
    value, gains = np.full((trees, 2 << depth, classes or 1), np.nan), np.zeros((trees, len(bounds)))
    opened = [np.array([1])] * trees
    for level in range(depth):
        sums = _sums(blocks, level, opened, feature, cut, pick, classes)
        below = [np.zeros(0, np.int64)] * trees
        for tree, found in _splits(sums, level, [len(nodes) for nodes in opened], pick, classes).collect():
            found, node = np.frombuffer(found).reshape(len(opened[tree]), -1), opened[tree]
            means = found[:, 5:].reshape(len(node), 3, -1)
            value[tree, node] = means[:, 0]
            split = found[:, 0] >= 0
            found, node, means = found[split], node[split], means[split]
            feature[tree, node], cut[tree, node] = found[:, 0], found[:, 1]
            value[tree, 2 * node], value[tree, 2 * node + 1] = means[:, 1], means[:, 2]
            np.add.at(gains[tree], found[:, 0].astype(int), found[:, 2])
            below[tree] = np.concatenate([2 * node[found[:, 3] > 1], 2 * node[found[:, 4] > 1] + 1])
        opened = below
        if not any(map(len, opened)):
            break
    blocks.unpersist()

    for level in range(depth):  # rows of a leaf go left down to the lowest level
        node = np.arange(1 << level, 2 << level)
        value[:, 2 * node] = np.where((cut[:, node] == LEAF)[..., None], value[:, node], value[:, 2 * node])
    grown = ~np.isnan(value[:, 1 << depth, 0])  # a tree may have drawn none of very few rows
    leaves = value[grown, 1 << depth :]
    if not classes:
        leaves = np.clip(leaves * unit + middle, low, high)
    shares = (gains / np.maximum(gains.sum(1, keepdims=True), np.finfo(float).tiny)).sum(0)
    return Forest(bounds, feature[grown], cut[grown], np.nan_to_num(leaves), DenseVector(shares / (shares.sum() or 1)), classes)
