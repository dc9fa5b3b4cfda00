"""Isolation forest (Liu, Ting and Zhou, 2008) for row anomaly scores.

MLlib has no isolation forest. Trees are grown from a bounded random sample
(at most trees x sample-size rows, brought to the driver), the forest is
shipped to the executors with the scoring function, and every row is scored
in Arrow batches. The contamination cut is a percentile over all scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.ordering import prefix_sum

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int):
    """Arrays (feature, threshold, left, right, size) of one isolation tree."""
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        feat[me], thr[me] = f, t
        mask = sub[:, f] < t
        left[me] = node(idx[mask], depth + 1)
        right[me] = node(idx[~mask], depth + 1)
        return me

    node(np.arange(len(x)), 0)
    return np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(size)


def grow_forest(sample: np.ndarray, trees: int = 100, sample_size: int = 256, seed: int = 42):
    rng = np.random.default_rng(seed)
    psi = min(sample_size, len(sample))
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    forest = []
    for _ in range(trees):
        idx = rng.choice(len(sample), size=psi, replace=False)
        forest.append(_grow(sample[idx], rng, limit))
    return forest, psi


def path_lengths(x: np.ndarray, tree) -> np.ndarray:
    feat, thr, left, right, size = tree
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = x[active, f] < thr[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        depth[active] += 1
        active = feat[node] >= 0
    leaf_c = np.array([average_path(s) for s in size])
    return depth + leaf_c[node]


def _scorer(forest, psi: int, keep: list[str], columns: list[str]):
    c = average_path(psi)

    def run(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            mean_path = np.mean([path_lengths(x, t) for t in forest], axis=0) if len(x) else np.zeros(0)
            raw = -np.power(2.0, -mean_path / c) if c > 0 else np.full(len(x), -1.0)
            yield pdf[keep].assign(raw=raw)
    return run


def isolation_forest(filled: DataFrame, id_col: str | list[str], columns: list[str], contamination: float = 0.1,
                     trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """``(id column or columns, raw, decision, is_anomaly)`` per row: raw = -2^(-mean path / c(psi)),
    decision = raw minus its ``contamination`` percentile (an observed score);
    negative decisions are anomalies. ``filled`` must have no missing features."""
    spark = filled.sparkSession
    keep = [id_col] if isinstance(id_col, str) else id_col
    ids = ", ".join(f"{c} {filled.schema[c].dataType.simpleString()}" for c in keep)
    n = filled.count()
    if n == 0:
        return spark.createDataFrame([], f"{ids}, raw double, decision double, is_anomaly boolean")
    want = trees * sample_size
    frac = min(1.0, 2.0 * want / n)
    pool = filled.select(*columns).sample(False, frac, seed=seed).toPandas().to_numpy(dtype=float)
    forest, psi = grow_forest(pool, trees, sample_size, seed)
    scored = filled.select(*keep, *columns).mapInPandas(_scorer(forest, psi, keep, columns), f"{ids}, raw double").persist()
    # The cut is an observed score (the smallest whose cumulative share reaches
    # ``contamination``), so at most that share of rows lies strictly below it.
    ranked = prefix_sum(scored.groupBy("raw").agg(F.count(F.lit(1)).alias("rows")), [], ["raw"], "rows")
    cut = ranked.where(F.col("before") + F.col("rows") >= contamination * n - 1e-9).agg(F.min("raw")).first()[0]
    out = scored.select(*keep, "raw", (F.col("raw") - F.lit(cut)).alias("decision"))
    return out.withColumn("is_anomaly", F.col("decision") < 0)


def anomaly_summary(scores: DataFrame, high: float = 10.0, moderate: float = 5.0, warn: float = 20.0) -> DataFrame:
    s = scores.agg(
        F.count_if("is_anomaly").alias("anomalies"), F.count(F.lit(1)).alias("_n"),
        F.min("decision").alias("score_min"), F.max("decision").alias("score_max"), F.avg("decision").alias("score_mean"),
    )
    pct = 100.0 * F.col("anomalies") / F.col("_n")
    return s.select(
        "anomalies", pct.alias("percent"), "score_min", "score_max", "score_mean",
        F.when(pct > high, "high").when(pct > moderate, "moderate").otherwise("low").alias("level"),
        (pct > warn).alias("warning"),
    )
