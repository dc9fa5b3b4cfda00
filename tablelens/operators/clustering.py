"""Unsupervised structure: k-means and the elbow rule, cluster quality
indices and principal components, on prepared feature arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.kmeans import fit_all

SEED = 42
# Distinct points up to which the silhouette is exact; the first sample's size above that.
SILHOUETTE_ANCHORS = 5000


def _vec(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features)))


def fit_kmeans(points: DataFrame, k: int, seed: int = SEED, features: str = "features", weight: str | None = None):
    """Lloyd iterations run to a fixed point (tol 0), so each row's label is its
    nearest centre and each centre the mean of its rows. ``weight`` names a column
    with the number of rows that a point stands for."""
    km = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="cluster", maxIter=500, tol=0.0)
    if weight:
        km = km.setWeightCol(weight)
    return km.fit(_vec(points, features))


def kmeans_labels(model, points: DataFrame, id_col: str, features: str = "features") -> DataFrame:
    return model.transform(_vec(points, features)).select(id_col, F.col("cluster").cast("int"))


def kmeans_report(model, spark) -> DataFrame:
    """Centres in scaled units and the inertia (sum of squared distances to centres)."""
    cost = float(model.summary.trainingCost)
    rows = [(i, [float(v) for v in c], cost) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, inertia double")


def total_sum_of_squares(points: DataFrame, dims: int, features: str = "features") -> float:
    aggs = [F.var_pop(F.col(features)[i]) * F.count(F.col(features)[i]) for i in range(dims)]
    row = points.agg(*aggs).first()
    return float(sum(v or 0.0 for v in row))


def elbow(points: DataFrame, dims: int, max_k: int = 10, restarts: int = 1, first_k: int = 1, features: str = "features"):
    """Inertia for k = first_k..min(max_k, n-1); k = 1 is the total sum of squares."""
    return elbow_models(points, dims, max_k, restarts, first_k, features)[0]


def elbow_models(points: DataFrame, dims: int, max_k: int = 10, restarts: int = 1, first_k: int = 1, features: str = "features", weight: str | None = None):
    """The curve of ``elbow`` and, for each k above 1, the model with that inertia.
    All fits (and restarts with other seeds) share their passes over the points."""
    pts = points.select(features, *([weight] if weight else []))
    n = pts.count()
    ks = list(range(first_k, min(max_k, n - 1) + 1))
    jobs = [(k, SEED + r) for k in ks if k > 1 for r in range(restarts)]
    best: dict[int, float] = {}
    models = {}
    for (k, _), model in zip(jobs, fit_all(pts, jobs, features, weight, n), strict=True):
        cost = model.summary.trainingCost
        if cost < best.get(k, float("inf")):
            best[k], models[k] = cost, model
    if 1 in ks:
        best[1] = total_sum_of_squares(pts, dims, features)
    return [(k, best[k]) for k in ks], models


def choose_k(curve: list[tuple[int, float]]) -> int:
    """Elbow rule: with d_j = I_(j+1) - I_j and ratio_j = (d_(j+1) - d_j) / d_j, the
    k at index argmin(ratio) + 1 (first on ties), capped at the last k."""
    ks = [k for k, _ in curve]
    inertia = np.array([v for _, v in curve])
    if len(ks) < 3:
        return ks[0]
    d = np.diff(inertia)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.diff(d) / d[:-1]
    ratio = np.where(np.isnan(ratio), np.inf, ratio)
    idx = int(np.argmin(ratio)) + 1
    return ks[min(idx, len(ks) - 1)]


def segment(points: DataFrame, dims: int, max_k: int = 10, restarts: int = 10, features: str = "features") -> tuple[DataFrame, list[tuple[int, float]], int]:
    """``points`` with a column ``cluster``, the elbow curve, and the number of clusters chosen from it.

    Equal points are fitted as one with a weight, so the many fits read a table of
    distinct points, and the table itself is read once more for its labels.
    Clusters are numbered from 0, and none is empty. Fewer than three distinct
    points are one cluster.
    """
    distinct = points.groupBy(features).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    curve, fitted = elbow_models(distinct, dims, max_k, restarts, first_k=2, features=features, weight="weight")
    if not curve:
        return points.withColumn("cluster", F.lit(0)), curve, 1
    model = fitted[choose_k(curve)]
    used = [i for i, size in enumerate(model.summary.clusterSizes) if size]
    number = F.create_map(*[F.lit(x) for pair in zip(used, range(len(used)), strict=True) for x in pair])
    labelled = model.transform(_vec(points, features)).drop("_vec")
    return labelled.withColumn("cluster", F.element_at(number, F.col("cluster"))), curve, len(used)


def cluster_profile(rows: DataFrame, labels: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Size, mean and sample sd of each (filled, original-unit) feature per cluster."""
    j = rows.join(labels, id_col)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])
    long = j.select("cluster", F.inline(items))
    g = long.groupBy("cluster", "feature").agg(F.count(F.lit(1)).alias("size"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    sizes = [r["count"] for r in j.groupBy("cluster").count().collect()]
    unbalanced = bool(sizes) and min(sizes) > 0 and max(sizes) / min(sizes) > 5
    return g.select(F.col("cluster").cast("int"), "feature", F.col("size").cast("long"), "mean", "std", F.lit(unbalanced).alias("unbalanced"))


def calinski_harabasz(points: DataFrame, label: str, dims: int, features: str = "features") -> DataFrame:
    """(B/(k-1)) / (W/(n-k)) from per-label counts, means and variances (one aggregate)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dims):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    g = points.groupBy(label).agg(*aggs).collect()
    n = sum(r["n"] for r in g)
    k = len(g)
    spark = points.sparkSession
    if n == 0:
        return spark.createDataFrame([(None, 0, 0)], "score double, n bigint, k int")
    centre = [sum(r["n"] * r[f"m{i}"] for r in g) / n for i in range(dims)]
    B = sum(r["n"] * sum((r[f"m{i}"] - centre[i]) ** 2 for i in range(dims)) for r in g)
    W = sum(r["n"] * sum(r[f"v{i}"] for i in range(dims)) for r in g)
    score = None if (k < 2 or k == n or W == 0) else (B / (k - 1)) / (W / (n - k))
    return spark.createDataFrame([(score, n, k)], "score double, n bigint, k int")


def _silhouette_sums(anchors: np.ndarray, dims: int):
    """Per point batch: summed distances from every anchor to the batch's points
    of each label, each point times its ``n``. Points are taken a few at a time, so
    the anchors-by-points array stays small whatever the batch size."""
    chunk = max(1, (1 << 20) // (len(anchors) * dims))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            pts = np.array(pdf["features"].tolist(), dtype=float).reshape(-1, dims)
            labels, n = pdf["_label"].to_numpy(), pdf["n"].to_numpy()
            for lab in np.unique(labels):
                sel, weight = pts[labels == lab], n[labels == lab]
                dist = np.zeros(len(anchors))
                for start in range(0, len(sel), chunk):
                    part = sel[start:start + chunk]
                    dist += np.sqrt(((anchors[:, None, :] - part[None, :, :]) ** 2).sum(axis=2)) @ weight[start:start + chunk]
                yield pd.DataFrame({"_aid": np.arange(len(anchors)), "_label": lab, "s": dist})
    return run


def silhouette(points: DataFrame, label: str, dims: int, features: str = "features", max_anchors: int = SILHOUETTE_ANCHORS, error: float = 0.02) -> DataFrame:
    """Mean Euclidean silhouette, exact or estimated to within ``error`` of its value.

    Equal points of a label are one point with a count. Up to about ``max_anchors``
    distinct points all are anchors, whose silhouettes are averaged (exact). Beyond
    that, points are drawn with chances in proportion to their counts, so that one
    that holds a large share of the rows is always in. If four standard errors
    exceed ``error``, a larger sample is drawn, in the end all points. The anchors
    are sent with the task closure; each partition adds its distances per anchor
    and label, and only those partial sums are shuffled.
    """
    spark = points.sparkSession
    pts = points.select(F.col(label).alias("_label"), F.col(features).alias("features")).where(F.col("_label").isNotNull())
    pts = pts.groupBy("_label", "features").agg(F.count(F.lit(1)).alias("n")).persist()
    sizes = {r["_label"]: r["size"] for r in pts.groupBy("_label").agg(F.sum("n").alias("size")).collect()}
    n, k, distinct = sum(sizes.values()), len(sizes), pts.count()
    if not (1 < k < n):
        pts.unpersist()
        return spark.createDataFrame([(0.0, n, 0)], "score double, points bigint, anchors bigint")
    want = n if distinct <= max_anchors else max_anchors
    while True:
        chance = F.least(F.lit(1.0), F.col("n") * (want / n)) if want < n else F.lit(1.0)
        draw = F.pmod(F.xxhash64(F.lit(SEED), "features", "_label"), F.lit(1 << 30)) / float(1 << 30)
        drawn = pts.withColumn("chance", chance).where(draw < F.col("chance")).toPandas()
        anchors = np.array(drawn["features"].tolist(), dtype=float).reshape(-1, dims)
        if len(anchors):
            sums = pts.mapInPandas(_silhouette_sums(anchors, dims), "_aid long, _label string, s double").groupBy("_aid", "_label").agg(F.sum("s").alias("s"))
            total = sums.toPandas().pivot(index="_aid", columns="_label", values="s").sort_index()
            size = np.array([sizes[c] for c in total.columns])
            own = total.columns.get_indexer(drawn["_label"])
            row = np.arange(len(drawn))
            mean = total.to_numpy() / size
            a = total.to_numpy()[row, own] / np.maximum(size[own] - 1, 1)
            mean[row, own] = np.inf
            b = mean.min(axis=1)
            s = np.where((size[own] > 1) & (np.maximum(a, b) > 0), (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
            p = drawn["chance"].to_numpy()
            weight = drawn["n"].to_numpy() / p
            score = float((weight * s).sum() / weight.sum())
            off = 4 * float(np.sqrt(((1 - p) * (weight * (s - score)) ** 2).sum())) / weight.sum()
            if want >= n or off <= error * abs(score):
                break
            want *= max(2.0, min(100.0, 1.2 * (off / (error * max(abs(score), 1e-9))) ** 2))
        else:
            want *= 2
    pts.unpersist()
    return spark.createDataFrame([(score, n, int(drawn["n"].sum()))], "score double, points bigint, anchors bigint")


def covariance(points: DataFrame, dims: int, features: str = "features") -> tuple[np.ndarray, int]:
    """Population covariance matrix of the feature arrays (one aggregate, dims x dims)."""
    x = [F.col(features)[i] for i in range(dims)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dims) for j in range(i, dims)]
    row = points.agg(*aggs).first()
    cov = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return cov, row["n"]


def principal_components(points: DataFrame, dims: int, features: str = "features"):
    """Eigenvalues (descending) and unit eigenvectors of the covariance, each signed
    so its largest-magnitude entry is positive."""
    cov, n = covariance(points, dims, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs, n


def project(points: DataFrame, keep: list[str], vecs: np.ndarray, count: int, features: str = "features", prefix: str = "pc") -> DataFrame:
    dims = vecs.shape[0]
    cols = []
    for j in range(count):
        expr = F.lit(0.0)
        for i in range(dims):
            expr = expr + F.col(features)[i] * float(vecs[i, j])
        cols.append(expr.alias(f"{prefix}{j + 1}"))
    return points.select(*keep, *cols)


def loadings(vecs: np.ndarray, names: list[str], count: int, spark) -> DataFrame:
    rows = [(j + 1, names[i], float(vecs[i, j])) for j in range(count) for i in range(len(names))]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def variance_ratios(vals: np.ndarray, n: int, spark, target: float = 0.95) -> DataFrame:
    total = float(vals.sum())
    m = min(len(vals), max(n - 1, 0))
    ratios = [float(v) / total if total > 0 else 0.0 for v in vals[:m]]
    cum = np.cumsum(ratios).tolist() if ratios else []
    need = next((i + 1 for i, c in enumerate(cum) if c >= target - 1e-12), m)
    rows = [(i + 1, ratios[i], float(cum[i]), need) for i in range(m)]
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative double, components_for_95 int")
