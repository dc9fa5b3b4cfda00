"""Models and clustering checked against NumPy on small planted data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.operators import anomaly, clustering, features, kmeans, models

FEATS = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.RandomState(0)
    centres = np.array([[0, 0, 0], [6, 6, 0], [0, 6, 6]])
    lab = rng.randint(0, 3, 600)
    x = centres[lab] + rng.normal(0, 1, (600, 3))
    y = 2 + x @ np.array([1.5, -2.0, 0.5]) + rng.normal(0, 0.1, 600)
    pdf = pd.DataFrame(x, columns=FEATS).assign(id=np.arange(600), y=y, label=np.array(["a", "b", "c"])[lab])
    pdf.loc[::50, "f1"] = np.nan  # missing values to fill
    return pdf, spark.createDataFrame(pdf)


def test_linear_regression_matches_least_squares(planted):
    pdf, df = planted
    frame = models.regression_frame(df, "id", FEATS, "y")
    pred = models.regression_predictions(models.fit_linear(frame), frame, "id").toPandas().sort_values("id")
    filled = pdf[FEATS].fillna(pdf[FEATS].mean())
    train = pred["split"].to_numpy() == "train"
    a = np.column_stack([np.ones(len(pdf)), filled.to_numpy()])
    coef, *_ = np.linalg.lstsq(a[train], pdf["y"].to_numpy()[train], rcond=None)
    assert np.allclose(pred["prediction"].to_numpy(), a @ coef, atol=1e-6)


def test_logistic_regression_is_at_the_penalized_optimum(planted):
    pdf, df = planted
    frame, labels = models.classification_frame(df, "id", FEATS, "label")
    model = models.fit_logistic(frame)
    train = frame.where("split = 'train'").toPandas()
    x = np.array(train["_arr"].tolist())
    y = train["label"].astype(int).to_numpy()
    w, b = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(len(labels))[y]
    grad_w = (p - onehot).T @ x + w  # summed log-loss plus half the squared weights
    assert np.abs(grad_w).max() < 1e-3 * len(y)


def test_kmeans_converged_laws(spark, planted):
    _, df = planted
    pts = features.prepare_features(df, FEATS, ["id"])
    model = clustering.fit_kmeans(pts, 3)
    lab = clustering.kmeans_labels(model, pts, "id").join(pts, "id").toPandas()
    x = np.array(lab["features"].tolist())
    centres = np.array([x[lab["cluster"] == k].mean(axis=0) for k in range(3)])
    nearest = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
    assert (nearest == lab["cluster"].to_numpy()).all()
    assert np.allclose(sorted(map(tuple, centres)), sorted(map(tuple, model.clusterCenters())), atol=1e-6)


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_and_calinski_match_numpy(spark, planted):
    pdf, df = planted
    pts = features.prepare_features(df, FEATS, ["id", "label"])
    got = clustering.silhouette(pts, "label", 3).first()
    local = pts.toPandas()
    x, labels = np.array(local["features"].tolist()), local["label"].to_numpy()
    assert got["anchors"] == 600 and got["score"] == pytest.approx(_silhouette(x, labels), abs=1e-9)
    ch = clustering.calinski_harabasz(pts, "label", 3).first()
    c = x.mean(axis=0)
    groups = [x[labels == k] for k in sorted(set(labels))]
    b = sum(len(g) * ((g.mean(0) - c) ** 2).sum() for g in groups)
    w = sum(((g - g.mean(0)) ** 2).sum() for g in groups)
    assert ch["score"] == pytest.approx((b / 2) / (w / (600 - 3)), rel=1e-9)


def test_pca_matches_eigen_decomposition(spark, planted):
    _, df = planted
    pts = features.prepare_features(df, FEATS, ["id"])
    vals, vecs, n = clustering.principal_components(pts, 3)
    x = np.array(pts.toPandas()["features"].tolist())
    ev = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(vals, ev)
    proj = clustering.project(pts, ["id", "features"], vecs, 2).toPandas()
    assert np.allclose(proj["pc1"], np.array(proj["features"].tolist()) @ vecs[:, 0])


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.RandomState(2)
    x = np.vstack([rng.normal(0, 1, (500, 2)), rng.normal(0, 1, (10, 2)) + 12])
    pdf = pd.DataFrame(x, columns=["a", "b"]).assign(id=np.arange(510))
    out = anomaly.isolation_forest(spark.createDataFrame(pdf), "id", ["a", "b"], contamination=0.1).toPandas()
    assert out["is_anomaly"].sum() <= 51
    assert out.set_index("id").loc[range(500, 510), "is_anomaly"].all()


def test_a_label_without_training_rows_is_kept_and_missed(spark, planted):
    _, df = planted
    test_id = df.select("id", features.split_column("id", 0.2, models.SEED).alias("split")).where("split = 'test'").first().id
    odd = df.withColumn("label", F.when(F.col("id") == test_id, "rare").otherwise(F.col("label")))
    frame, labels = models.classification_frame(odd, "id", FEATS, "label")
    assert labels == ["a", "b", "c"]
    for fit in (models.fit_logistic, models.fit_forest_classifier):
        model = fit(frame)
        assert model.numClasses == 3
        pred = models.class_predictions(model, frame, "id", labels)
        assert pred.count() == odd.count()
        row = pred.where(F.col("id") == test_id).first()
        assert row.actual == "rare" and row.predicted in labels


def test_cluster_sizes_count_rows(spark):
    rows = spark.createDataFrame([(1, 0.0)] * 6 + [(2, 5.0)], "id long, x double")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "id long, cluster int")
    profile = clustering.cluster_profile(rows, labels, "id", ["x"]).collect()
    assert sorted((r.cluster, r["size"], r.unbalanced) for r in profile) == [(0, 6, True), (1, 1, True)]


def test_elbow_models_have_the_inertia_of_the_curve(spark):
    points = spark.createDataFrame([([float(i % 4 * 10 + i % 3), 0.0],) for i in range(60)], "features array<double>")
    curve, fitted = clustering.elbow_models(points, 2, max_k=5, restarts=3, first_k=2)
    assert all(fitted[k].summary.trainingCost == cost for k, cost in curve)


def test_restarts_share_their_passes_over_the_points(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(0, 1, (200, 2)), rng.normal(8, 1, (200, 2)), rng.normal([0, 8], 1, (200, 2))])
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    curve, fitted = clustering.elbow_models(points, 2, max_k=4, restarts=20, first_k=2)
    assert jobs() - before < 120  # 60 fits with several jobs each would be more
    for k, cost in curve:
        centres = np.array(fitted[k].clusterCenters())
        far = ((x[:, None] - centres[None]) ** 2).sum(-1)
        mine = far.argmin(1)
        assert np.allclose(centres, [x[mine == i].mean(0) for i in range(k)])
        assert cost == pytest.approx(far.min(1).sum())


def test_fits_of_few_distinct_points(spark):
    points = spark.createDataFrame([([0.0, 1.0], 3), ([4.0, 1.0], 1)] * 3, "features array<double>, n int")
    (fit,) = kmeans.fit_all(points, [(5, 1)], weight="n")
    assert sorted(fit.centres.tolist()) == [[0.0, 1.0], [4.0, 1.0]]
    assert fit.summary.trainingCost == 0 and sorted(fit.summary.clusterSizes) == [3, 9]


def test_rows_get_the_nearest_centre_of_a_shared_fit(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (300, 3))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>")
    fits = kmeans.fit_all(points, [(4, 1), (6, 2)])
    for fit in fits:
        got = clustering.kmeans_labels(fit, points, "id").toPandas().sort_values("id")["cluster"].to_numpy()
        assert (got == ((x[:, None] - fit.centres[None]) ** 2).sum(-1).argmin(1)).all()
        assert np.allclose(fit.centres, [x[got == i].mean(0) for i in range(len(fit.centres))])


def test_a_pass_does_many_steps(spark):
    x = np.random.default_rng(7).uniform(0, 1, (3000, 2))
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    fits = kmeans.fit_all(points, [(12, seed) for seed in range(4)])
    assert jobs() - before < 25  # a job for each step would be more
    for fit in fits:
        mine = ((x[:, None] - fit.centres[None]) ** 2).sum(-1).argmin(1)
        assert np.allclose(fit.centres, [x[mine == i].mean(0) for i in range(12)])


def test_weighted_fits_that_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SAMPLE", 60)
    monkeypatch.setattr(kmeans, "OPEN", 40)
    rng = np.random.default_rng(9)
    x, n = rng.normal(0, 1, (900, 2)), rng.integers(1, 5, 900)
    points = spark.createDataFrame([(v.tolist(), int(w)) for v, w in zip(x, n)], "features array<double>, n int")
    for fit in kmeans.fit_all(points, [(3, 1), (5, 1), (5, 2)], weight="n"):
        far = ((x[:, None] - fit.centres[None]) ** 2).sum(-1)
        mine = far.argmin(1)
        assert np.allclose(fit.centres, [np.average(x[mine == i], axis=0, weights=n[mine == i]) for i in range(len(fit.centres))])
        assert fit.summary.trainingCost == pytest.approx(far.min(1) @ n)
        assert fit.summary.clusterSizes == [n[mine == i].sum() for i in range(len(fit.centres))]


def test_fits_over_few_points_start_few_tasks(spark):
    x = np.random.default_rng(12).normal(0, 1, (500, 2))
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").distinct()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    spark.sparkContext.setJobGroup("few points", "")
    try:
        clustering.elbow_models(points, 2, max_k=4, first_k=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    seen = spark.sparkContext.statusTracker()
    stages = {s for job in seen.getJobIdsForGroup("few points") for s in seen.getJobInfo(job).stageIds}
    tasks = [info.numTasks for s in stages if (info := seen.getStageInfo(s)) and info.numCompletedTasks]
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism
