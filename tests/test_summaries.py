"""Summaries, reports and model evaluations against the same figures from NumPy and pandas."""

from __future__ import annotations

import datetime as dt
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.functions.distributions import normal_quantile
from tablelens.operators import anomaly, clustering, correlation, events, features, insights, models, profile, series
from tablelens.plans import insights as insight_jobs
from tablelens.plans import ml, reports, streams
from tablelens.plans.profiling import CUSTOMER_MEASURES
from tablelens.sources.catalog import dataset_info


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def test_normal_quantiles(spark):
    p = [1e-6, 0.001, 0.075, 0.3, 0.5, 0.6, 0.925, 0.999999]
    rows = spark.createDataFrame([(x,) for x in [*p, None]], "p double")
    got = {r.p: r.z for r in rows.select("p", normal_quantile(F.col("p")).alias("z")).collect()}
    assert [got[x] for x in p] == pytest.approx([NormalDist().inv_cdf(x) for x in p], rel=1e-9, abs=1e-15)
    assert got[None] is None


def test_tables_are_listed_with_their_sizes(spark, tables_dir):
    names = ["customer_records", "daily_metrics"]
    for r in dataset_info(spark, tables_dir, names).collect():
        want = table(tables_dir, r.name)
        assert (r.row_count, r.column_count) == want.shape
        assert r.size_bytes == os.path.getsize(os.path.join(tables_dir, f"{r.name}.parquet"))
        names.remove(r.name)
    assert not names


def test_dataset_summary_counts_columns_and_bytes(spark):
    df = spark.createDataFrame([(1, 2.0, "é", True), (None, None, None, None)], "a long, b double, c string, d boolean")
    assert tuple(profile.dataset_summary(df).first()) == (2, 4, 2, 1, 2 * (16 + 8 + 8 + 1) + 2)


def test_reports_hold_the_figures_of_the_table(spark, tables_dir):
    data = table(tables_dir, "customer_records")
    x = data[CUSTOMER_MEASURES].astype(float)
    exported = {(r.section, r.metric): r.value for r in reports.export_results(spark, tables_dir).collect()}
    report = {(r.section, r.subject, r.metric): r.value for r in reports.report_tables(spark, tables_dir).collect()}
    assert report["summary", "", "rows"] == len(data) and report["summary", "", "columns"] == data.shape[1]
    for c in CUSTOMER_MEASURES:
        for metric, want in (("mean", x[c].mean()), ("std", x[c].std()), ("min", x[c].min()), ("max", x[c].max())):
            assert exported[c, metric] == report["descriptive", c, metric] == pytest.approx(want)
    pairs = {tuple(k[1].split("|")): v for k, v in report.items() if k[0] == "correlation"}
    r = x.corr()
    assert len(pairs) >= len(CUSTOMER_MEASURES) * (len(CUSTOMER_MEASURES) - 1) / 2
    assert all(v == pytest.approx(r.loc[a, b]) for (a, b), v in pairs.items())


def test_correlation_summary_bands(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 300))
    x = pd.DataFrame({"a": a, "b": a + 0.3 * b, "c": a + 1.7 * b, "d": rng.normal(size=300)})
    r = x.corr().abs().to_numpy()
    got = correlation.correlation_summary(spark.createDataFrame(x), list(x.columns)).first()
    off = r[np.triu_indices(4, 1)]
    assert got.strong_pairs + got.moderate_pairs + got.weak_pairs + got.very_weak_pairs == 6
    assert got.strong_pairs == (off >= 0.7).sum()
    assert (got.max_abs_r, got.min_abs_r, got.mean_abs_r, got.max_abs_r_off_diagonal) == pytest.approx((1, r.min(), r.mean(), off.max()))


def test_series_summary_finds_the_trend(spark):
    rng = np.random.default_rng(2)
    first = dt.date(2024, 1, 1)
    y = {"up": 3 + 0.5 * np.arange(40) + rng.normal(size=40), "short": np.array([5.0, 4, 3, 2, 1])}
    rows = [(k, first + dt.timedelta(days=i), i, float(v)) for k, values in y.items() for i, v in enumerate(values)]
    got = {r.store: r for r in series.series_summary(spark.createDataFrame(rows, "store string, day date, position int, value double"), "store").collect()}
    up, short = got["up"], got["short"]
    slope, intercept = np.polyfit(np.arange(40), y["up"], 1)
    week = [y["up"][i::7].mean() for i in range(7)]
    assert (up.slope, up.intercept, up.mean, up.std) == pytest.approx((slope, intercept, y["up"].mean(), y["up"].std(ddof=1)))
    assert (up.r2, up.weekday_std, up.moving_average_last) == pytest.approx((np.corrcoef(np.arange(40), y["up"])[0, 1] ** 2, np.std(week, ddof=1), y["up"][-7:].mean()))
    assert up.p_value < 1e-9 and up.direction == "increasing" and up.strong_trend and not up.few_points
    assert short.direction == "decreasing" and short.few_points and short.weekday_std is None and short.moving_average_last is None
    assert (short.slope, short.points, short.last_day) == (-1, 5, dt.date(2024, 1, 5))


def test_split_is_a_fifth_and_the_same_for_copies(spark):
    ids = spark.range(20_000)
    side = features.split_column("id", 0.2, 42).alias("side")
    once = dict(ids.select("id", side).collect())
    assert 0.18 < sum(s == "test" for s in once.values()) / len(once) < 0.22
    assert all(once[i] == s for i, s in ids.union(ids).repartition(7).select("id", side).collect())


def test_forest_regression_learns_and_ranks_features(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, (1200, 3))
    rows = [(i, *map(float, v), float(4 * (v[1] > 0) + 0.5 * v[0])) for i, v in enumerate(x)]
    frame = models.regression_frame(spark.createDataFrame(rows, "id long, a double, b double, c double, y double"), "id", ["a", "b", "c"], "y")
    model = models.fit_forest_regressor(frame)
    pred = models.regression_predictions(model, frame, "id")
    test = pred.where("split = 'test'").toPandas()
    mse = ((test.actual - test.prediction) ** 2).mean()
    got = models.regression_metrics(pred).first()
    assert (got.n, got.mse, got.r2) == pytest.approx((len(test), mse, 1 - mse / test.actual.var(ddof=0)))
    assert got.r2 > 0.9  # trees split at 32 quantiles, so rows near the step at 0 are missed by up to 4
    weight = dict(models.importances(model, ["a", "b", "c"], spark).collect())
    assert sum(weight.values()) == pytest.approx(1) and weight["b"] > weight["a"] > weight["c"]


def test_classification_report_and_model_comparison(spark):
    cells = {("a", "a"): 6, ("a", "b"): 2, ("b", "b"): 3, ("b", "a"): 1, ("c", "a"): 1}
    rows = [("test", *pair) for pair, n in cells.items() for _ in range(n)] + [("train", "a", "b")] * 5
    got = {r.class_label: r for r in models.classification_report(spark.createDataFrame(rows, "split string, actual string, predicted string")).collect()}
    assert (got["a"].precision, got["a"].recall, got["a"].support, got["a"].accuracy) == pytest.approx((6 / 8, 6 / 8, 8, 9 / 13))
    assert (got["c"].precision, got["c"].recall, got["c"].f1) == (0, 0, 0)
    assert got["macro avg"].recall == pytest.approx((6 / 8 + 3 / 4 + 0) / 3)
    assert got["weighted avg"].precision == pytest.approx((8 * 6 / 8 + 4 * 3 / 5) / 13)
    results = [("line", "regression", "r2", 0.45), ("forest", "regression", "r2", 0.85), ("logit", "classification", "accuracy", 0.9), ("none", "classification", "accuracy", None)]
    got = {r.model: (r.band, r.best, r.warning) for r in models.compare(results, spark).collect()}
    assert got == {"line": ("moderate", False, True), "forest": ("excellent", True, False), "logit": ("good", True, False), "none": (None, False, None)}


def test_elbow_rule_finds_planted_groups(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(c, 0.05, (40, 2)) for c in ((0, 0), (9, 0), (0, 9))])
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    curve = clustering.elbow(points, 2, max_k=6, restarts=4, first_k=2)
    inertia = dict(curve)
    assert inertia[3] == pytest.approx(sum(((g - g.mean(0)) ** 2).sum() for g in np.split(x, 3)))
    assert inertia[2] > 50 * inertia[3]
    assert clustering.choose_k([(2, 100.0), (3, 20.0), (4, 15.0), (5, 12.0)]) == 3
    assert clustering.choose_k([(2, 100.0)]) == 2


def test_variance_shares_and_projection(spark, tables_dir):
    points = np.array(ml.prepare_features(spark, tables_dir).toPandas()["features"].tolist())
    want = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    want /= want.sum()
    got = ml.pca_variance(spark, tables_dir).toPandas().sort_values("component")
    assert np.allclose(got.explained_ratio, want) and np.allclose(got.cumulative, want.cumsum())
    assert set(got.components_for_95) == {int((want.cumsum() < 0.95).sum()) + 1}
    flat = ml.cluster_projection(spark, tables_dir).toPandas()
    assert len(flat) == len(points) and set(flat.cluster) == {0, 1, 2}
    assert flat.x.var(ddof=0) / len(points[0]) == pytest.approx(want[0]) and abs(flat.x.corr(flat.y)) < 1e-9


def test_anomaly_reports(spark, tables_dir):
    rows = [(i, -0.1 * i, i > 0) for i in range(3)] + [(i, 0.5, False) for i in range(3, 10)]
    got = anomaly.anomaly_summary(spark.createDataFrame(rows, "id long, decision double, is_anomaly boolean")).first()
    assert (got.anomalies, got.level, got.warning) == (2, "high", False)
    assert (got.percent, got.score_min, got.score_max, got.score_mean) == pytest.approx((20, -0.2, 0.5, 0.32))
    scores = ml.isolation_forest(spark, tables_dir).toPandas().drop_duplicates("sample_id").sort_values(["decision", "sample_id"])
    top = ml.top_anomalies(spark, tables_dir).toPandas()
    assert top["rank"].tolist() == [1, 2, 3, 4, 5] and top.sample_id.tolist() == scores.sample_id.tolist()[:5]


def test_structure_findings(spark, tables_dir):
    points = features.prepare_features(spark.read.parquet(os.path.join(tables_dir, "feature_samples.parquet")), ml.FEATURES, ["cohort"]).toPandas().dropna(subset=["cohort"])
    x, label = np.array(points.features.tolist()), points.cohort.to_numpy()
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    size = points.cohort.value_counts()
    near = pd.DataFrame({c: apart[:, label == c].sum(1) for c in size.index})
    own = np.array([near.loc[i, c] / max(size[c] - 1, 1) for i, c in enumerate(label)])
    other = np.array([min(near.loc[i, d] / size[d] for d in size.index if d != c) for i, c in enumerate(label)])
    want = np.where(size[label] > 1, (other - own) / np.maximum(own, other), 0).mean()
    got = {r.rule: r for r in insight_jobs.insight_structure(spark, tables_dir).collect()}
    assert got["separation"].value == pytest.approx(want) and got["balance"].value == size.max() / size.min()
    assert got["reducibility"].reducible == (got["reducibility"].value <= 3)


def test_preparation_advice(spark):
    # made-up rows: a value missing, a skewed column and two columns that move together
    rows = [(float(i), 2.0 * i + i % 2, float(np.exp(i / 3)), None if i == 4 else 1.0 * (i % 3)) for i in range(30)]
    p = insights.build_profile(spark.createDataFrame(rows, "a double, b double, c double, d double"))
    got = insights.preparation_advice(p, ["a", "b", "c", "d"], [(a, b, r) for a, b, _, r in p.pearson])
    assert ("impute", "d", 1.0) in got and sum(g[0] == "impute" for g in got) == 1
    assert [g[1] for g in got if g[0] == "transform"] == ["c"]
    assert [g[1] for g in got if g[0] == "review_pair"][0] == "a|b"


def test_rate_limit_status_counts_the_window(spark):
    at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    limit, minutes = events.RATE_LIMITS["default"]
    ages = [0, 1, minutes * 60 - 1, minutes * 60, -5]  # the last two are outside the window
    rows = [("c", "default", at - dt.timedelta(seconds=s), True) for s in ages] + [("c", "default", at, False)]
    got = events.rate_limit_status(spark.createDataFrame(rows, "client_id string, limit_type string, ts timestamp, admitted boolean"), "2024-01-01 12:00:00").collect()
    assert [(r.current, r.remaining, r.limit) for r in got] == [(3, limit - 3, limit)]


def test_live_correlation_equals_batch(spark, tables_dir):
    x = table(tables_dir, "daily_metrics")
    rows = streams.live_analysis(spark, tables_dir).collect()
    assert len(rows) == 6
    for r in rows:
        pair = x[[r.col_a, r.col_b]].dropna()
        assert r.n == len(pair) and r.pearson == pytest.approx(pair.corr().iloc[0, 1])
