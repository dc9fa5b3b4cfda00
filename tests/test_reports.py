"""Jobs over several tables, against pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.operators import clustering, events, quality
from tablelens.plans import events as event_jobs
from tablelens.plans import ml, reports


def test_files_without_records(spark):
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    got = {r.file_id: tuple(r)[1:] for r in quality.file_quality(spark.createDataFrame([(1, None), (1, None)], "file_id long, x string"), files, ["file_id"]).collect()}
    assert got == {1: (2, 2, 0.0, 1, 0.5, False), 2: (0, 0, None, 0, None, False)}


def test_daily_operations_report(spark, tables_dir):
    read = lambda name: spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    got = {r.day: r for r in event_jobs.daily_operations_report(spark, tables_dir).collect()}
    days = {r[0] for name in ("audit_log", "api_requests", "activity_log", "host_metrics") for r in read(name).select(F.to_date("ts")).distinct().collect()}
    assert set(got) == days
    total = lambda name: sum(r[name] for r in got.values())
    scored = events.scored_events(read("audit_log"))
    assert total("audit_events") == scored.count() and total("risk_alerts") == scored.where("risk_score > 70").count()
    assert total("failed_logins") == scored.where("event_type = 'user_login' and failed").count()
    assert total("requests") == read("api_requests").count()
    assert total("rejected") == events.rate_limit(read("api_requests")).where("not admitted").count()
    assert total("activities") == read("activity_log").select("activity_id").distinct().count()
    assert total("critical_samples") == events.metric_alerts(events.metric_samples(read("host_metrics"))).where("level = 'critical'").count()
    day = max(got, key=lambda d: got[d].audit_events)
    users = scored.where(F.to_date("ts") == F.lit(day)).agg(F.count_distinct("user_id")).first()[0]
    assert got[day].active_users == users


def test_limits_run_across_midnight(spark):
    late = dt.datetime(2024, 5, 1, 23, 50, tzinfo=dt.timezone.utc)
    rows = [(i, "c", "auth", late + dt.timedelta(minutes=i)) for i in range(14)]  # 5 in 15 minutes
    made = events.rate_limit(spark.createDataFrame(rows, "request_id long, client_id string, endpoint_type string, ts timestamp"))
    assert [r.request_id for r in made.orderBy("request_id").collect() if r.admitted] == [0, 1, 2, 3, 4]


def test_dataset_reports(spark, tables_dir):
    got = reports.dataset_reports(spark, tables_dir).toPandas()
    assert set(zip(got["dataset"], got["template"])) == {(d, t) for d in ("customer_records", "daily_metrics", "feature_samples") for t in reports.TEMPLATES}
    assert not got.duplicated(["dataset", "template", "section", "subject", "metric"]).any()
    daily = pd.read_parquet(os.path.join(tables_dir, "daily_metrics.parquet"))
    value = got[got["template"] == "statistical"].set_index(["dataset", "subject", "metric"])["value"]
    assert value["daily_metrics", "sales", "median"] == pytest.approx(daily["sales"].median())
    assert value["daily_metrics", "sales|revenue", "pearson"] == pytest.approx(daily["sales"].corr(daily["revenue"]))
    whole = got[got["template"] == "comprehensive"].groupby("dataset").size()
    parts = got[got["template"] != "comprehensive"].groupby("dataset").size()
    assert (whole == parts).all()


def test_customer_segments(spark, tables_dir):
    got = ml.customer_segments(spark, tables_dir).toPandas()
    source = pd.read_parquet(os.path.join(tables_dir, "customer_records.parquet"))[["record_id", *ml.SEGMENT_BY]].dropna()
    assert sorted(got["record_id"]) == sorted(source["record_id"])
    x = got[ml.SEGMENT_BY].to_numpy(float)
    x = (x - x.mean(0)) / x.std(0)
    labels = got["cluster"].to_numpy()
    assert 2 <= len(set(labels)) <= 10 and set(labels) == set(range(labels.max() + 1))
    centres = np.array([x[labels == i].mean(0) for i in range(labels.max() + 1)])
    far = np.linalg.norm(x[:, None] - centres[None], axis=2)
    assert (far[np.arange(len(x)), labels] - far.min(1)).max() < 0.01


def test_silhouette_with_many_equal_points(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0, 1, (900, 2)), rng.normal(3, 1, (900, 2)), np.full((900, 2), 1.0)])
    labels = ["a"] * 900 + ["b"] * 900 + ["a"] * 900
    points = spark.createDataFrame([(lab, row.tolist()) for lab, row in zip(labels, x)], "label string, features array<double>")
    exact = clustering.silhouette(points, "label", 2).first()
    far = np.linalg.norm(x[:, None] - x[None], axis=2)
    own = np.array(labels) == np.array(labels)[:, None]
    a, b = (far * own).sum(1) / (own.sum(1) - 1), (far * ~own).sum(1) / (~own).sum(1)
    want = ((b - a) / np.maximum(a, b)).mean()
    assert exact.score == pytest.approx(want) and exact.anchors == exact.points == 2700
    few = clustering.silhouette(points, "label", 2, max_anchors=100).first()
    assert few.score == pytest.approx(want, rel=0.02)
