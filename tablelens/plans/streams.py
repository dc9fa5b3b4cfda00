"""Streaming jobs run to completion over the tables present (availableNow), with
their tables and checkpoints in a fresh folder under the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import profile
from tablelens.operators.correlation import _pearson
from tablelens.session import new_output_dir
from tablelens.streaming import jobs


def _paths(spark, name):
    root = new_output_dir(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def audit_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "audit-ingest")
    jobs.run_once(jobs.audit_ingest(spark, base_dir, table, ckpt))
    return jobs.read_appended(spark, table)


def activity_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "activity-ingest")
    jobs.run_once(jobs.activity_ingest(spark, base_dir, table, ckpt))
    return spark.read.parquet(table)


def audit_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "audit-hourly")
    jobs.run_once(jobs.audit_hourly(spark, base_dir, path, ckpt))
    return jobs.read_updates(spark, path, ["window_start", "event_type"])


def metric_stream_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "metric-summary")
    jobs.run_once(jobs.metric_summary_stream(spark, base_dir, path, ckpt))
    return jobs.read_updates(spark, path, ["host", "metric", "window_start"])


def metric_stream_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "metric-alerts")
    jobs.run_once(jobs.metric_alert_stream(spark, base_dir, table, ckpt))
    return jobs.read_appended(spark, table)


def live_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "live-stats")
    jobs.run_once(jobs.live_stats(spark, base_dir, path, ckpt))
    return jobs.read_latest(spark, path)


def live_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "live-analysis")
    jobs.run_once(jobs.live_correlation(spark, base_dir, path, ckpt))
    sums = jobs.read_latest(spark, path)
    return sums.select("col_a", "col_b", F.col("n").cast("long"),
                       F.when(F.col("n") >= 2, _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("pearson"))


def live_descriptive(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "live-descriptive")
    jobs.run_once(jobs.live_descriptive(spark, base_dir, path, ckpt))
    return jobs.read_latest(spark, os.path.join(path, "statistics")).select(*profile.DESCRIBE_COLUMNS)


def live_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "live-anomalies")
    jobs.run_once(jobs.live_anomalies(spark, base_dir, path, ckpt))
    return jobs.read_latest(spark, os.path.join(path, "scores"))


def rate_limit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "rate-limit")
    jobs.run_once(jobs.rate_limit_stream(spark, base_dir, table, ckpt))
    return jobs.read_decisions(spark, table)


def risk_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "risk-alerts")
    jobs.run_once(jobs.risk_alert_stream(spark, base_dir, table, ckpt))
    return jobs.read_appended(spark, table)
