"""Streaming jobs: restarts neither lose nor repeat rows, and streams agree with batch."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelens.operators import events, profile
from tablelens.streaming import jobs


def _split(tables_dir, name, dest, parts):
    """Copy a table into ``dest/<name>.parquet/`` as several files, delivered one by one."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    n = table.num_rows
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return folder, [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def test_audit_ingest_restarts_without_loss_or_repeats(spark, tables_dir, tmp_path):
    folder, chunks = _split(tables_dir, "audit_log", str(tmp_path / "src"), 3)
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        jobs.run_once(jobs.audit_ingest(spark, str(tmp_path / "src"), out, ckpt))
    # running again with nothing new adds nothing
    jobs.run_once(jobs.audit_ingest(spark, str(tmp_path / "src"), out, ckpt))
    got = spark.read.parquet(out)
    src = spark.read.parquet(os.path.join(tables_dir, "audit_log.parquet"))
    assert got.count() == got.select("event_id").distinct().count() == src.select("event_id").distinct().count()
    batch = events.scored_events(src).select("event_id", "risk_score")
    assert sorted(map(tuple, got.select("event_id", "risk_score").collect())) == sorted(map(tuple, batch.collect()))


def test_audit_hourly_stream_equals_batch(spark, tables_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    folder, chunks = _split(tables_dir, "audit_log", str(tmp_path / "src"), 2)
    path, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        jobs.run_once(jobs.audit_hourly(spark, str(tmp_path / "src"), path, ckpt))
    got = jobs.read_upsert_log(spark, path, ["window_start", "event_type"])
    ev = events.scored_events(spark.read.parquet(os.path.join(tables_dir, "audit_log.parquet")))
    batch = ev.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("failed").cast("long")).alias("failed"),
        F.sum((F.col("risk_score") > 70).cast("long")).alias("high_risk"))
    rows = lambda df: sorted(tuple(r) for r in df.select("window_start", "event_type", "events", "failed", "high_risk").collect())
    assert rows(got) == rows(batch)
    # from the last merged micro-batch on, the log alone holds every hour
    assert max(int(name.split("=")[1]) for name in os.listdir(path)) >= 2
    assert rows(jobs.read_updates(spark, path, ["window_start", "event_type"])) == rows(batch)


def test_rate_limit_stream_equals_batch(spark, tables_dir, tmp_path):
    """Interleaved files, of which one arrives after the stream was stopped."""
    folder, chunks = _split(tables_dir, "api_requests", str(tmp_path / "src"), 1)
    rows = chunks[0].to_pandas()
    path, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    for i in range(3):
        rows[i::3].to_parquet(os.path.join(folder, f"part-{i}.parquet"), coerce_timestamps="us")
        if i:
            jobs.run_once(jobs.rate_limit_stream(spark, str(tmp_path / "src"), path, ckpt, max_files=1))
    got = jobs.read_decisions(spark, path).select("request_id", "admitted")
    batch = events.rate_limit(spark.read.parquet(os.path.join(tables_dir, "api_requests.parquet"))).select("request_id", "admitted")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_live_stats_match_batch(spark, tables_dir, tmp_path):
    folder, chunks = _split(tables_dir, "daily_metrics", str(tmp_path / "src"), 2)
    path, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        jobs.run_once(jobs.live_stats(spark, str(tmp_path / "src"), path, ckpt))
    got = {r["column_name"]: r for r in jobs.read_latest(spark, path).collect()}
    pdf = pd.read_parquet(os.path.join(tables_dir, "daily_metrics.parquet"))
    assert got["sales"]["rows"] == len(pdf)
    assert got["sales"]["mean"] == pytest.approx(pdf["sales"].mean())
    assert got["sales"]["std"] == pytest.approx(pdf["sales"].std())


def test_copies_without_a_time_are_appended_once(spark, tmp_path):
    # made-up events; each file redelivers some of the one before
    folder = tmp_path / "src" / "seen.parquet"
    folder.mkdir(parents=True)
    when = pd.Timestamp("2024-01-01", tz="UTC")
    for i, ids in enumerate([[1, 2], [2], [2, 3, 1], [4, 3]]):
        rows = pd.DataFrame({"event_id": ids, "ts": pd.Series([when if e % 2 else None for e in ids], dtype="datetime64[us, UTC]")})
        rows.to_parquet(folder / f"part-{i}.parquet")
        jobs.run_once(jobs.append_new(jobs.read_table_stream(spark, str(tmp_path / "src"), "seen"), str(tmp_path / "out"), str(tmp_path / "progress"), ["event_id"]))
    assert sorted(r.event_id for r in jobs.read_appended(spark, str(tmp_path / "out")).collect()) == [1, 2, 3, 4]


def test_first_micro_batch_is_only_written(spark, tmp_path):
    # made-up events, of which one is delivered twice and one has no time
    rows = spark.sql("SELECT * FROM VALUES (1, NULL), (2, TIMESTAMP'2024-01-01'), (2, TIMESTAMP'2024-01-01') AS seen(event_id, ts)")
    rows.coalesce(1).write.parquet(str(tmp_path / "src" / "seen.parquet"))
    query = jobs.append_new(jobs.read_table_stream(spark, str(tmp_path / "src"), "seen"), str(tmp_path / "out"), str(tmp_path / "progress"), ["event_id"])
    jobs.run_once(query)
    # its shuffle and its write
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 2
    assert sorted(r.event_id for r in jobs.read_appended(spark, str(tmp_path / "out")).collect()) == [1, 2]


def test_late_files_lose_nothing(spark, tables_dir, tmp_path):
    """Files delivered newest first, read from a folder named by a URI."""
    for name, order in [("audit_log", "received_at"), ("host_metrics", "ts")]:
        folder, _ = _split(tables_dir, name, str(tmp_path / "src"), 1)
        table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by([(order, "descending")])
        for i in range(3):
            pq.write_table(table.slice(i * table.num_rows // 3, table.num_rows // 3 + 1), os.path.join(folder, f"part-{i}.parquet"))
            base = f"file://{tmp_path}/src"
            if name == "audit_log":
                jobs.run_once(jobs.audit_ingest(spark, base, str(tmp_path / "audit"), str(tmp_path / "audit-progress")))
            else:
                jobs.run_once(jobs.metric_alert_stream(spark, base, str(tmp_path / "alerts"), str(tmp_path / "alerts-progress")))
    audit = jobs.read_appended(spark, str(tmp_path / "audit"))
    source = spark.read.parquet(os.path.join(tables_dir, "audit_log.parquet"))
    assert audit.count() == audit.select("event_id").distinct().count() == source.select("event_id").distinct().count()
    samples = events.metric_samples(spark.read.parquet(os.path.join(tables_dir, "host_metrics.parquet")))
    rows = lambda df: sorted(map(tuple, df.select("host", "ts", "metric", "level").collect()))
    assert rows(jobs.read_appended(spark, str(tmp_path / "alerts"))) == rows(events.metric_alerts(samples))


def test_live_descriptive_equals_batch(spark, tables_dir, tmp_path, monkeypatch):
    """Any split gives the answer over all rows, also when counts are merged on the way and the stream starts again."""
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    folder, chunks = _split(tables_dir, "daily_metrics", str(tmp_path / "src"), 5)
    path, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        if i in (0, 4):
            jobs.run_once(jobs.live_descriptive(spark, str(tmp_path / "src"), path, ckpt, max_files=1))
    got = {r.column_name: r for r in jobs.read_latest(spark, f"{path}/statistics").collect()}
    want = profile.describe(spark.read.parquet(os.path.join(tables_dir, "daily_metrics.parquet")), jobs.DAILY_MEASURES).collect()
    assert len(got) == len(want) == 7
    for r in want:
        for name in profile.DESCRIBE_COLUMNS[1:]:
            assert got[r.column_name][name] == pytest.approx(r[name], rel=1e-9), (r.column_name, name)


def test_live_anomalies_cover_every_row_once(spark, tables_dir, tmp_path):
    folder, chunks = _split(tables_dir, "daily_metrics", str(tmp_path / "src"), 2)
    path, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        jobs.run_once(jobs.live_anomalies(spark, str(tmp_path / "src"), path, ckpt))
    got = jobs.read_latest(spark, f"{path}/scores").toPandas()
    source = pd.read_parquet(os.path.join(tables_dir, "daily_metrics.parquet"))
    assert sorted(zip(got["store_id"], got["day"])) == sorted(zip(source["store_id"], source["day"]))
    assert 0.08 < got["is_anomaly"].mean() <= 0.1
    assert (got["is_anomaly"] == (got["decision"] < 0)).all()
