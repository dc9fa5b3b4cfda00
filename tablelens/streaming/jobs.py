"""Streaming forms of the monitoring and live-analysis jobs.

Sources are Parquet files arriving in a folder (``readStream`` with a file
filter); every query keeps its progress in a checkpoint folder, so a stopped
query resumes without losing or repeating rows. Results go either to an
append-only Parquet table (each row once) or,
for aggregates that change, to an upsert log written per micro-batch by
``foreachBatch`` and read back as the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import audit
from tablelens.operators import anomaly, events, features, profile
from tablelens.operators.correlation import column_pairs

HOUR_MICROS = events.HOUR_MICROS


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream (schema taken from the files present).

    The table may be one file or a folder of files, on any file system Spark
    reads. The braces make the path a pattern, which a stream also takes for a
    single file.
    """
    schema = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(base_dir, f"{name}.{{parquet}}"))


def run_once(query) -> None:
    """Wait for an availableNow query to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_table(stream: DataFrame, path: str, checkpoint: str, once: bool = True):
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def append_new(stream: DataFrame, path: str, checkpoint: str, keys: list[str], time_col: str = "ts", prepare=None, once: bool = True):
    """Append rows whose ``keys`` the table doesn't hold yet, however late they arrive.

    ``prepare`` turns a micro-batch into the rows to append. Rows with equal keys
    are copies, so they have the same time or none, and a batch is compared only with
    stored rows of its own time span (Parquet statistics skip the other files).
    Each batch has its own folder, which a batch run again replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        own = os.path.join(path, f"batch={batch_id}")
        new = (prepare(batch) if prepare else batch).dropDuplicates(keys)
        if batch_id == 0:  # nothing is stored yet
            new.write.mode("overwrite").parquet(own)
            return
        new.persist()
        first, last, timeless = new.agg(F.min(time_col), F.max(time_col), F.count_if(F.col(time_col).isNull())).first()
        fresh = new
        if first is not None or timeless:
            span = F.lit(False) if first is None else F.col(time_col).between(F.lit(first), F.lit(last))
            span = span | F.col(time_col).isNull() if timeless else span
            stored = batch.sparkSession.read.parquet(path).where(F.col("batch") < batch_id)
            fresh = new.join(stored.where(span).select(*keys), keys, "left_anti")
        fresh.select(*new.columns).write.mode("overwrite").parquet(own)
        new.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``append_new`` wrote."""
    return spark.read.parquet(path).drop("batch")


MERGE_EVERY = 20  #: micro-batches after which what they wrote is merged into one


def _merged_at(batch_id: int) -> int:
    """The last micro-batch up to ``batch_id`` that took over all earlier ones."""
    return batch_id // MERGE_EVERY * MERGE_EVERY


def result_versions(stream: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Each micro-batch writes the whole (small) result to ``path/batch=<id>``; see ``read_latest``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("complete")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def upsert_log(stream: DataFrame, path: str, checkpoint: str, keys: list[str], once: bool = True):
    """Each micro-batch's changed rows go to ``path/batch=<id>`` (overwritten on
    replay, so a restarted batch is idempotent). Every ``MERGE_EVERY`` batches one
    holds the latest row of all keys; ``read_updates`` starts from there."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id and batch_id == _merged_at(batch_id):
            before = batch.sparkSession.read.parquet(path).where(F.col("batch").between(_merged_at(batch_id - 1), batch_id - 1))
            rows = _latest(before.unionByName(batch.withColumn("batch", F.lit(batch_id))), keys).select(*batch.columns)
        rows.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the last micro-batch with that key wrote."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of every key that ``upsert_log`` wrote, from the last merged micro-batch on."""
    newest = spark.read.parquet(path).agg(F.max("batch")).first()[0] or 0
    return read_upsert_log(spark, path, keys, F.col("batch") >= _merged_at(newest))


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], where: Column | None = None) -> DataFrame:
    """The latest version of every key across the logged micro-batches (of those rows that ``where`` takes)."""
    log = spark.read.parquet(path)
    return _latest(log if where is None else log.where(where), keys)


def scored_audit(stream: DataFrame) -> DataFrame:
    """Audit events with their flags and risk score."""
    unknown = F.lit("unknown")
    return stream.select(
        "event_id", "event_type", "user_id", "ts",
        F.coalesce("ip_address", unknown).alias("ip_address"),
        F.coalesce("user_agent", unknown).alias("user_agent"),
        F.coalesce("session_id", unknown).alias("session_id"),
        audit.failed_flag().alias("failed"), audit.admin_flag().alias("admin"), audit.bulk_flag().alias("bulk"),
        audit.risk_score().alias("risk_score"), "received_at",
    )


def audit_ingest(spark: SparkSession, base_dir: str, table: str, checkpoint: str, once: bool = True):
    """Every event once, redeliveries and late arrivals included."""
    return append_new(scored_audit(read_table_stream(spark, base_dir, "audit_log")), table, checkpoint, ["event_id"], once=once)


def activity_ingest(spark: SparkSession, base_dir: str, table: str, checkpoint: str, once: bool = True):
    """Activities once per activity_id. Lateness is unbounded, so the seen ids are
    kept in the state store (one small entry per activity)."""
    stream = read_table_stream(spark, base_dir, "activity_log").dropDuplicates(["activity_id"])
    out = stream.select("activity_id", "action", "user_id", "ts", F.try_element_at("details", F.lit("project_id")).alias("project_id"))
    return append_table(out, table, checkpoint, once)


def audit_hourly(spark: SparkSession, base_dir: str, path: str, checkpoint: str, once: bool = True):
    """Distinct events per UTC hour and type, with failed and high-risk counts;
    72-hour watermark on event time, event ids deduplicated within it."""
    s = read_table_stream(spark, base_dir, "audit_log").withWatermark("ts", "72 hours").dropDuplicatesWithinWatermark(["event_id"])
    g = s.groupBy(F.window("ts", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(audit.failed_flag().cast("long")).alias("failed"),
        F.sum((audit.risk_score() > audit.ALERT_ABOVE).cast("long")).alias("high_risk"),
    )
    out = g.select(F.col("w.start").alias("window_start"), "event_type", "events", "failed", "high_risk")
    return upsert_log(out, path, checkpoint, ["window_start", "event_type"], once)


def metric_alert_stream(spark: SparkSession, base_dir: str, table: str, checkpoint: str, once: bool = True):
    """Alerts of every sample once, however late the sample arrives."""
    return append_new(
        read_table_stream(spark, base_dir, "host_metrics"), table, checkpoint, ["host", "metric", "ts"],
        prepare=lambda samples: events.metric_alerts(events.metric_samples(samples)), once=once,
    )


def metric_summary_stream(spark: SparkSession, base_dir: str, path: str, checkpoint: str, once: bool = True):
    s = read_table_stream(spark, base_dir, "host_metrics").withWatermark("ts", "1 hour").dropDuplicates(["host", "ts"])
    return upsert_log(events.metric_summary(events.metric_samples(s)), path, checkpoint, ["host", "metric", "window_start"], once)


def risk_alert_stream(spark: SparkSession, base_dir: str, table: str, checkpoint: str, once: bool = True):
    """Alerts appended as scored events arrive (acknowledgements are joined at read time)."""
    alerts = scored_audit(read_table_stream(spark, base_dir, "audit_log")).where(F.col("risk_score") > audit.ALERT_ABOVE)
    alerts = alerts.withColumn("severity", F.when(F.col("risk_score") >= audit.CRITICAL_AT, "critical").otherwise("high"))
    alerts = alerts.select("event_id", "user_id", "ts", "event_type", "risk_score", "severity")
    return append_new(alerts, table, checkpoint, ["event_id"], once=once)


DAILY_MEASURES = ["sales", "marketing_spend", "customer_satisfaction", "competitor_price", "website_visits", "revenue", "temperature"]


def live_stats(spark: SparkSession, base_dir: str, path: str, checkpoint: str, once: bool = True):
    """Rows so far and mean, sample std, min and max of each measure, refreshed every
    5 seconds (complete output of a small aggregate)."""
    s = read_table_stream(spark, base_dir, "daily_metrics")
    width = len(s.columns)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c), F.lit(None).cast("double")).alias("v")) for c in DAILY_MEASURES])
    long = s.select(F.inline(items))
    g = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"),
    ).select("column_name", "rows", F.lit(width).alias("columns"), "mean", "std", "min", "max")
    return result_versions(g, path, checkpoint, once)


LIVE_CORRELATION = ["sales", "marketing_spend", "competitor_price", "website_visits"]


def live_correlation(spark: SparkSession, base_dir: str, path: str, checkpoint: str, once: bool = True):
    """Running pairwise sums (regr_*) per pair, updated each micro-batch; Pearson r
    follows from them when read."""
    s = read_table_stream(spark, base_dir, "daily_metrics")
    x = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in LIVE_CORRELATION}
    items = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), x[a].alias("x"), x[b].alias("y")) for a, b in column_pairs(LIVE_CORRELATION)])
    long = s.select(F.inline(items))
    g = long.groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
    )
    return result_versions(g, path, checkpoint, once)


def _counts_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the micro-batches before ``batch_id`` counted: the last merged counts and those since."""
    if batch_id == 0:
        return None
    return spark.read.parquet(path).where(F.col("batch").between(_merged_at(batch_id - 1), batch_id - 1)).drop("batch")


def live_descriptive(spark: SparkSession, base_dir: str, path: str, checkpoint: str, max_files: int | None = None, once: bool = True):
    """Descriptive statistics of all rows so far, quartiles exact, after every micro-batch.

    The state is a table of each measure's values and how often they occur.
    Counts add up, so neither the order of rows nor their split into batches
    matters. Every batch writes its own counts, and each ``MERGE_EVERY`` batches
    one takes over all earlier ones, so a reader never merges more than that.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, profile.value_counts_by_column(batch, DAILY_MEASURES)
        before = _counts_before(spark, os.path.join(path, "counts"), batch_id)
        own = os.path.join(path, "counts", f"batch={batch_id}")
        if batch_id % MERGE_EVERY == 0 and before is not None:
            counts = before.unionByName(counts).groupBy("column_name", "ord", "value").agg(F.sum("n").alias("n"))
        counts.write.mode("overwrite").parquet(own)
        seen = _counts_before(spark, os.path.join(path, "counts"), batch_id + 1)
        profile.describe_counts(seen).write.mode("overwrite").parquet(os.path.join(path, "statistics", f"batch={batch_id}"))

    w = read_table_stream(spark, base_dir, "daily_metrics", max_files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def live_anomalies(spark: SparkSession, base_dir: str, path: str, checkpoint: str, max_files: int | None = None, once: bool = True):
    """Isolation forest over all rows so far. Every micro-batch fits it anew and
    scores earlier rows again, as a new version of the scores."""
    ids = ["store_id", "day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, os.path.join(path, "rows")
        batch.select(*ids, *DAILY_MEASURES).write.mode("overwrite").parquet(os.path.join(rows, f"batch={batch_id}"))
        seen = spark.read.parquet(rows).where(F.col("batch") <= batch_id).drop("batch")
        scores = anomaly.isolation_forest(features.mean_filled(seen, DAILY_MEASURES), ids, DAILY_MEASURES).drop("raw")
        scores.write.mode("overwrite").parquet(os.path.join(path, "scores", f"batch={batch_id}"))

    w = read_table_stream(spark, base_dir, "daily_metrics", max_files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The version that the last finished micro-batch wrote; earlier ones aren't read."""
    versions = spark.read.parquet(path)
    return versions.where(F.col("batch") == versions.agg(F.max("batch")).first()[0]).drop("batch")


def rate_limit_stream(spark: SparkSession, base_dir: str, path: str, checkpoint: str, max_files: int | None = None, once: bool = True):
    """Admission of requests as they arrive, in any order, with the answers of the batch job.

    The decisions are the state: ``path`` holds those of every micro-batch. A request
    that arrives late may change what came after it, so each key is decided anew
    from its earliest new request on. What was admitted before that stands.
    Requests in order of time touch nothing older.
    """
    key = ["client_id", "limit_type"]
    decisions, requests = os.path.join(path, "decisions"), os.path.join(path, "requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, os.path.join(requests, f"batch={batch_id}")
        limit = events.limit_type(F.col("endpoint_type")).alias("limit_type")
        batch.select("request_id", "client_id", "endpoint_type", limit, "ts").write.mode("overwrite").parquet(own)
        new = spark.read.parquet(own)
        open_again, stands = new, None
        if batch_id > 0:
            since = new.groupBy(*key).agg(F.min("ts").alias("since"))
            first = since.agg(F.min("since")).first()[0]
            if first is None:
                return
            longest = max(minutes for _, minutes in events.RATE_LIMITS.values())
            recent = F.col("ts") >= F.lit(first) - F.make_dt_interval(mins=F.lit(longest))  # file statistics skip the rest
            past = spark.read.parquet(requests).where((F.col("batch") < batch_id) & recent).drop("batch")
            open_again = new.unionByName(past.join(since, key).where("ts >= since").drop("since"))
            made = read_upsert_log(spark, decisions, ["request_id"], (F.col("batch") < batch_id) & recent)
            stands = made.join(since, key).where("ts < since").drop("since")
        events.rate_limit(open_again, stands).write.mode("overwrite").parquet(os.path.join(decisions, f"batch={batch_id}"))

    w = read_table_stream(spark, base_dir, "api_requests", max_files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """The latest decision on every request."""
    return read_upsert_log(spark, os.path.join(path, "decisions"), ["request_id"])
