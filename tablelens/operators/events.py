"""Security and activity monitoring over audit, activity, request and host-metric logs.

Batch forms take an ``as_of`` time instead of the wall clock. Logs may carry
redeliveries (the same id twice); every operator counts an event once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import audit

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000

# Rate limits per endpoint type: (requests, window minutes). Other or NULL types use "default".
RATE_LIMITS = {"default": (100, 15), "upload": (10, 60), "analysis": (50, 60), "auth": (5, 15)}
# Host metric thresholds: metric -> (warning strictly above, critical at or above).
METRIC_THRESHOLDS = {"cpu": (80.0, 95.0), "memory": (85.0, 95.0), "disk": (90.0, 98.0)}


def distinct_events(audit_log: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row per event_id (redeliveries are identical copies). Copies agree on
    every column, so ``condition`` is applied before de-duplicating, where it
    can reach the Parquet scan and shrink the shuffle."""
    if condition is not None:
        audit_log = audit_log.where(condition)
    return audit_log.dropDuplicates(["event_id"])


def scored_events(audit_log: DataFrame, condition: Column | None = None) -> DataFrame:
    """Distinct audit events with their failed/admin/bulk flags and risk score."""
    return distinct_events(audit_log, condition).select(
        "*",
        audit.failed_flag().alias("failed"),
        audit.admin_flag().alias("admin"),
        audit.bulk_flag().alias("bulk"),
        audit.risk_score().alias("risk_score"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank 1..k. The limit runs as a
    per-partition top-k; only k rows reach the final ranking."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def audit_search(audit_log: DataFrame, user_id=None, event_type=None, start=None, end=None, limit: int = 100) -> DataFrame:
    """Events matching every given filter (dates inclusive, whole UTC days), newest first."""
    cond = F.lit(True)
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    if start is not None:
        cond = cond & (F.col("ts") >= F.to_timestamp(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("ts") < F.date_add(F.to_date(F.lit(str(end))), 1).cast("timestamp"))
    ev = distinct_events(audit_log, cond)
    ranked = top_k(ev, [F.desc("ts"), F.asc("event_id")], limit)
    return ranked.select("rank", "event_id", "event_type", "user_id", "ts", "ip_address", "session_id")


def first_acks(alert_acks: DataFrame) -> DataFrame:
    """Earliest acknowledgement per alerted event (ties: smallest acknowledger, NULL last)."""
    first = F.min(F.struct("acknowledged_at", F.col("acknowledged_by").isNull().alias("_nb"), "acknowledged_by"))
    return alert_acks.groupBy(F.col("alert_event_id").alias("event_id")).agg(first.alias("_a")).select(
        "event_id", F.col("_a.acknowledged_at").alias("acknowledged_at"), F.col("_a.acknowledged_by").alias("acknowledged_by")
    )


def alerts_of(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("risk_score") > audit.ALERT_ABOVE).withColumn(
        "severity", F.when(F.col("risk_score") >= audit.CRITICAL_AT, "critical").otherwise("high")
    )


def risk_alerts(audit_log: DataFrame, alert_acks: DataFrame) -> DataFrame:
    """Alerts for events with risk above the threshold, with acknowledgement state."""
    alerts = alerts_of(scored_events(audit_log))
    joined = alerts.join(first_acks(alert_acks), "event_id", "left")
    return joined.select(
        "event_id", "user_id", "ts", "event_type", "risk_score", "severity",
        F.col("acknowledged_at").isNotNull().alias("acknowledged"), "acknowledged_by", "acknowledged_at",
    )


def activity_violations(audit_log: DataFrame, listed_ips=("192.168.1.100",), max_failures: int = 5, max_events: int = 50) -> DataFrame:
    """Per event, its user's events and failures in (ts - 1 hour, ts]; flags rule breaks.

    A range window per user would put a very active user in one task. Rows are
    instead grouped by user and hour bucket, each bucket also receiving the
    previous hour's rows as context, so a window never spans more than two hours
    of one user.
    """
    ev = scored_events(audit_log, F.col("user_id").isNotNull())
    ev = ev.select("event_id", "user_id", "ts", "ip_address", "failed", F.unix_micros("ts").alias("_t"))
    bucket = F.floor(F.col("_t") / HOUR_MICROS)
    spread = ev.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "_b", F.when(F.col("_own"), bucket).otherwise(bucket + 1)
    )
    w = Window.partitionBy("user_id", "_b").orderBy("_t").rangeBetween(1 - HOUR_MICROS, 0)
    counted = spread.select(
        "*",
        F.count(F.lit(1)).over(w).alias("events_in_hour"),
        F.sum(F.col("failed").cast("long")).over(w).alias("failures_in_hour"),
    ).where(F.col("_own"))
    # rows with equal ts within the hour are counted by the range frame too (ts itself included)
    rules = F.array(
        F.when(F.col("failures_in_hour") > max_failures, F.lit("too_many_failures")),
        F.when(F.col("events_in_hour") > max_events, F.lit("unusual_volume")),
        F.when(F.col("ip_address").isin(*listed_ips), F.lit("listed_ip")),
    )
    flagged = counted.withColumn("violation", F.explode(F.filter(rules, lambda v: v.isNotNull())))
    return flagged.select(
        "event_id", "user_id", "ts", "violation", F.col("events_in_hour").cast("long"), F.col("failures_in_hour").cast("long")
    )


def failed_login_bursts(audit_log: DataFrame, threshold: int = 20, window_hours: int = 24, step_minutes: int = 5) -> DataFrame:
    """Check times (multiples of ``step_minutes``) whose trailing ``window_hours``
    hold more than ``threshold`` failed logins over all users.

    Failed logins are counted per step bucket (the check time at or after each
    login); a trailing range sum over the check-time grid, whose size follows
    the covered time span, gives each check's count.
    """
    step = step_minutes * MINUTE_MICROS
    span = window_hours * HOUR_MICROS
    failed = scored_events(audit_log, F.col("event_type") == "user_login").where(F.col("failed"))
    t = F.unix_micros("ts")
    ceil_t = F.ceil(t / step).cast("long") * step
    counts = failed.groupBy(ceil_t.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.min("k"), F.max("k")).first()
    spark = audit_log.sparkSession
    if bounds[0] is None:
        return spark.createDataFrame([], "check_time timestamp, failed_logins bigint")
    grid = spark.range(bounds[0], bounds[1] + span + 1, step).withColumnRenamed("id", "k")
    series = grid.join(counts, "k", "left").fillna(0, subset=["n"])
    w = Window.orderBy("k").rangeBetween(step - span, 0)
    out = series.withColumn("failed_logins", F.sum("n").over(w)).where(F.col("failed_logins") > threshold)
    return out.select(F.timestamp_micros("k").alias("check_time"), F.col("failed_logins").cast("long"))


def security_summary(audit_log: DataFrame, alert_acks: DataFrame, as_of: str) -> DataFrame:
    """Last-24-hour event counts and all-time open alerts and config changes as of a time."""
    at = F.to_timestamp(F.lit(as_of))
    scored = scored_events(audit_log)
    acks = first_acks(alert_acks).select("event_id", F.col("acknowledged_at").alias("_ack"))
    ev = scored.join(acks, "event_id", "left")
    in_day = (F.col("ts") > at - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= at)
    alert = F.col("risk_score") > audit.ALERT_ABOVE
    # earliest acknowledgement overall; an alert is open when none happened by as_of
    open_alert = alert & (F.col("ts") <= at) & (F.col("_ack").isNull() | (F.col("_ack") > at))
    return ev.agg(
        F.count_if(in_day).alias("events_24h"),
        F.count_if(in_day & alert).alias("high_risk_24h"),
        F.count_if(in_day & (F.col("event_type") == "user_login") & F.col("failed")).alias("failed_logins_24h"),
        F.count_if(open_alert).alias("open_alerts"),
        F.count_if((F.col("event_type") == "system_config_changed") & (F.col("ts") <= at)).alias("config_changes"),
    ).select(at.alias("as_of"), "*")


def limit_type(endpoint_type: Column) -> Column:
    return F.when(endpoint_type.isin(*RATE_LIMITS), endpoint_type).otherwise(F.lit("default"))


def _limits_map() -> Column:
    return F.create_map(*[x for k, (n, m) in RATE_LIMITS.items() for x in (F.lit(k), F.struct(F.lit(n).alias("n"), F.lit(m).alias("m")))])


def _admit_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Admission in order within each stretch; input arrives sorted by stretch, ts, request_id.
    Only the admitted times inside the current window are kept. Requests whose
    admission is settled count, but have no output."""
    key = None
    admitted: deque = deque()
    for pdf in batches:
        out = []
        columns = ("request_id", "client_id", "limit_type", "_stretch", "ts", "_t", "_n", "_w", "_settled")
        for rid, cid, lt, stretch, ts, t, n, win, settled in zip(*(pdf[c] for c in columns)):
            if (cid, lt, stretch) != key:
                key, admitted = (cid, lt, stretch), deque()
            while admitted and admitted[0] <= t - win:
                admitted.popleft()
            ok = settled or len(admitted) < n
            if ok:
                admitted.append(t)
            if not settled:
                out.append((rid, cid, lt, ts, ok))
        yield pd.DataFrame(out, columns=["request_id", "client_id", "limit_type", "ts", "admitted"])


def rate_limit(requests: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """Admit a request when fewer than the limit earlier *admitted* requests of its
    (client, limit type) key fall in (t - window, t].

    Admission depends on earlier admissions, so requests are replayed in order. A
    history is cut into stretches wherever a whole window passes without a
    request, as nothing from before counts after it. Stretches are found from the
    windows that hold requests (a small table, however many requests they hold)
    and spread over tasks, so a busy client isn't one task. Inside a task rows
    are sorted (spillable) and streamed through a queue of admitted times.

    ``settled`` holds earlier decisions (as returned) that stand: their admitted
    requests count against the limits.
    """
    known = ["request_id", "client_id", "ts"]
    lt = limit_type(F.col("endpoint_type"))
    rows = requests.select(*known, lt.alias("limit_type"), F.lit(False).alias("_settled"))
    if settled is not None:
        rows = rows.unionByName(settled.where("admitted").select(*known, "limit_type", F.lit(True).alias("_settled")))
    spec = F.try_element_at(_limits_map(), F.col("limit_type"))
    window = spec["m"].cast("long") * MINUTE_MICROS
    prepared = rows.select("*", F.unix_micros("ts").alias("_t"), spec["n"].alias("_n"), window.alias("_w"))
    prepared = prepared.withColumn("_slot", F.floor(F.col("_t") / F.col("_w")))
    key = ["client_id", "limit_type"]
    in_order = Window.partitionBy(*key).orderBy("_slot")
    slots = prepared.select(*key, "_slot").distinct().withColumn("_new", F.col("_slot") - F.lag("_slot").over(in_order) > 1)
    slots = slots.select(*key, "_slot", F.count_if("_new").over(in_order).alias("_stretch"))
    ordered = prepared.join(slots, [*key, "_slot"]).repartition(*key, "_stretch").sortWithinPartitions(*key, "_stretch", "_t", "request_id")
    return ordered.mapInPandas(_admit_sorted, "request_id long, client_id string, limit_type string, ts timestamp, admitted boolean")


def rate_limit_status(decisions: DataFrame, as_of: str) -> DataFrame:
    """Used and remaining quota per key over admitted requests in (as_of - window, as_of]."""
    at = F.to_timestamp(F.lit(as_of))
    spec = F.try_element_at(_limits_map(), F.col("limit_type"))
    adm = decisions.where("admitted").select("*", spec["n"].alias("limit"), spec["m"].alias("window_minutes"))
    start = at - F.make_dt_interval(F.lit(0), F.lit(0), F.col("window_minutes"))
    recent = adm.where((F.col("ts") > start) & (F.col("ts") <= at))
    g = recent.groupBy("client_id", "limit_type", "limit", "window_minutes").agg(F.count(F.lit(1)).alias("current"))
    return g.select(
        "client_id", "limit_type", F.col("limit").cast("int"), F.col("window_minutes").cast("int"), "current",
        F.greatest(F.lit(0), F.col("limit") - F.col("current")).cast("long").alias("remaining"),
        (at + F.make_dt_interval(F.lit(0), F.lit(0), F.col("window_minutes"))).alias("reset_time"),
    )


def metric_samples(host_metrics: DataFrame) -> DataFrame:
    """One row per distinct (host, ts) sample and metric with a present percent value."""
    dedup = host_metrics.dropDuplicates(["host", "ts"])
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}.percent").alias("value")) for m in METRIC_THRESHOLDS])
    long = dedup.select("host", "ts", F.inline(items))
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    return long.select("host", "ts", "metric", v.alias("value")).where(F.col("value").isNotNull())


def data_access(audit_log: DataFrame) -> DataFrame:
    """What each user did with each dataset, from distinct events; events without a user count as one user."""
    detail = lambda key: F.try_element_at("details", F.lit(key))
    seen = audit_log.where(detail("dataset_id").isNotNull()).dropDuplicates(["event_id"])
    is_type = lambda name: F.coalesce(F.col("event_type") == name, F.lit(False))
    records = F.when(is_type("data_downloaded") & detail("records").rlike(r"^[+-]?[0-9]+$"), detail("records").try_cast("bigint"))
    return seen.groupBy(detail("dataset_id").alias("dataset_id"), "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("data_uploaded")).alias("uploads"),
        F.count_if(is_type("data_downloaded")).alias("downloads"),
        F.count_if(is_type("data_deleted")).alias("deletions"),
        F.count_if(is_type("analysis_executed")).alias("analyses"),
        F.coalesce(F.sum(records), F.lit(0)).alias("records_downloaded"),
        F.count_distinct(F.when(F.col("ip_address") != "unknown", F.col("ip_address"))).alias("addresses"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def metric_alerts(samples: DataFrame) -> DataFrame:
    """Warning and critical levels per sample and metric (higher level only)."""
    warn = F.create_map(*[x for k, (w, c) in METRIC_THRESHOLDS.items() for x in (F.lit(k), F.lit(w))])
    crit = F.create_map(*[x for k, (w, c) in METRIC_THRESHOLDS.items() for x in (F.lit(k), F.lit(c))])
    level = (
        F.when(F.col("value") >= F.try_element_at(crit, F.col("metric")), "critical")
        .when(F.col("value") > F.try_element_at(warn, F.col("metric")), "warning")
    )
    return samples.withColumn("level", level).where(F.col("level").isNotNull())


def metric_summary(samples: DataFrame, window: str = "1 hour") -> DataFrame:
    """Count, mean, min and max per host, metric and tumbling window."""
    g = samples.groupBy("host", "metric", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    return g.select("host", "metric", F.col("w.start").alias("window_start"), "samples", "mean", "min", "max")


def distinct_activities(activity_log: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row per activity_id with its project_id; ``condition`` filters first
    (copies are identical)."""
    acts = activity_log.withColumn("project_id", F.try_element_at(F.col("details"), F.lit("project_id")))
    if condition is not None:
        acts = acts.where(condition)
    return acts.dropDuplicates(["activity_id"])


def activity_feed(activity_log: DataFrame, project_id: str, user_id: str | None = None, limit: int = 50) -> DataFrame:
    cond = F.col("project_id") == project_id
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    acts = distinct_activities(activity_log, cond)
    ranked = top_k(acts, [F.desc("ts"), F.asc("activity_id")], limit)
    return ranked.select("rank", "activity_id", "action", "user_id", "ts")


def collaboration_stats(activity_log: DataFrame) -> DataFrame:
    acts = distinct_activities(activity_log)
    return acts.groupBy("action").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("project_id").alias("projects"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def retain_latest(audit_log: DataFrame, keep: int = 10000) -> DataFrame:
    ev = distinct_events(audit_log)
    return ev.orderBy(F.desc("ts"), F.asc("event_id")).limit(keep).select(
        "event_id", "event_type", "user_id", "ts", "ip_address", "user_agent", "session_id"
    )


def user_risk_profile(audit_log: DataFrame, alert_acks: DataFrame, activity_log: DataFrame) -> DataFrame:
    """One row per user seen in either log: audit counts and risk, alerts, activity and projects."""
    scored = scored_events(audit_log, F.col("user_id").isNotNull())
    acks = first_acks(alert_acks).select("event_id", F.lit(True).alias("_acked"))
    ev = scored.join(acks, "event_id", "left")
    alert = F.col("risk_score") > audit.ALERT_ABOVE
    a = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("audit_events"),
        F.count_if((F.col("event_type") == "user_login") & F.col("failed")).alias("failed_logins"),
        F.max("risk_score").alias("max_risk"),
        F.count_if(alert).alias("alerts"),
        F.count_if(alert & F.col("_acked").isNull()).alias("open_alerts"),
        F.min("ts").alias("_a_first"),
        F.max("ts").alias("_a_last"),
    )
    acts = distinct_activities(activity_log, F.col("user_id").isNotNull())
    b = acts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("project_id").alias("projects"),
        F.min("ts").alias("_b_first"),
        F.max("ts").alias("_b_last"),
    )
    j = a.join(b, "user_id", "full")
    z = F.lit(0).cast("long")
    return j.select(
        "user_id",
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("audit_events", "failed_logins")],
        F.col("max_risk").cast("int"),
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("alerts", "open_alerts", "activities", "projects")],
        F.least("_a_first", "_b_first").alias("first_seen"),
        F.greatest("_a_last", "_b_last").alias("last_seen"),
    )


def top_clients(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest clients by request count. Counts are exact (a partial
    aggregate per partition); only the k leaders are ranked."""
    counts = requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("approx_requests"))
    ranked = top_k(counts, [F.desc("approx_requests"), F.asc("client_id")], k)
    return ranked.select("rank", "client_id", "approx_requests")


def daily_operations(audit_log: DataFrame, api_requests: DataFrame, activity_log: DataFrame, host_metrics: DataFrame) -> DataFrame:
    """One row per UTC day on which anything happened: security, traffic, collaboration and host figures.

    Each log is cut to the few columns its figures need and summed up per day on
    its own; only the daily rows meet. Redelivered rows count once, and late ones
    on the day they happened.
    """
    day = F.to_date("ts").alias("day")
    # the logs' copies are equal in all columns, so the narrow rows may be compared instead
    events = audit_log.select("event_id", day, "user_id", "event_type", audit.failed_flag().alias("failed"), audit.risk_score().alias("risk"))
    security = events.dropDuplicates(["event_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("audit_events"), F.count_distinct("user_id").alias("active_users"),
        F.count_if((F.col("event_type") == "user_login") & F.col("failed")).alias("failed_logins"),
        F.count_if(F.col("risk") > audit.ALERT_ABOVE).alias("risk_alerts"),
    )
    traffic = rate_limit(api_requests).groupBy(day).agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("admitted")).alias("rejected"))
    collaboration = activity_log.select("activity_id", day).dropDuplicates(["activity_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("activities"))
    critical = metric_alerts(metric_samples(host_metrics)).where("level = 'critical'").groupBy(day).agg(F.count(F.lit(1)).alias("critical_samples"))
    sampled = host_metrics.select(day).distinct()  # a day of healthy hosts has a row too
    hosts = sampled.join(critical, "day", "left")
    joined = security.join(traffic, "day", "full").join(collaboration, "day", "full").join(hosts, "day", "full")
    return joined.select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in joined.columns if c != "day"])
