"""Monitoring jobs over the service's audit, activity, request and host-metric logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import access, events
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table

# The fixed time at which the dashboard and quota figures are taken.
AS_OF = "2024-07-01 00:00:00"


def _audit(spark, base_dir):
    return read_table(spark, base_dir, "audit_log")


def risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.scored_events(_audit(spark, base_dir)).select("event_id", "event_type", "failed", "admin", "bulk", "risk_score")


def audit_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.audit_search(_audit(spark, base_dir), user_id="u0000001", event_type="data_downloaded",
                               start="2024-03-01", end="2024-03-31", limit=100)


def data_access_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who used which dataset, for an access audit."""
    return events.data_access(_audit(spark, base_dir))


def risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.risk_alerts(_audit(spark, base_dir), read_table(spark, base_dir, "alert_acks"))


def activity_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.activity_violations(_audit(spark, base_dir))


def failed_login_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.failed_login_bursts(_audit(spark, base_dir))


def security_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.security_summary(_audit(spark, base_dir), read_table(spark, base_dir, "alert_acks"), AS_OF)


def rate_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.rate_limit(read_table(spark, base_dir, "api_requests"))


def daily_operations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.daily_operations(*(read_table(spark, base_dir, name) for name in ("audit_log", "api_requests", "activity_log", "host_metrics")))


def rate_limit_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.rate_limit_status(rate_limit(spark, base_dir), AS_OF)


def _metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.metric_samples(read_table(spark, base_dir, "host_metrics"))


def metric_samples_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flattened host metrics, a folder per metric, and read them back."""
    path = new_output_dir(spark, "metric-samples")
    samples = _metric_samples(spark, base_dir)
    samples.write.partitionBy("metric").parquet(path)
    return spark.read.schema(samples.schema).parquet(path).select(*samples.columns)


def metric_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.metric_alerts(_metric_samples(spark, base_dir))


def metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.metric_summary(_metric_samples(spark, base_dir))


def activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.activity_feed(read_table(spark, base_dir, "activity_log"), "prj-00-0001", None, 50)


def collaboration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.collaboration_stats(read_table(spark, base_dir, "activity_log"))


def retain_latest(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The newest 10,000 distinct audit events, written over the retained table."""
    path = table or new_output_dir(spark, "retained-audit")
    events.retain_latest(_audit(spark, base_dir), 10000).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.user_risk_profile(_audit(spark, base_dir), read_table(spark, base_dir, "alert_acks"),
                                    read_table(spark, base_dir, "activity_log"))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of all users, split at pauses of over 30 minutes; those of over 8 hours are marked."""
    return access.user_sessions(_audit(spark, base_dir))


def project_access_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who has access to each project now, in which role, and when they last used it."""
    return access.project_members(read_table(spark, base_dir, "activity_log"))


def approx_top_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.top_clients(read_table(spark, base_dir, "api_requests"), 10)


# Reference SQL (DuckDB dialect) for some monitoring jobs, used by the tests.

_FLAG = "coalesce(lower(regexp_replace(details['{key}'], '^\\s+|\\s+$', '', 'g')) IN ('true', '1', 'yes'), false)"

RISK_SCORE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_type, details FROM audit_log),
f AS (
  SELECT event_id, event_type, {_FLAG.format(key='failed_attempt')} AS failed,
         {_FLAG.format(key='admin_action')} AS admin, {_FLAG.format(key='bulk_operation')} AS bulk
  FROM e
)
SELECT event_id, event_type, failed, admin, bulk,
       CAST(least(100, CASE event_type WHEN 'user_login' THEN 10 WHEN 'user_logout' THEN 5 WHEN 'user_created' THEN 30
                                       WHEN 'user_deleted' THEN 80 WHEN 'data_uploaded' THEN 40 WHEN 'data_deleted' THEN 70
                                       WHEN 'permission_granted' THEN 50 WHEN 'security_violation' THEN 90
                                       WHEN 'system_config_changed' THEN 60 ELSE 20 END
                       + CASE WHEN failed THEN 20 ELSE 0 END + CASE WHEN admin THEN 15 ELSE 0 END
                       + CASE WHEN bulk THEN 10 ELSE 0 END) AS INTEGER) AS risk_score
FROM f
"""

AUDIT_SEARCH_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM audit_log
  WHERE user_id = 'u0000001' AND event_type = 'data_downloaded'
    AND ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, event_id) AS INTEGER) AS rank, event_id, event_type, user_id, ts, ip_address, session_id
FROM e QUALIFY rank <= 100
"""

COLLABORATION_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (activity_id) * FROM activity_log)
SELECT action, count(*) AS activities, count(DISTINCT user_id) AS users, count(DISTINCT details['project_id']) AS projects,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM a GROUP BY action
"""

METRIC_SAMPLES_INGEST_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) * FROM host_metrics),
l AS (
  SELECT host, ts, 'cpu' AS metric, cpu.percent AS value FROM s
  UNION ALL SELECT host, ts, 'memory', memory.percent FROM s
  UNION ALL SELECT host, ts, 'disk', disk.percent FROM s
)
SELECT host, ts, metric, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)
"""

APPROX_TOP_CLIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, client_id) AS INTEGER) AS rank, client_id, count(*) AS approx_requests
FROM api_requests GROUP BY client_id QUALIFY rank <= 10
"""

RETAIN_LATEST_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM audit_log)
SELECT event_id, event_type, user_id, ts, ip_address, user_agent, session_id FROM e ORDER BY ts DESC, event_id LIMIT 10000
"""

DATA_ACCESS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, details['dataset_id'] AS dataset_id FROM audit_log WHERE details['dataset_id'] IS NOT NULL)
SELECT dataset_id, user_id, count(*) AS events,
       count(*) FILTER (event_type = 'data_uploaded') AS uploads, count(*) FILTER (event_type = 'data_downloaded') AS downloads,
       count(*) FILTER (event_type = 'data_deleted') AS deletions, count(*) FILTER (event_type = 'analysis_executed') AS analyses,
       coalesce(sum(CASE WHEN event_type = 'data_downloaded' AND regexp_full_match(details['records'], '[+-]?[0-9]+')
                         THEN try_cast(details['records'] AS BIGINT) END), 0)::BIGINT AS records_downloaded,
       count(DISTINCT ip_address) FILTER (ip_address <> 'unknown') AS addresses, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY ALL
"""

ACTIVITY_FEED_SQL = """
WITH a AS (SELECT DISTINCT ON (activity_id) * FROM activity_log WHERE details['project_id'] = 'prj-00-0001')
SELECT CAST(row_number() OVER (ORDER BY ts DESC, activity_id) AS INTEGER) AS rank, activity_id, action, user_id, ts
FROM a QUALIFY rank <= 50
"""

METRIC_ALERTS_SQL = METRIC_SAMPLES_INGEST_SQL.replace(
    "SELECT host, ts, metric, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)",
    """SELECT * FROM (
  SELECT host, ts, metric, value,
         CASE WHEN value >= CASE metric WHEN 'cpu' THEN 95 WHEN 'memory' THEN 95 ELSE 98 END THEN 'critical'
              WHEN value > CASE metric WHEN 'cpu' THEN 80 WHEN 'memory' THEN 85 ELSE 90 END THEN 'warning' END AS level
  FROM l WHERE value IS NOT NULL AND NOT isnan(value)
) WHERE level IS NOT NULL""",
)

METRIC_SUMMARY_SQL = METRIC_SAMPLES_INGEST_SQL.replace(
    "SELECT host, ts, metric, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)",
    """SELECT host, metric, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS samples, avg(value) AS mean,
       min(value) AS min, max(value) AS max
FROM l WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL""",
)

_SCORED_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM audit_log),
f AS (
  SELECT *, {_FLAG.format(key='failed_attempt')} AS failed, {_FLAG.format(key='admin_action')} AS admin,
         {_FLAG.format(key='bulk_operation')} AS bulk
  FROM e
),
s AS (
  SELECT *, CAST(least(100, CASE event_type WHEN 'user_login' THEN 10 WHEN 'user_logout' THEN 5 WHEN 'user_created' THEN 30
                                           WHEN 'user_deleted' THEN 80 WHEN 'data_uploaded' THEN 40 WHEN 'data_deleted' THEN 70
                                           WHEN 'permission_granted' THEN 50 WHEN 'security_violation' THEN 90
                                           WHEN 'system_config_changed' THEN 60 ELSE 20 END
                           + CASE WHEN failed THEN 20 ELSE 0 END + CASE WHEN admin THEN 15 ELSE 0 END
                           + CASE WHEN bulk THEN 10 ELSE 0 END) AS INTEGER) AS risk_score
  FROM f
),
a AS (
  SELECT alert_event_id AS event_id, arg_min(acknowledged_by, (acknowledged_at, acknowledged_by IS NULL, acknowledged_by)) AS acknowledged_by,
         min(acknowledged_at) AS acknowledged_at
  FROM alert_acks GROUP BY alert_event_id
)
"""

RISK_ALERTS_SQL = _SCORED_SQL + """
SELECT s.event_id, user_id, ts, event_type, risk_score, CASE WHEN risk_score >= 90 THEN 'critical' ELSE 'high' END AS severity,
       a.event_id IS NOT NULL AS acknowledged, a.acknowledged_by, a.acknowledged_at
FROM s LEFT JOIN a USING (event_id) WHERE risk_score > 70
"""

SECURITY_SUMMARY_SQL = _SCORED_SQL + """
SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00' AS as_of,
       count_if(ts > TIMESTAMPTZ '2024-06-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS events_24h,
       count_if(ts > TIMESTAMPTZ '2024-06-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND risk_score > 70) AS high_risk_24h,
       count_if(ts > TIMESTAMPTZ '2024-06-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND event_type = 'user_login' AND failed) AS failed_logins_24h,
       count_if(risk_score > 70 AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
                AND (a.acknowledged_at IS NULL OR a.acknowledged_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS open_alerts,
       count_if(event_type = 'system_config_changed' AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS config_changes
FROM s LEFT JOIN a USING (event_id)
"""

ACTIVITY_VIOLATIONS_SQL = _SCORED_SQL + """,
w AS (
  SELECT event_id, user_id, ts, ip_address,
         count(*) OVER win AS events_in_hour, sum(CASE WHEN failed THEN 1 ELSE 0 END) OVER win AS failures_in_hour
  FROM (SELECT *, epoch_us(ts) AS t FROM s WHERE user_id IS NOT NULL)
  WINDOW win AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
)
SELECT event_id, user_id, ts, 'too_many_failures' AS violation, events_in_hour, CAST(failures_in_hour AS BIGINT) FROM w WHERE failures_in_hour > 5
UNION ALL SELECT event_id, user_id, ts, 'unusual_volume', events_in_hour, CAST(failures_in_hour AS BIGINT) FROM w WHERE events_in_hour > 50
UNION ALL SELECT event_id, user_id, ts, 'listed_ip', events_in_hour, CAST(failures_in_hour AS BIGINT) FROM w WHERE ip_address = '192.168.1.100'
"""

FAILED_LOGIN_BURSTS_SQL = _SCORED_SQL + """,
fl AS (SELECT ts FROM s WHERE event_type = 'user_login' AND failed),
b AS (SELECT to_timestamp(ceil(epoch(min(ts)) / 300) * 300) AS lo, max(ts) + INTERVAL 24 HOUR AS hi FROM fl),
c AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS check_time FROM b)
SELECT check_time, count(*) AS failed_logins
FROM c JOIN fl ON fl.ts > c.check_time - INTERVAL 24 HOUR AND fl.ts <= c.check_time
GROUP BY check_time HAVING count(*) > 20
"""

USER_RISK_PROFILE_SQL = _SCORED_SQL + """,
au AS (
  SELECT user_id, count(*) AS audit_events, count_if(event_type = 'user_login' AND failed) AS failed_logins,
         max(risk_score) AS max_risk, count_if(risk_score > 70) AS alerts, count_if(risk_score > 70 AND a.event_id IS NULL) AS open_alerts,
         min(ts) AS af, max(ts) AS al
  FROM s LEFT JOIN a USING (event_id) WHERE user_id IS NOT NULL GROUP BY user_id
),
ac AS (
  SELECT user_id, count(*) AS activities, count(DISTINCT details['project_id']) AS projects, min(ts) AS bf, max(ts) AS bl
  FROM (SELECT DISTINCT ON (activity_id) * FROM activity_log) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, coalesce(audit_events, 0) AS audit_events, coalesce(failed_logins, 0) AS failed_logins,
       CAST(max_risk AS INTEGER) AS max_risk, coalesce(alerts, 0) AS alerts, coalesce(open_alerts, 0) AS open_alerts,
       coalesce(activities, 0) AS activities, coalesce(projects, 0) AS projects,
       least(af, bf) AS first_seen, greatest(al, bl) AS last_seen
FROM au FULL JOIN ac USING (user_id)
"""

USER_SESSIONS_SQL = _SCORED_SQL + """,
o AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS fresh FROM s WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, NOT fresh, event_id ROWS UNBOUNDED PRECEDING) AS number FROM o)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count_if(event_type = 'user_login' AND failed) AS failed_logins,
       count(DISTINCT CASE WHEN ip_address <> 'unknown' THEN ip_address END) AS addresses, max(ts) > min(ts) + INTERVAL 8 HOUR AS too_long
FROM n GROUP BY user_id, number
"""
