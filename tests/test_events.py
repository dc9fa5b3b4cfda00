import datetime as dt
from collections import deque

import pytest

from tablelens.operators import events

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_risk_score_flags_and_cap(spark):
    # made-up audit rows with flag spellings, NULL details and an unknown type
    rows = [
        ("e1", "user_login", {"failed_attempt": " TRUE "}),
        ("e2", "security_violation", {"failed_attempt": "yes", "admin_action": "1", "bulk_operation": "True"}),
        ("e3", "odd_type", None),
        ("e4", "user_deleted", {"admin_action": "no"}),
        ("e1", "user_login", {"failed_attempt": " TRUE "}),
    ]
    df = spark.createDataFrame([(a, b, c, T0) for a, b, c in rows], "event_id string, event_type string, details map<string,string>, ts timestamp")
    got = {r["event_id"]: r for r in events.scored_events(df).collect()}
    assert len(got) == 4
    assert got["e1"]["risk_score"] == 30 and got["e1"]["failed"]
    assert got["e2"]["risk_score"] == 100
    assert got["e3"]["risk_score"] == 20 and not got["e3"]["failed"]
    assert got["e4"]["risk_score"] == 80


def brute_rate_limit(rows):
    """Replay each key in (ts, id) order, admitting under the sliding window."""
    out = {}
    keyed = {}
    for rid, cid, et, ts in rows:
        lt = et if et in events.RATE_LIMITS else "default"
        keyed.setdefault((cid, lt), []).append((ts, rid))
    for (cid, lt), items in keyed.items():
        n, minutes = events.RATE_LIMITS[lt]
        admitted = deque()
        for ts, rid in sorted(items):
            while admitted and admitted[0] <= ts - dt.timedelta(minutes=minutes):
                admitted.popleft()
            ok = len(admitted) < n
            if ok:
                admitted.append(ts)
            out[rid] = ok
    return out


def test_rate_limit_matches_replay(spark):
    rows = []
    rid = 0
    for i in range(40):  # a burst on the auth limit, with equal times
        rows.append((rid, "c1", "auth", T0 + dt.timedelta(seconds=30 * (i // 2))))
        rid += 1
    for i in range(30):  # unknown and NULL types share the default limit
        rows.append((rid, "c2", None if i % 2 else "weird", T0 + dt.timedelta(seconds=i)))
        rid += 1
    df = spark.createDataFrame(rows, "request_id long, client_id string, endpoint_type string, ts timestamp")
    got = {r["request_id"]: r["admitted"] for r in events.rate_limit(df).collect()}
    assert got == brute_rate_limit(rows)


def test_failed_login_bursts_match_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 10, 2, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(minutes=3 * i) for i in range(30)]
    rows = [(f"f{i}", "user_login", {"failed_attempt": "true"}, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, details map<string,string>, ts timestamp")
    got = {r["check_time"]: r["failed_logins"] for r in events.failed_login_bursts(df, threshold=20).collect()}
    step = dt.timedelta(minutes=5)
    start = dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    expected = {}
    c = start
    while c <= times[-1] + dt.timedelta(hours=24):
        n = sum(1 for t in times if c - dt.timedelta(hours=24) < t <= c)
        if n > 20:
            expected[c.replace(tzinfo=None)] = n
        c += step
    assert {k.replace(tzinfo=None) if k.tzinfo else k: v for k, v in got.items()} == expected


def test_activity_violations_count_window(spark):
    rows = [(f"e{i}", "u1", "user_login", {"failed_attempt": "1"}, T0 + dt.timedelta(minutes=10 * i), "10.0.0.1") for i in range(8)]
    rows.append(("x", "u2", "user_login", None, T0, "192.168.1.100"))
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, details map<string,string>, ts timestamp, ip_address string")
    got = {(r["event_id"], r["violation"]): r["failures_in_hour"] for r in events.activity_violations(df).collect()}
    # failures in (ts - 1h, ts]: at 60 min events 1..6 count (event 0 is exactly 1h old)
    assert got[("e6", "too_many_failures")] == 6
    assert got[("e5", "too_many_failures")] == 6
    assert ("e4", "too_many_failures") not in got
    assert ("x", "listed_ip") in got
