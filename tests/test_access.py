"""Sessions and project members, compared with plain replays of small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from tablelens.operators import access

START = dt.datetime(2024, 3, 1, 23, 0)
AUDIT = "event_id string, event_type string, user_id string, ts timestamp, details map<string,string>, ip_address string"


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_sessions_run_across_midnight_and_split_after_the_pause(spark):
    times = [0, 30, 60, 60, 91, 500]  # made-up events: exactly 30 minutes still belong together, 31 don't
    rows = [(f"e{i}", "user_login", "ann", _at(t), {"failed_attempt": "Yes"} if i == 2 else None, f"10.0.0.{i % 2}") for i, t in enumerate(times)]
    rows += [rows[0], ("x", "user_login", None, _at(0), None, None), ("y", "data_uploaded", "bob", _at(5), None, "unknown")]
    got = access.user_sessions(spark.createDataFrame(rows, AUDIT)).orderBy("user_id", "started_at").collect()
    assert [(r.user_id, r.events, r.failed_logins, r.addresses) for r in got] == [("ann", 4, 1, 2), ("ann", 1, 0, 1), ("ann", 1, 0, 1), ("bob", 1, 0, 0)]
    assert (got[0].ended_at - got[0].started_at).seconds == 3600 and not any(r.too_long for r in got)


def test_one_session_may_last_for_days(spark):
    rows = [(f"e{i}", "user_login", "robot", _at(20 * i), None, "10.0.0.1") for i in range(300)]
    (row,) = access.user_sessions(spark.createDataFrame(rows, AUDIT)).collect()
    assert (row.events, row.addresses, row.too_long) == (300, 1, True)


def test_sessions_match_a_replay_in_few_shuffles(spark):
    rng, epoch = random.Random(9), dt.datetime(1970, 1, 1)
    rows = []
    for i in range(1200):  # made-up events on both sides of 1970, some without a user, a time or an address
        at = None if rng.random() < 0.03 else epoch + dt.timedelta(minutes=rng.randrange(-9000, 9000), microseconds=rng.choice([-1, 0, 0, 1]))
        rows.append((f"e{i}", rng.choice(["user_login", "data_uploaded", None]), rng.choice(["ann", "bob", "", None, "eve", "joe"]), at,
                     rng.choice([None, {}, {"failed_attempt": "1"}]), rng.choice([None, "unknown", "10.0.0.1", "10.0.0.2"])))
    want, idle = set(), dt.timedelta(minutes=30)
    for user in {r[2] for r in rows} - {None}:
        sessions = []
        for r in sorted((r for r in rows if r[2] == user and r[3]), key=lambda r: r[3]):
            if not sessions or r[3] - sessions[-1][-1][3] > idle:
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            failed = sum(r[1] == "user_login" and r[4] == {"failed_attempt": "1"} for r in s)
            want.add((user, s[0][3], s[-1][3], len(s), failed, len({r[5] for r in s} - {None, "unknown"}), s[-1][3] - s[0][3] > dt.timedelta(hours=8)))
    out = access.user_sessions(spark.createDataFrame(rows + rows[::7], AUDIT))
    got = [tuple(r) for r in out.collect()]
    assert set(got) == want and len(got) == len(want)
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") <= 7


def _replay(rows):
    """Members per project, activity by activity."""
    state = {}
    for key, action, user, ts, details in sorted(set((k, a, u, t, tuple(sorted((d or {}).items()))) for k, a, u, t, d in rows), key=lambda r: (r[3], r[0])):
        d = dict(details)
        project, member = d.get("project_id"), d.get("member_id")
        if project is None:
            continue
        people = state.setdefault(project, {})
        if action == "project_created":
            people.clear()
            people[user] = ("owner", ts)
        elif action == "project_deleted":
            people.clear()
        elif action == "member_added" and member is not None:
            people[member] = (d.get("role"), ts)
        elif action == "member_removed" and member in people and people[member][0] != "owner":
            del people[member]
    return {(p, m, *v) for p, people in state.items() for m, v in people.items()}


def test_members_match_a_replay(spark):
    rng = random.Random(5)
    actions = ["project_created", "project_deleted"] + ["member_added", "member_removed"] * 6 + ["comment_added"] * 3
    rows = []
    for i in range(1500):  # made-up activities with equal times, missing projects, members and roles
        details = {"project_id": f"p{rng.randrange(40)}", "member_id": f"u{rng.randrange(6)}", "role": rng.choice(["owner", "editor", "viewer"])}
        for key in details.copy():
            if rng.random() < 0.05:
                del details[key]
        rows.append((f"a{rng.randrange(10**6):06d}-{i}", rng.choice(actions), f"u{rng.randrange(6)}", _at(rng.randrange(900)), details))
    rows += rows[::50]
    df = spark.createDataFrame(rows, "activity_id string, action string, user_id string, ts timestamp, details map<string,string>")
    got = access.project_members(df).collect()
    assert {(r.project_id, r.member_id, r.role, r.since) for r in got} == _replay(rows) and len(got) == len(_replay(rows))
    for r in got:
        used = {(k, t) for k, _, user, t, d in rows if user == r.member_id and d.get("project_id") == r.project_id}
        assert (r.activities, r.last_active) == (len(used), max((t for _, t in used), default=None))
