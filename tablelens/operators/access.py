"""Who is at work and who may be: sessions rebuilt from events, project members rebuilt from activities.

Both are made of aggregates and of windows over summed-up rows, so one very busy
account or project is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.audit import failed_flag
from tablelens.operators.events import HOUR_MICROS, MINUTE_MICROS, distinct_events

UNKNOWN_ADDRESS = "unknown"
OWNER = "owner"


def user_sessions(audit_log: DataFrame, idle_minutes: int = 30, max_hours: int = 8) -> DataFrame:
    """One row per session: a user's events with no pause of more than ``idle_minutes``.

    Time is cut into slots so short that a user's events in one slot always belong
    together. Sessions are then made of slots, so the window over a whole user holds
    no more rows than the log's time span has slots. ``too_long`` marks sessions of
    more than ``max_hours``. Events without a user or a time belong to no session.
    """
    idle = idle_minutes * MINUTE_MICROS
    t = F.unix_micros("ts")
    known = audit_log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("slot", t - F.pmod(t, F.lit(idle + 1)))

    # redelivered events move neither end of a slot
    slots = known.groupBy("user_id", "slot").agg(F.min(t).alias("first"), F.max(t).alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    start = F.max(F.when(pause.isNull() | (pause > idle), F.col("first"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    sessions = slots.select("user_id", "slot", "last", start.alias("start"))

    failed = (F.col("event_type") == "user_login") & failed_flag()
    address = F.when(F.col("ip_address") != UNKNOWN_ADDRESS, F.col("ip_address"))
    narrow = known.select("event_id", "user_id", "slot", F.coalesce(failed, F.lit(False)).cast("long").alias("failed"), address.alias("address"))
    out = distinct_events(narrow).join(sessions, ["user_id", "slot"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.count(F.lit(1)).alias("events"), F.sum("failed").alias("failed_logins"), F.count_distinct("address").alias("addresses")
    )
    return out.select(
        "user_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
        "events", "failed_logins", "addresses", (F.col("end") - F.col("start") > max_hours * HOUR_MICROS).alias("too_long"),
    )


def project_members(activities: DataFrame) -> DataFrame:
    """Each project's members after all its activities, with their role and their own use of the project.

    Creating a project leaves its creator as the only member, deleting it leaves
    none, and owners can't be removed. So only three moments decide about a person:
    the latest that gave them a role, the latest that removed them, and the
    project's latest creation or deletion. All are aggregates; nothing is replayed
    row by row. Equal times are ordered by activity_id. Activities without a
    project count for nothing, as do additions and removals that name no member.
    """
    detail = {key: F.try_element_at("details", F.lit(key)) for key in ("project_id", "member_id", "role")}
    rows = activities.where(detail["project_id"].isNotNull()).dropDuplicates(["activity_id"])
    rows = rows.select("action", "user_id", F.struct("ts", "activity_id").alias("at"), *[c.alias(k) for k, c in detail.items()])
    reset = F.col("action").isin("project_created", "project_deleted")
    resets = rows.where(reset).groupBy("project_id").agg(F.max("at").alias("reset"))

    created = F.col("action") == "project_created"
    role = F.struct("at.ts", "at.activity_id", F.when(created, F.lit(OWNER)).otherwise(F.col("role")).alias("role"))
    acting = F.struct(
        F.col("user_id").alias("member_id"), F.when(created, role).alias("given"), F.when(F.lit(False), F.col("at")).alias("removed"), F.col("at.ts").alias("used")
    )
    named = F.struct(
        F.col("member_id"), F.when(F.col("action") == "member_added", role).alias("given"),
        F.when(F.col("action") == "member_removed", F.col("at")).alias("removed"), F.when(F.lit(False), F.col("at.ts")).alias("used"),
    )
    touched = F.when(F.col("action").isin("member_added", "member_removed"), F.array(acting, named)).otherwise(F.array(acting))
    people = rows.select("project_id", F.inline(touched)).where("member_id is not null").groupBy("project_id", "member_id").agg(
        F.max("given").alias("given"), F.max("removed").alias("removed"), F.count("used").alias("activities"), F.max("used").alias("last_active")
    )
    given = F.struct("given.ts", "given.activity_id")
    stays = F.col("given.role").eqNullSafe(OWNER) | F.col("removed").isNull() | (F.col("removed") < given)
    members = people.where(F.col("given").isNotNull() & stays).join(resets, "project_id", "left")
    members = members.where(F.col("reset").isNull() | (given >= F.col("reset")))
    return members.select("project_id", "member_id", "given.role", F.col("given.ts").alias("since"), "activities", "last_active")
