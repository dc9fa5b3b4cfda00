"""Audit-event flags and the risk score.

A flag is set when the event's ``details`` map holds the flag key with a
value that, trimmed and lower-cased, is one of the true spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.text import unicode_trim

# Spellings of a true flag value (after trimming and lower-casing).
TRUE_SPELLINGS = ("true", "1", "yes")

# Base risk per audit event type; any other type scores DEFAULT_RISK.
BASE_RISK = {
    "user_login": 10,
    "user_logout": 5,
    "user_created": 30,
    "user_deleted": 80,
    "data_uploaded": 40,
    "data_deleted": 70,
    "permission_granted": 50,
    "security_violation": 90,
    "system_config_changed": 60,
}
DEFAULT_RISK = 20
# Additions for flagged events, and the cap.
FAILED_RISK, ADMIN_RISK, BULK_RISK, MAX_RISK = 20, 15, 10, 100
# Alerting threshold (strictly above) and the critical level.
ALERT_ABOVE, CRITICAL_AT = 70, 90


def flag(details: Column, key: str) -> Column:
    """True when details[key] spells a true value; false otherwise (also for NULL maps)."""
    v = F.lower(unicode_trim(F.try_element_at(details, F.lit(key))))
    return F.coalesce(v.isin(*TRUE_SPELLINGS), F.lit(False))


def failed_flag(details: Column | None = None) -> Column:
    return flag(F.col("details") if details is None else details, "failed_attempt")


def admin_flag(details: Column | None = None) -> Column:
    return flag(F.col("details") if details is None else details, "admin_action")


def bulk_flag(details: Column | None = None) -> Column:
    return flag(F.col("details") if details is None else details, "bulk_operation")


def base_risk(event_type: Column) -> Column:
    table = F.create_map(*[x for k, v in BASE_RISK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, event_type), F.lit(DEFAULT_RISK))


def risk_score(event_type: Column | None = None, details: Column | None = None) -> Column:
    event_type = F.col("event_type") if event_type is None else event_type
    details = F.col("details") if details is None else details
    score = (
        base_risk(event_type)
        + F.when(failed_flag(details), FAILED_RISK).otherwise(0)
        + F.when(admin_flag(details), ADMIN_RISK).otherwise(0)
        + F.when(bulk_flag(details), BULK_RISK).otherwise(0)
    )
    return F.least(score, F.lit(MAX_RISK)).cast("int")
