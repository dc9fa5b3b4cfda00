"""Data-quality dimensions: completeness, uniqueness, validity, consistency, accuracy.

A check names the measures it needs (``MEASURES``). All per-column counts (missing,
letter case, padding, pattern matches, range hits) come from one aggregate;
distinct values and repeated rows, which need a shuffle, are counted only for the
checks that read them. The facts are bounded by the schema, so the scores are
assembled from them without touching the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, field_type, is_floating_type, is_missing, is_numeric_type
from tablelens.functions.text import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    full_match,
    is_lower,
    is_number_text,
    is_padded,
    is_title,
    is_upper,
    parse_date,
)
from tablelens.operators.profile import duplicate_rows

# Plausible ranges by lower-cased column-name substring: (substrings, low, high).
# A numeric value outside [low, high] is a hit; hits of several matching rules add up.
ACCURACY_RULES = (
    (("age",), 0.0, 150.0),
    (("percent", "rate"), 0.0, 100.0),
    (("price", "amount", "cost", "salary"), 0.0, None),
)
# Pass marks per dimension and the rating bands of the overall score.
THRESHOLDS = {"completeness": 0.95, "uniqueness": 0.95, "validity": 0.90, "consistency": 0.95, "accuracy": 0.90}
RATINGS = ((0.9, "Excellent"), (0.8, "Good"), (0.7, "Fair"))
DIMENSIONS = ("completeness", "uniqueness", "validity", "consistency", "accuracy")
# Share of text values matching the address pattern that marks a column as e-mail.
EMAIL_SHARE = 0.10
# Longest text value counted as well-formed by the column quality score.
MAX_TEXT_LENGTH = 1000
# A column whose quality score is below this is reported as an issue.
WEAK_COLUMN = 0.7
# Facts that each check reads.
_TYPES = {"present", "numeric_ok", "date_ok", "email_ok"}
_SCORECARD = _TYPES | {"phone_ok", "missing", "upper", "lower", "title", "padded", "hits", "distinct_rows"}
MEASURES = {
    "completeness": {"missing"},
    "uniqueness": {"present", "distinct", "distinct_rows"},
    "detect_types": _TYPES,
    "validity": _TYPES | {"phone_ok"},
    "consistency": {"present", "upper", "lower", "title", "padded"},
    "accuracy": {"present", "hits"},
    "column_quality": {"present", "distinct", "short"},
    "email": {"present", "email_ok"},
    "phone": {"present", "phone_ok"},
    "date": {"present", "date_ok"},
    "numeric": {"present", "numeric_ok"},
    "quality_assessment": _SCORECARD,
    "quality_issues": _SCORECARD | {"distinct", "short"},
}


@dataclass
class ColumnFacts:
    name: str
    dtype: T.DataType
    missing: int = 0
    present: int = 0
    distinct: int = 0
    upper: int = 0
    lower: int = 0
    title: int = 0
    padded: int = 0
    short: int = 0
    numeric_ok: int = 0
    date_ok: int = 0
    email_ok: int = 0
    phone_ok: int = 0
    hits: int = 0

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)

    @property
    def is_number(self) -> bool:
        return is_numeric_type(self.dtype)


@dataclass
class QualityFacts:
    rows: int
    distinct_rows: int
    columns: list[ColumnFacts] = field(default_factory=list)


def _rules_for(name: str, rules=ACCURACY_RULES):
    low = name.lower()
    return [(lo, hi) for words, lo, hi in rules if any(w in low for w in words)]


def quality_facts(df: DataFrame, rules=ACCURACY_RULES, measures: set[str] | None = None) -> QualityFacts:
    """The given ``measures`` (fields of ColumnFacts, and distinct_rows), or all of them.

    Facts that were not asked for stay 0, and distinct_rows the number of rows.
    """
    wanted = measures or {"distinct", "distinct_rows", *ColumnFacts.__dataclass_fields__}
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    plan = []
    for i, c in enumerate(df.columns):
        dt = field_type(df, c)
        v = col(c)
        if is_floating_type(dt):
            v = F.nanvl(v, F.lit(None).cast(dt))
        keys = {"missing": F.count_if(is_missing(df, c)), "present": F.count(v)}
        if isinstance(dt, T.StringType):
            keys.update(
                upper=F.count_if(is_upper(v)),
                lower=F.count_if(is_lower(v)),
                title=F.count_if(is_title(v)),
                padded=F.count_if(is_padded(v)),
                short=F.count_if(F.length(v) <= MAX_TEXT_LENGTH),
                numeric_ok=F.count_if(is_number_text(v)),
                date_ok=F.count_if(parse_date(v).isNotNull()),
                email_ok=F.count_if(full_match(v, EMAIL_PATTERN)),
                phone_ok=F.count_if(full_match(v, PHONE_PATTERN)),
            )
        elif is_numeric_type(dt):
            x = v.cast("double")
            hit = F.lit(0)
            for lo, hi in _rules_for(c, rules):
                out = F.lit(False)
                if lo is not None:
                    out = out | (x < lo)
                if hi is not None:
                    out = out | (x > hi)
                hit = hit + F.when(out, 1).otherwise(0)
            keys["hits"] = F.sum(hit)
        keys = {k: e for k, e in keys.items() if k in wanted}
        for k, e in keys.items():
            aggs.append(F.coalesce(e, F.lit(0)).cast("long").alias(f"{k}_{i}"))
        plan.append((c, dt, list(keys)))
    row = df.agg(*aggs).first()
    distinct = distinct_counts(df) if "distinct" in wanted else {}
    distinct_rows = duplicate_rows(df).first()["distinct_rows"] if "distinct_rows" in wanted else row["rows"]
    facts = QualityFacts(rows=row["rows"], distinct_rows=distinct_rows)
    for i, (c, dt, keys) in enumerate(plan):
        cf = ColumnFacts(c, dt)
        for k in keys:
            setattr(cf, k, row[f"{k}_{i}"])
        cf.distinct = distinct.get(i, 0)
        facts.columns.append(cf)
    return facts


def distinct_counts(df: DataFrame) -> dict[int, int]:
    """Exact distinct non-missing values per column position. The values are
    stacked into one narrow ``(position, text)`` column pair and grouped once,
    instead of one distinct aggregate per column (which would copy every row
    once per column). Doubles are written exactly; -0.0 counts as 0.0."""
    items = []
    for i, c in enumerate(df.columns):
        dt = field_type(df, c)
        v = col(c)
        if is_floating_type(dt):
            v = F.nanvl(v, F.lit(None).cast(dt))
            v = F.when(v == 0, F.lit(0.0).cast(dt)).otherwise(v)
        items.append(F.struct(F.lit(i).alias("i"), v.cast("string").alias("v")))
    long = df.select(F.inline(F.array(*items))).where(F.col("v").isNotNull())
    counts = long.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("d")).collect()
    return {r["i"]: r["d"] for r in counts}


def detected_type(cf: ColumnFacts) -> str:
    """unknown, numeric, date, email or text, judged over the whole column."""
    if cf.present == 0:
        return "unknown"
    if cf.is_number or isinstance(cf.dtype, T.BooleanType):
        return "numeric"
    if isinstance(cf.dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    if cf.is_text:
        if cf.numeric_ok == cf.present:
            return "numeric"
        if cf.date_ok == cf.present:
            return "date"
        if cf.email_ok >= EMAIL_SHARE * cf.present:
            return "email"
    return "text"


def _ratio(ok: int, n: int) -> float:
    return ok / n if n else 1.0


def validity_score(cf: ColumnFacts, declared: str | None = None) -> float:
    kind = declared or detected_type(cf)
    if cf.present == 0:
        return 1.0
    if cf.is_text:
        if kind == "email":
            return _ratio(cf.email_ok, cf.present)
        if kind == "phone":
            return _ratio(cf.phone_ok, cf.present)
        if kind == "date":
            return _ratio(cf.date_ok, cf.present)
        if kind == "numeric":
            return _ratio(cf.numeric_ok, cf.present)
    return 1.0


def consistency_score(cf: ColumnFacts) -> float:
    if not cf.is_text or cf.present == 0:
        return 1.0
    n = cf.present
    mixed = 0
    if n > 1 and not (cf.upper == n or cf.lower == n or cf.title == n):
        mixed = max(0, n - cf.upper - cf.lower - cf.title)
    return max(0.0, 1.0 - (mixed + cf.padded) / n)


def accuracy_score(cf: ColumnFacts) -> float:
    if not cf.is_number or cf.present == 0:
        return 1.0
    return max(0.0, 1.0 - cf.hits / cf.present)


def uniqueness_score(cf: ColumnFacts) -> float:
    return cf.distinct / cf.present if cf.present else 0.0


def column_quality_scores(cf: ColumnFacts, rows: int) -> tuple[float, float, float, float]:
    completeness = cf.present / rows if rows else 0.0
    uniqueness = uniqueness_score(cf)
    length_ok = _ratio(cf.short, cf.present) if cf.is_text else 1.0
    return completeness, uniqueness, length_ok, (completeness + uniqueness + length_ok) / 3.0


def _mean(xs: list[float]) -> float:
    return sum(xs) / len(xs) if xs else 1.0


def dimension_scores(facts: QualityFacts, column_types: dict | None = None) -> dict[str, float]:
    cells = facts.rows * len(facts.columns)
    missing = sum(c.missing for c in facts.columns)
    declared = column_types or {}
    if column_types:
        validity = _mean([validity_score(c, declared[c.name]) if c.name in declared else 1.0 for c in facts.columns])
    else:
        validity = _mean([validity_score(c) for c in facts.columns])
    return {
        "completeness": 1.0 - missing / cells if cells else 1.0,
        "uniqueness": 1.0 - (facts.rows - facts.distinct_rows) / facts.rows if facts.rows else 1.0,
        "validity": validity,
        "consistency": _mean([consistency_score(c) for c in facts.columns]),
        "accuracy": _mean([accuracy_score(c) for c in facts.columns]),
    }


def rating(score: float) -> str:
    for cut, label in RATINGS:
        if score >= cut:
            return label
    return "Poor"


# Builders of small result frames from the facts.

def completeness(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [("column", c.name, c.missing, facts.rows, 1.0 - c.missing / facts.rows if facts.rows else 1.0) for c in facts.columns]
    cells = facts.rows * len(facts.columns)
    missing = sum(c.missing for c in facts.columns)
    rows.append(("dataset", "*", missing, cells, 1.0 - missing / cells if cells else 1.0))
    return spark.createDataFrame(rows, "scope string, column_name string, missing bigint, cells bigint, score double")


def uniqueness(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [("column", c.name, c.present - c.distinct, uniqueness_score(c)) for c in facts.columns]
    dup = facts.rows - facts.distinct_rows
    rows.append(("dataset", "*", dup, 1.0 - dup / facts.rows if facts.rows else 1.0))
    return spark.createDataFrame(rows, "scope string, column_name string, duplicates bigint, score double")


def detect_types(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    return spark.createDataFrame([(c.name, detected_type(c)) for c in facts.columns], "column_name string, detected_type string")


def validity(spark: SparkSession, facts: QualityFacts, column_types: dict | None = None) -> DataFrame:
    declared = column_types or {}
    rows = []
    for c in facts.columns:
        kind = declared.get(c.name) if column_types else detected_type(c)
        score = validity_score(c, kind) if (kind is not None) else 1.0
        rows.append(("column", c.name, kind, score))
    rows.append(("dataset", "*", None, _mean([r[3] for r in rows])))
    return spark.createDataFrame(rows, "scope string, column_name string, detected_type string, score double")


def consistency(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [("column", c.name, consistency_score(c)) for c in facts.columns]
    rows.append(("dataset", "*", _mean([r[2] for r in rows])))
    return spark.createDataFrame(rows, "scope string, column_name string, score double")


def accuracy(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [("column", c.name, c.hits if c.is_number else 0, accuracy_score(c)) for c in facts.columns]
    rows.append(("dataset", "*", sum(r[2] for r in rows), _mean([r[3] for r in rows])))
    return spark.createDataFrame(rows, "scope string, column_name string, hits bigint, score double")


def column_quality(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [(c.name, *column_quality_scores(c, facts.rows)) for c in facts.columns]
    return spark.createDataFrame(rows, "column_name string, completeness double, uniqueness double, length_ok double, score double")


def pattern_check(spark: SparkSession, facts: QualityFacts, column: str, kind: str) -> DataFrame:
    """Checked and invalid counts of one text column under the email, phone, date or numeric rule."""
    cf = next(c for c in facts.columns if c.name == column)
    ok = {"email": cf.email_ok, "phone": cf.phone_ok, "date": cf.date_ok, "numeric": cf.numeric_ok}[kind]
    checked = cf.present
    return spark.createDataFrame([(column, checked, checked - ok, _ratio(ok, checked))], "column_name string, checked bigint, invalid bigint, validity double")


def scorecard_rows(facts: QualityFacts, column_types: dict | None = None) -> list[tuple]:
    scores = dimension_scores(facts, column_types)
    rows = [(d, scores[d], THRESHOLDS[d], scores[d] >= THRESHOLDS[d], None) for d in DIMENSIONS]
    overall = sum(scores.values()) / len(scores)
    rows.append(("overall", overall, None, None, rating(overall)))
    return rows


SCORECARD_SCHEMA = "dimension string, score double, threshold double, passed boolean, rating string"


def quality_assessment(spark: SparkSession, facts: QualityFacts, column_types: dict | None = None) -> DataFrame:
    return spark.createDataFrame(scorecard_rows(facts, column_types), SCORECARD_SCHEMA)


def quality_issues(spark: SparkSession, facts: QualityFacts) -> DataFrame:
    rows = [("dimension", d, "high", s) for d, s, _, passed, _ in scorecard_rows(facts) if d != "overall" and not passed]
    for c in facts.columns:
        score = column_quality_scores(c, facts.rows)[3]
        if score < WEAK_COLUMN:
            rows.append(("column", c.name, "medium", score))
    return spark.createDataFrame(rows, "issue_type string, subject string, severity string, score double")


FILE_PASS_MARK = 0.95


def file_quality(records: DataFrame, files: DataFrame, keys: list[str]) -> DataFrame:
    """Completeness and uniqueness of every file's own records, all files in one pass.

    ``records`` holds ``keys``, which name a file, and the record's fields;
    ``files`` lists all files, so that those without records have a row too.
    Equal records are counted before the shuffle, so a file that repeats one
    record many times costs no more than one that holds it once.
    """
    fields = [c for c in records.columns if c not in keys]
    empty = sum((F.col(c).isNull().cast("long") for c in fields), F.lit(0))
    distinct = records.groupBy(*keys, *fields).agg(F.count(F.lit(1)).alias("n")).select(*keys, "n", (empty * F.col("n")).alias("missing"))
    per_file = distinct.groupBy(*keys).agg(F.sum("n").alias("records"), F.sum("missing").alias("missing"), (F.sum("n") - F.count(F.lit(1))).alias("duplicates"))
    counts = files.select(*keys).distinct().join(per_file, keys, "left").na.fill(0, ["records", "missing", "duplicates"])
    scores = counts.withColumns({
        "completeness": 1 - F.try_divide("missing", F.col("records") * len(fields)),
        "uniqueness": 1 - F.try_divide("duplicates", "records"),
    })
    passed = (F.col("completeness") >= FILE_PASS_MARK) & (F.col("uniqueness") >= FILE_PASS_MARK)
    return scores.select(*keys, "records", "missing", "completeness", "duplicates", "uniqueness", F.coalesce(passed, F.lit(False)).alias("passed"))
