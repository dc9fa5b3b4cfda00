"""Rule-based findings over a shared profile of a table.

A profile is computed once (per-column counts, moments and outliers, and
pairwise Pearson r) and shared by all scans. It holds only what the wanted
types of findings read. Findings are rows ``(type, rule, severity, subject, value)``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import as_double, is_numeric_type
from tablelens.operators import correlation, profile, quality

FINDING_SCHEMA = "type string, rule string, severity string, subject string, value double"

# Cut-offs of the scans.
HIGH_MISSING_PERCENT = 20.0
BASE_QUALITY = 85.0
SKEW_LOW, SKEW_MEDIUM = 1.0, 2.0
OUTLIER_HIGH_PERCENT = 5.0
DATE_SHARE = 0.9
GROUPING_RATIO, IDENTIFIER_RATIO = 0.05, 0.95
RELATIONSHIP_R, VERY_STRONG_R = 0.7, 0.9
HIGH_CV, LOW_CV = 50.0, 10.0
STRONG_R, MODERATE_R = 0.7, 0.3
MANY_STRONG = 5
SIGNIFICANCE = 0.05
TRANSFORM_SKEW = 2.0
REVIEW_PAIRS = 3


@dataclass
class Profile:
    rows: int
    facts: quality.QualityFacts
    numeric: list[str]
    text: list[str]
    stats: dict
    pearson: list[tuple[str, str, int, float | None]]


# What each type of finding reads: measures of the columns, and of the columns together.
READS = {
    "quality": {"missing", "distinct_rows"},
    "distribution": {"skewness"},
    "outlier": {"description"},
    "data_type": {"present", "date_ok"},
    "cardinality": {"distinct"},
    "relationship": {"pearson"},
}


def _skewness(df: DataFrame, numeric: list[str]) -> dict:
    """The skewness of every column, from one aggregate."""
    aggs = []
    for i, name in enumerate(numeric):
        v = as_double(df, name)
        aggs.append(profile.sample_skewness(F.count(v), F.skewness(v), F.min(v) == F.max(v)).alias(str(i)))
    return dict(zip(numeric, ({"skewness": x} for x in df.agg(*aggs).first()), strict=True))


def build_profile(df: DataFrame, types: Iterable[str] | None = None, reads: set[str] | None = None) -> Profile:
    """What the findings of the given ``types`` (all by default) need to know of a table, and no more.

    ``reads`` names the measures directly. The others are left at 0 or empty.
    """
    reads = reads or set().union(*(READS[t] for t in (READS if types is None else types)))
    facts = quality.quality_facts(df, measures=reads | {"rows"})
    numeric = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stats, pearson = {}, []
    if numeric and "description" in reads:
        stats = {r["column_name"]: r.asDict() for r in profile.describe(df, numeric).collect()}
    elif numeric and "skewness" in reads:
        stats = _skewness(df, numeric)
    if len(numeric) > 1 and "pearson" in reads:
        pearson = [(r["col_a"], r["col_b"], r["n"], r["r"]) for r in correlation.pearson_pairs(df, numeric).collect()]
    return Profile(facts.rows, facts, numeric, text, stats, pearson)


def _frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def quality_findings(p: Profile) -> list[tuple]:
    out = []
    n = p.rows
    for c in p.facts.columns:
        pct = 100.0 * c.missing / n if n else 0.0
        if pct > HIGH_MISSING_PERCENT:
            out.append(("quality", "high_missing", "high", c.name, pct))
    dup_pct = 100.0 * (n - p.facts.distinct_rows) / n if n else 0.0
    if n - p.facts.distinct_rows > 0:
        out.append(("quality", "duplicate_rows", "medium", "*", dup_pct))
    cells = n * len(p.facts.columns)
    missing_pct = 100.0 * sum(c.missing for c in p.facts.columns) / cells if cells else 0.0
    out.append(("quality", "quality_score", "info", "*", ((100.0 - missing_pct) + (100.0 - dup_pct) + BASE_QUALITY) / 3.0))
    return out


def skew_findings(p: Profile) -> list[tuple]:
    out = []
    for c in p.numeric:
        s = p.stats[c]["skewness"]
        if s is not None and abs(s) > SKEW_LOW:
            out.append(("distribution", "right_skew" if s > 0 else "left_skew", "medium" if abs(s) > SKEW_MEDIUM else "low", c, s))
    return out


def outlier_findings(p: Profile) -> list[tuple]:
    out = []
    for c in p.numeric:
        st = p.stats[c]
        k = st["outlier_count"] or 0
        if k > 0:
            value = 100.0 * k / p.rows
            side = "outliers_high_side" if st["outlier_mean"] is not None and st["outlier_mean"] > st["mean"] else "outliers_low_side"
            out.append(("outlier", side, "high" if value > OUTLIER_HIGH_PERCENT else "medium", c, value))
    return out


def date_column_findings(p: Profile) -> list[tuple]:
    out = []
    for c in p.facts.columns:
        if c.is_text and c.present > 0:
            share = c.date_ok / c.present
            if share >= DATE_SHARE:
                out.append(("data_type", "date_as_text", "low", c.name, share))
    return out


def cardinality_findings(p: Profile) -> list[tuple]:
    out = []
    for c in p.facts.columns:
        if c.is_text and p.rows:
            ratio = c.distinct / p.rows
            if ratio < GROUPING_RATIO:
                out.append(("cardinality", "grouping_key", "low", c.name, ratio))
            elif ratio > IDENTIFIER_RATIO:
                out.append(("cardinality", "identifier", "medium", c.name, ratio))
    return out


def relationship_findings(p: Profile) -> list[tuple]:
    out = []
    for a, b, n, r in p.pearson:
        if r is not None and abs(r) > RELATIONSHIP_R:
            out.append(("relationship", "positive_correlation" if r > 0 else "negative_correlation",
                        "high" if abs(r) > VERY_STRONG_R else "medium", f"{a}|{b}", r))
    return out


SCANS = {
    "quality": quality_findings,
    "distribution": skew_findings,
    "outlier": outlier_findings,
    "data_type": date_column_findings,
    "cardinality": cardinality_findings,
    "relationship": relationship_findings,
}


def automated(p: Profile, types: Iterable[str] | None = None) -> list[tuple]:
    """The findings of the given ``types`` (all by default), each once, from a profile built for them."""
    seen, out = set(), []
    for kind in SCANS if types is None else types:
        for row in SCANS[kind](p):
            if (row[1], row[3]) not in seen:
                seen.add((row[1], row[3]))
                out.append(row)
    return out


def severity_counts(findings: list[tuple], spark: SparkSession) -> DataFrame:
    counts: dict[str, int] = {}
    for f in findings:
        counts[f[2]] = counts.get(f[2], 0) + 1
    return spark.createDataFrame(sorted(counts.items()), "severity string, findings bigint")


def variability_findings(describe_rows: list[dict]) -> list[tuple]:
    out = []
    for st in describe_rows:
        mean, std = st["mean"], st["std"]
        if std is None or mean is None or mean == 0:
            continue
        cv = 100.0 * std / abs(mean)
        if cv > HIGH_CV:
            out.append(("variability", "high_variability", "info", st["column_name"], cv))
        elif cv < LOW_CV:
            out.append(("variability", "low_variability", "info", st["column_name"], cv))
    return out


def collinearity_findings(pvalue_rows: list[dict]) -> list[tuple]:
    out, strong = [], 0
    for r in pvalue_rows:
        if r["col_a"] == r["col_b"] or r["p_value"] is None or r["p_value"] >= SIGNIFICANCE or r["r"] is None:
            continue
        a = abs(r["r"])
        if a >= STRONG_R:
            strong += 1
            out.append(("correlation", "strong_correlation", "info", f"{r['col_a']}|{r['col_b']}", r["r"]))
        elif a >= MODERATE_R:
            out.append(("correlation", "moderate_correlation", "info", f"{r['col_a']}|{r['col_b']}", r["r"]))
    if strong > MANY_STRONG:
        out.append(("correlation", "many_strong_pairs", "medium", "*", float(strong)))
    return out


def confidence(n: int, pvalue_rows: list[dict], high_findings: int) -> tuple:
    tests = [r for r in pvalue_rows if r["col_a"] != r["col_b"] and r["p_value"] is not None]
    share = sum(1 for r in tests if r["p_value"] < SIGNIFICANCE) / len(tests) if tests else 0.0
    score = 0.5 + 0.1 * (n > 100) + 0.1 * (n > 1000) + 0.2 * share - 0.05 * high_findings
    return n, share, high_findings, min(1.0, max(0.0, score)), len(tests)


def preparation_advice(p: Profile, measures: list[str], pairs: list[tuple[str, str, float | None]]) -> list[tuple]:
    out = [("impute", c.name, float(c.missing)) for c in p.facts.columns if c.missing > 0]
    for c in measures:
        s = p.stats.get(c, {}).get("skewness")
        if s is not None and abs(s) > TRANSFORM_SKEW:
            out.append(("transform", c, s))
    strong = [(f"{a}|{b}", r) for a, b, r in pairs if r is not None and abs(r) > STRONG_R]
    strong.sort(key=lambda x: (-abs(x[1]), x[0]))
    out += [("review_pair", s, r) for s, r in strong[:REVIEW_PAIRS]]
    return out
