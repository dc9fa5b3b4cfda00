"""Insight jobs: rule-based findings over the customer dataset and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import clustering, correlation, features, insights, profile
from tablelens.plans.profiling import CUSTOMER_MEASURES
from tablelens.sources.tables import read_table

FEATURES = ["feature1", "feature2", "feature3", "feature4", "feature5"]


def _profile(spark, base_dir, types=None, reads=None) -> insights.Profile:
    return insights.build_profile(read_table(spark, base_dir, "customer_records"), types, reads)


def _findings(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, insights.FINDING_SCHEMA)


def automated_insights(spark: SparkSession, base_dir: str, types: list[str] | None = None) -> DataFrame:
    """Every finding of the six scans, or those of the given types, from one shared profile."""
    return _findings(spark, insights.automated(_profile(spark, base_dir, types), types))


def insight_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with many missing values, repeated rows, and the quality score."""
    return automated_insights(spark, base_dir, ["quality"])


def insight_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns with a lopsided distribution."""
    return automated_insights(spark, base_dir, ["distribution"])


def insight_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns with values far outside their quartiles."""
    return automated_insights(spark, base_dir, ["outlier"])


def insight_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns that hold dates."""
    return automated_insights(spark, base_dir, ["data_type"])


def insight_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns that suit grouping, and those that identify rows."""
    return automated_insights(spark, base_dir, ["cardinality"])


def insight_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of numeric columns that move together."""
    return automated_insights(spark, base_dir, ["relationship"])


def insight_severity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of automated findings per severity."""
    return insights.severity_counts(insights.automated(_profile(spark, base_dir)), spark)


def insight_variability(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = [r.asDict() for r in profile.describe(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES).collect()]
    return _findings(spark, insights.variability_findings(rows))


def _pvalues(spark, base_dir) -> list[dict]:
    df = read_table(spark, base_dir, "customer_records")
    return [r.asDict() for r in correlation.correlation_pvalues(df, CUSTOMER_MEASURES).collect()]


def insight_collinearity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _findings(spark, insights.collinearity_findings(_pvalues(spark, base_dir)))


def insight_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _profile(spark, base_dir)
    high = sum(1 for f in insights.automated(p) if f[2] == "high")
    row = insights.confidence(p.rows, _pvalues(spark, base_dir), high)
    return spark.createDataFrame([row], "n bigint, significant_share double, warnings bigint, confidence double, tests bigint")


def preparation_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns to fill, columns to transform and pairs to review before a model is fitted."""
    p = _profile(spark, base_dir, reads={"missing", "skewness", "pearson"})
    pairs = [(a, b, r) for a, b, n, r in p.pearson if a in CUSTOMER_MEASURES and b in CUSTOMER_MEASURES]
    rows = insights.preparation_advice(p, CUSTOMER_MEASURES, pairs)
    return spark.createDataFrame(rows, "rule string, subject string, value double")


def insight_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Separation (silhouette of cohorts), balance of cohort sizes and how many
    principal components reach 80% of the variance."""
    samples = read_table(spark, base_dir, "feature_samples")
    pts = features.prepare_features(samples, FEATURES, ["sample_id", "cohort"]).where(F.col("cohort").isNotNull()).persist()
    sil = clustering.silhouette(pts, "cohort", len(FEATURES)).first()["score"]
    sizes = [r["count"] for r in pts.groupBy("cohort").count().collect()]
    vals, _, n = clustering.principal_components(features.prepare_features(samples, FEATURES, ["sample_id"]), len(FEATURES))
    ratios = vals / vals.sum() if vals.sum() > 0 else vals
    cum, need = 0.0, len(vals)
    for i, r in enumerate(ratios):
        cum += float(r)
        if cum >= 0.8 - 1e-12:
            need = i + 1
            break
    balance = max(sizes) / min(sizes) if sizes and min(sizes) > 0 else None
    rows = [
        ("separation", "excellent" if sil > 0.7 else "good" if sil > 0.5 else "warning", float(sil), None),
        ("balance", "warning" if balance is not None and balance > 10 else "info", balance, None),
        ("reducibility", "info", float(need), need <= 3),
    ]
    pts.unpersist()
    return spark.createDataFrame(rows, "rule string, severity string, value double, reducible boolean")


# Reference SQL (DuckDB dialect) for some insight scans, used by the tests.

_NUMERIC_LONG_SQL = """
WITH long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (UNPIVOT (SELECT CAST(record_id AS DOUBLE) AS record_id, CAST(age AS DOUBLE) AS age, income, spending, satisfaction, score,
                        discount_rate FROM customer_records)
        ON record_id, age, income, spending, satisfaction, score, discount_rate INTO NAME column_name VALUE value)
)
"""

INSIGHT_SKEW_SQL = _NUMERIC_LONG_SQL + """
SELECT 'distribution' AS type, CASE WHEN s > 0 THEN 'right_skew' ELSE 'left_skew' END AS rule,
       CASE WHEN abs(s) > 2 THEN 'medium' ELSE 'low' END AS severity, column_name AS subject, s AS value
FROM (SELECT column_name, skewness(value) AS s FROM long GROUP BY column_name) WHERE abs(s) > 1
"""

INSIGHT_VARIABILITY_SQL = """
WITH long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, income, spending, satisfaction, score, discount_rate FROM customer_records)
        ON age, income, spending, satisfaction, score, discount_rate INTO NAME column_name VALUE value)
), s AS (SELECT column_name, 100 * stddev_samp(value) / abs(avg(value)) AS cv FROM long GROUP BY column_name HAVING avg(value) <> 0)
SELECT 'variability' AS type, CASE WHEN cv > 50 THEN 'high_variability' ELSE 'low_variability' END AS rule, 'info' AS severity,
       column_name AS subject, cv AS value
FROM s WHERE cv > 50 OR cv < 10
"""

INSIGHT_CARDINALITY_SQL = """
WITH t AS (
  SELECT count(*) AS n, count(DISTINCT name) AS name, count(DISTINCT email) AS email, count(DISTINCT phone) AS phone,
         count(DISTINCT segment) AS segment, count(DISTINCT signup_date) AS signup_date, count(DISTINCT notes) AS notes
  FROM customer_records
), r AS (
  SELECT column_name, d / n AS ratio FROM (UNPIVOT t ON name, email, phone, segment, signup_date, notes INTO NAME column_name VALUE d)
)
SELECT 'cardinality' AS type, CASE WHEN ratio < 0.05 THEN 'grouping_key' ELSE 'identifier' END AS rule,
       CASE WHEN ratio < 0.05 THEN 'low' ELSE 'medium' END AS severity, column_name AS subject, ratio AS value
FROM r WHERE ratio < 0.05 OR ratio > 0.95
"""

INSIGHT_OUTLIERS_SQL = _NUMERIC_LONG_SQL + """,
f AS (
  SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name
), o AS (
  SELECT f.column_name, count(*) AS k, avg(l.value) AS omean, any_value(f.mean) AS mean
  FROM long l JOIN f USING (column_name)
  WHERE l.value < q1 - 1.5 * (q3 - q1) OR l.value > q3 + 1.5 * (q3 - q1)
  GROUP BY f.column_name
)
SELECT 'outlier' AS type, CASE WHEN omean > mean THEN 'outliers_high_side' ELSE 'outliers_low_side' END AS rule,
       CASE WHEN 100.0 * k / (SELECT count(*) FROM customer_records) > 5 THEN 'high' ELSE 'medium' END AS severity,
       column_name AS subject, 100.0 * k / (SELECT count(*) FROM customer_records) AS value
FROM o
"""

_ALL_NUMERIC = ["record_id", "age", "income", "spending", "satisfaction", "score", "discount_rate"]
_NUMERIC_PAIRS = [(a, b) for i, a in enumerate(_ALL_NUMERIC) for b in _ALL_NUMERIC[i + 1:]]

INSIGHT_RELATIONSHIPS_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in _ALL_NUMERIC)
    + " FROM customer_records), r AS ("
    + " UNION ALL ".join(f"SELECT '{a}|{b}' AS subject, corr({b}, {a}) AS r FROM m" for a, b in _NUMERIC_PAIRS)
    + ")\nSELECT 'relationship' AS type, CASE WHEN r > 0 THEN 'positive_correlation' ELSE 'negative_correlation' END AS rule, "
    + "CASE WHEN abs(r) > 0.9 THEN 'high' ELSE 'medium' END AS severity, subject, r AS value FROM r WHERE abs(r) > 0.7 AND NOT isnan(r)"
)

INSIGHT_QUALITY_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         count_if(record_id IS NULL) AS record_id, count_if(name IS NULL) AS name, count_if(email IS NULL) AS email,
         count_if(phone IS NULL) AS phone, count_if(age IS NULL) AS age, count_if(income IS NULL OR isnan(income)) AS income,
         count_if(spending IS NULL OR isnan(spending)) AS spending, count_if(satisfaction IS NULL OR isnan(satisfaction)) AS satisfaction,
         count_if(score IS NULL OR isnan(score)) AS score, count_if(discount_rate IS NULL OR isnan(discount_rate)) AS discount_rate,
         count_if(segment IS NULL) AS segment, count_if(signup_date IS NULL) AS signup_date, count_if(is_active IS NULL) AS is_active,
         count_if(notes IS NULL) AS notes
  FROM customer_records
), m AS (
  SELECT column_name, missing FROM (UNPIVOT t ON record_id, name, email, phone, age, income, spending, satisfaction, score,
                                    discount_rate, segment, signup_date, is_active, notes INTO NAME column_name VALUE missing)
), d AS (
  SELECT (SELECT n FROM t) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) AS distinct_rows
)
SELECT 'quality' AS type, 'high_missing' AS rule, 'high' AS severity, column_name AS subject, 100.0 * missing / (SELECT n FROM t) AS value
FROM m WHERE 100.0 * missing / (SELECT n FROM t) > 20
UNION ALL
SELECT 'quality', 'duplicate_rows', 'medium', '*', 100.0 * (n - distinct_rows) / n FROM d WHERE n > distinct_rows
UNION ALL
SELECT 'quality', 'quality_score', 'info', '*',
       ((100 - 100.0 * (SELECT sum(missing) FROM m) / (n * 14)) + (100 - 100.0 * (n - distinct_rows) / n) + 85) / 3 FROM d
"""


def _date_share(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    ok = (f"coalesce(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%Y-%m-%d %H:%M:%S'), "
          f"try_strptime({t}, '%Y-%m-%dT%H:%M:%S'), try_strptime({t}, '%d/%m/%Y')) IS NOT NULL")
    return f"SELECT '{c}' AS subject, count({c}) AS n, count_if({ok}) / count({c}) AS share FROM customer_records"


INSIGHT_DATE_COLUMNS_SQL = (
    "WITH s AS (" + " UNION ALL ".join(_date_share(c) for c in ["name", "email", "phone", "segment", "signup_date", "notes"]) + ")\n"
    "SELECT 'data_type' AS type, 'date_as_text' AS rule, 'low' AS severity, subject, share AS value FROM s WHERE n > 0 AND share >= 0.9"
)
