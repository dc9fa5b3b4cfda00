"""Quality jobs on the uploaded customer dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import quality
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table


def _facts(spark: SparkSession, base_dir: str, check: str) -> quality.QualityFacts:
    return quality.quality_facts(read_table(spark, base_dir, "customer_records"), measures=quality.MEASURES[check])


def _pattern_check(spark: SparkSession, base_dir: str, column: str, kind: str) -> DataFrame:
    values = read_table(spark, base_dir, "customer_records").select(column)
    return quality.pattern_check(spark, quality.quality_facts(values, measures=quality.MEASURES[kind]), column, kind)


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.completeness(spark, _facts(spark, base_dir, "completeness"))


def uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.uniqueness(spark, _facts(spark, base_dir, "uniqueness"))


def detect_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.detect_types(spark, _facts(spark, base_dir, "detect_types"))


def validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validity(spark, _facts(spark, base_dir, "validity"))


def consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.consistency(spark, _facts(spark, base_dir, "consistency"))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.accuracy(spark, _facts(spark, base_dir, "accuracy"))


def column_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_quality(spark, _facts(spark, base_dir, "column_quality"))


def validate_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pattern_check(spark, base_dir, "email", "email")


def validate_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pattern_check(spark, base_dir, "phone", "phone")


def validate_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pattern_check(spark, base_dir, "signup_date", "date")


def validate_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pattern_check(spark, base_dir, "phone", "numeric")


def quality_assessment(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Scorecard of the customer dataset from shared scans, written as a table."""
    path = table or new_output_dir(spark, "quality-scorecard")
    quality.quality_assessment(spark, _facts(spark, base_dir, "quality_assessment")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_issues(spark, _facts(spark, base_dir, "quality_issues"))


# Reference SQL (DuckDB dialect) for the pattern checks, used by the tests.

VALIDATE_EMAIL_SQL = r"""
SELECT 'email' AS column_name, count(email) AS checked,
       count(email) - count_if(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS invalid,
       CASE WHEN count(email) = 0 THEN 1.0
            ELSE count_if(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) / count(email) END AS validity
FROM customer_records
"""

VALIDATE_PHONE_SQL = r"""
SELECT 'phone' AS column_name, count(phone) AS checked,
       count(phone) - count_if(regexp_full_match(phone, '\+?[1-9][0-9]{0,15}')) AS invalid,
       CASE WHEN count(phone) = 0 THEN 1.0
            ELSE count_if(regexp_full_match(phone, '\+?[1-9][0-9]{0,15}')) / count(phone) END AS validity
FROM customer_records
"""

# Columns of the customer dataset and their kinds, for the reference SQL below.
_CUSTOMER_KINDS = [
    ("record_id", "integer"), ("name", "text"), ("email", "text"), ("phone", "text"), ("age", "integer"),
    ("income", "double"), ("spending", "double"), ("satisfaction", "double"), ("score", "double"),
    ("discount_rate", "double"), ("segment", "text"), ("signup_date", "text"), ("is_active", "boolean"), ("notes", "text"),
]


def _present(c: str, kind: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if kind == "double" else c


_FACTS_SQL = "WITH t AS (SELECT count(*) AS n, " + ", ".join(
    f"count({_present(c, k)}) AS v_{c}, count(DISTINCT {_present(c, k)}) AS d_{c}" for c, k in _CUSTOMER_KINDS
) + " FROM customer_records)\n"

COMPLETENESS_SQL = _FACTS_SQL + " UNION ALL ".join(
    f"SELECT 'column' AS scope, '{c}' AS column_name, n - v_{c} AS missing, n AS cells, "
    f"CASE WHEN n = 0 THEN 1.0 ELSE 1 - (n - v_{c}) / n END AS score FROM t"
    for c, _ in _CUSTOMER_KINDS
) + " UNION ALL SELECT 'dataset', '*', " + " + ".join(f"(n - v_{c})" for c, _ in _CUSTOMER_KINDS) + f", n * {len(_CUSTOMER_KINDS)}, " + (
    "CASE WHEN n = 0 THEN 1.0 ELSE 1 - (" + " + ".join(f"(n - v_{c})" for c, _ in _CUSTOMER_KINDS) + f") / (n * {len(_CUSTOMER_KINDS)}) END FROM t"
)

UNIQUENESS_SQL = _FACTS_SQL + " UNION ALL ".join(
    f"SELECT 'column' AS scope, '{c}' AS column_name, v_{c} - d_{c} AS duplicates, "
    f"CASE WHEN v_{c} = 0 THEN 0.0 ELSE d_{c} / v_{c} END AS score FROM t"
    for c, _ in _CUSTOMER_KINDS
) + """ UNION ALL SELECT 'dataset', '*', n - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)),
       CASE WHEN n = 0 THEN 1.0 ELSE (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) / n END FROM t"""

COLUMN_QUALITY_SQL = _FACTS_SQL.replace(
    " FROM customer_records)", ", " + ", ".join(f"count_if(length({c}) <= 1000) AS s_{c}" for c, k in _CUSTOMER_KINDS if k == "text")
    + " FROM customer_records)"
) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v_{c} / n AS completeness, CASE WHEN v_{c} = 0 THEN 0.0 ELSE d_{c} / v_{c} END AS uniqueness, "
    + (f"CASE WHEN v_{c} = 0 THEN 1.0 ELSE s_{c} / v_{c} END" if k == "text" else "1.0") + " AS length_ok, "
    + f"(v_{c} / n + CASE WHEN v_{c} = 0 THEN 0.0 ELSE d_{c} / v_{c} END + "
    + (f"CASE WHEN v_{c} = 0 THEN 1.0 ELSE s_{c} / v_{c} END" if k == "text" else "1.0") + ") / 3 AS score FROM t"
    for c, k in _CUSTOMER_KINDS
)

ACCURACY_SQL = """
WITH h AS (
  SELECT count(age) AS n_age, count_if(age < 0 OR age > 150) AS h_age,
         count(CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END) AS n_rate,
         count_if(NOT isnan(discount_rate) AND (discount_rate < 0 OR discount_rate > 100)) AS h_rate
  FROM customer_records
), c AS (
  SELECT 'age' AS column_name, h_age AS hits, CASE WHEN n_age = 0 THEN 1.0 ELSE greatest(0, 1 - h_age / n_age) END AS score FROM h
  UNION ALL SELECT 'discount_rate', h_rate, CASE WHEN n_rate = 0 THEN 1.0 ELSE greatest(0, 1 - h_rate / n_rate) END FROM h
  UNION ALL SELECT unnest(['record_id', 'name', 'email', 'phone', 'income', 'spending', 'satisfaction', 'score', 'segment',
                           'signup_date', 'is_active', 'notes']), 0, 1.0
)
SELECT 'column' AS scope, column_name, hits, score FROM c
UNION ALL SELECT 'dataset', '*', sum(hits), (sum(score) / 14) FROM c
"""

VALIDATE_NUMERIC_SQL = r"""
SELECT 'phone' AS column_name, count(phone) AS checked,
       count(phone) - count_if(regexp_full_match(regexp_replace(phone, '^\s+|\s+$', '', 'g'),
                                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS invalid,
       CASE WHEN count(phone) = 0 THEN 1.0
            ELSE count_if(regexp_full_match(regexp_replace(phone, '^\s+|\s+$', '', 'g'),
                                            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) / count(phone) END AS validity
FROM customer_records
"""

VALIDATE_DATE_SQL = r"""
WITH d AS (
  SELECT signup_date, regexp_replace(signup_date, '^\s+|\s+$', '', 'g') AS t FROM customer_records WHERE signup_date IS NOT NULL
), p AS (
  SELECT coalesce(try_strptime(t, '%Y-%m-%d'), try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(t, '%d/%m/%Y')) IS NOT NULL AS ok FROM d
)
SELECT 'signup_date' AS column_name, count(*) AS checked, count_if(NOT ok) AS invalid,
       CASE WHEN count(*) = 0 THEN 1.0 ELSE count_if(ok) / count(*) END AS validity
FROM p
"""

_TEXT_COLUMNS = [c for c, k in _CUSTOMER_KINDS if k == "text"]


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _parses_as_date(c: str) -> str:
    t = _trimmed(c)
    return (f"coalesce(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({t}, '%Y-%m-%dT%H:%M:%S'), try_strptime({t}, '%d/%m/%Y')) IS NOT NULL")


def _detect(c: str) -> str:
    number = f"regexp_full_match({_trimmed(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    email = f"regexp_full_match({c}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 'unknown' "
        f"WHEN count_if(NOT {number}) = 0 THEN 'numeric' WHEN count_if(NOT ({_parses_as_date(c)})) = 0 THEN 'date' "
        f"WHEN count_if({email}) >= 0.1 * count({c}) THEN 'email' ELSE 'text' END AS detected_type, "
        f"CASE WHEN count({c}) = 0 THEN 1.0 ELSE count_if({email}) / count({c}) END AS email_share FROM customer_records"
    )


_DETECTED_SQL = "WITH d AS (" + " UNION ALL ".join(
    [_detect(c) for c in _TEXT_COLUMNS]
    + [f"SELECT '{c}', CASE WHEN count({c}) = 0 THEN 'unknown' ELSE 'numeric' END, 1.0 FROM customer_records"
       for c, k in _CUSTOMER_KINDS if k != "text"]
) + ")\n"

DETECT_TYPES_SQL = _DETECTED_SQL + "SELECT column_name, detected_type FROM d"

VALIDITY_SQL = _DETECTED_SQL + """, s AS (
  SELECT column_name, detected_type, CASE WHEN detected_type = 'email' THEN email_share ELSE 1.0 END AS score FROM d
)
SELECT 'column' AS scope, column_name, detected_type, score FROM s
UNION ALL SELECT 'dataset', '*', NULL, avg(score) FROM s
"""


def _consistency(c: str) -> str:
    cased = "\\p{Lu}\\p{Ll}\\p{Lt}"
    upper = f"(regexp_matches({c}, '\\p{{Lu}}') AND NOT regexp_matches({c}, '[\\p{{Ll}}\\p{{Lt}}]'))"
    lower = f"(regexp_matches({c}, '\\p{{Ll}}') AND NOT regexp_matches({c}, '[\\p{{Lu}}\\p{{Lt}}]'))"
    title = (f"(regexp_matches({c}, '[\\p{{Lu}}\\p{{Lt}}]') AND NOT regexp_matches({c}, '[{cased}][\\p{{Lu}}\\p{{Lt}}]') "
             f"AND NOT regexp_matches({c}, '(^|[^{cased}])\\p{{Ll}}'))")
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS n, count_if({upper}) AS u, count_if({lower}) AS l, count_if({title}) AS t, "
        f"count_if(regexp_matches({c}, '^\\s|\\s$')) AS p FROM customer_records"
    )


CONSISTENCY_SQL = "WITH c AS (" + " UNION ALL ".join(_consistency(c) for c in _TEXT_COLUMNS) + """),
s AS (
  SELECT column_name, CASE WHEN n = 0 THEN 1.0 ELSE greatest(0, 1 - ((CASE WHEN n > 1 AND NOT (u = n OR l = n OR t = n)
                                                                      THEN greatest(0, n - u - l - t) ELSE 0 END) + p) / n) END AS score
  FROM c
  UNION ALL SELECT unnest(['record_id', 'age', 'income', 'spending', 'satisfaction', 'score', 'discount_rate', 'is_active']), 1.0
)
SELECT 'column' AS scope, column_name, score FROM s
UNION ALL SELECT 'dataset', '*', avg(score) FROM s
"""

_DIMENSIONS_SQL = f"""
WITH dims AS (
  SELECT 'completeness' AS dimension, (SELECT score FROM ({COMPLETENESS_SQL}) WHERE scope = 'dataset') AS score, CAST(0.95 AS DOUBLE) AS threshold
  UNION ALL SELECT 'uniqueness', (SELECT score FROM ({UNIQUENESS_SQL}) WHERE scope = 'dataset'), 0.95
  UNION ALL SELECT 'validity', (SELECT score FROM ({VALIDITY_SQL}) WHERE scope = 'dataset'), 0.90
  UNION ALL SELECT 'consistency', (SELECT score FROM ({CONSISTENCY_SQL}) WHERE scope = 'dataset'), 0.95
  UNION ALL SELECT 'accuracy', (SELECT score FROM ({ACCURACY_SQL}) WHERE scope = 'dataset'), 0.90
)
"""

QUALITY_ASSESSMENT_SQL = _DIMENSIONS_SQL + """
SELECT dimension, score, threshold, score >= threshold AS passed, NULL AS rating FROM dims
UNION ALL
SELECT 'overall', avg(score), NULL, NULL,
       CASE WHEN avg(score) >= 0.9 THEN 'Excellent' WHEN avg(score) >= 0.8 THEN 'Good' WHEN avg(score) >= 0.7 THEN 'Fair' ELSE 'Poor' END
FROM dims
"""

QUALITY_ISSUES_SQL = _DIMENSIONS_SQL + f"""
SELECT 'dimension' AS issue_type, dimension AS subject, 'high' AS severity, score FROM dims WHERE score < threshold
UNION ALL
SELECT 'column', column_name, 'medium', score FROM ({COLUMN_QUALITY_SQL}) WHERE score < 0.7
"""
