"""Profiling jobs over the uploaded customer dataset and the daily business series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import profile
from tablelens.sources.tables import read_table

# The numeric columns of the customer dataset that the analyses profile, in order.
CUSTOMER_MEASURES = ["age", "income", "spending", "satisfaction", "score", "discount_rate"]
CUSTOMER_TEXT = ["name", "email", "phone", "segment", "signup_date", "notes"]


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_records")


def descriptive_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments, quartiles, confidence interval and IQR outliers of the customer measures."""
    return profile.describe(customers(spark, base_dir), CUSTOMER_MEASURES).select(*profile.DESCRIBE_COLUMNS)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_profile(customers(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dataset_summary(customers(spark, base_dir))


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_categorical(customers(spark, base_dir), CUSTOMER_TEXT)


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.duplicate_rows(customers(spark, base_dir))


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.top_values(customers(spark, base_dir), CUSTOMER_TEXT, k=5)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(customers(spark, base_dir), "segment")


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.histogram(customers(spark, base_dir), "income", bins=20)


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.level_grid(customers(spark, base_dir), "segment", "is_active")


def pivot_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales on a store-by-weekday grid (Monday = 0)."""
    daily = read_table(spark, base_dir, "daily_metrics")
    sales = F.nanvl(F.col("sales"), F.lit(None).cast("double"))
    return daily.groupBy("store_id", F.weekday("day").alias("weekday")).agg(F.avg(sales).alias("mean_sales"))


def group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = read_table(spark, base_dir, "daily_metrics")
    return profile.group_aggregate(
        daily,
        ["store_id"],
        {"sales": ["sum", "mean", "count"], "marketing_spend": "max", "customer_satisfaction": "median"},
    )


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    return profile.preview(df, df.columns, rows=10)


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_profile(customers(spark, base_dir), CUSTOMER_MEASURES)



# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# same results, used by the tests to check the jobs above.

DESCRIPTIVE_ANALYSIS_SQL = """
WITH long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, income, spending, satisfaction, score, discount_rate FROM customer_records)
        ON age, income, spending, satisfaction, score, discount_rate INTO NAME column_name VALUE value)
), s AS (
  SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
         max(value) AS max, skewness(value) AS skewness, kurtosis(value) AS kurtosis
  FROM long GROUP BY column_name
), f AS (
  SELECT *, std / sqrt(count) AS std_error, q1 - 1.5 * (q3 - q1) AS iqr_low, q3 + 1.5 * (q3 - q1) AS iqr_high FROM s
), o AS (
  SELECT f.column_name, CAST(count_if(l.value < f.iqr_low OR l.value > f.iqr_high) AS BIGINT) AS outlier_count
  FROM f JOIN long l USING (column_name) GROUP BY f.column_name
)
SELECT f.column_name, count, mean, std, min, q1, median, q3, max, skewness, kurtosis, std_error,
       mean - 1.96 * std_error AS ci_low, mean + 1.96 * std_error AS ci_high, iqr_low, iqr_high,
       outlier_count, 100.0 * outlier_count / count AS outlier_percent
FROM f JOIN o USING (column_name)
"""

VALUE_COUNTS_SQL = """
SELECT segment AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM customer_records WHERE segment IS NOT NULL GROUP BY segment
"""

CROSSTAB_SQL = """
WITH r AS (SELECT segment, is_active FROM customer_records WHERE segment IS NOT NULL AND is_active IS NOT NULL)
SELECT a.segment, b.is_active, count(r.segment) AS count
FROM (SELECT DISTINCT segment FROM r) a CROSS JOIN (SELECT DISTINCT is_active FROM r) b
LEFT JOIN r ON r.segment = a.segment AND r.is_active = b.is_active
GROUP BY a.segment, b.is_active
"""

PIVOT_MEAN_SQL = """
SELECT store_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       avg(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS mean_sales
FROM daily_metrics GROUP BY 1, 2
"""

GROUP_AGGREGATE_SQL = """
WITH d AS (
  SELECT store_id,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         CASE WHEN isnan(marketing_spend) THEN NULL ELSE marketing_spend END AS marketing_spend,
         CASE WHEN isnan(customer_satisfaction) THEN NULL ELSE customer_satisfaction END AS customer_satisfaction
  FROM daily_metrics WHERE store_id IS NOT NULL
)
SELECT store_id, coalesce(sum(sales), 0) AS sales_sum, avg(sales) AS sales_mean, count(sales) AS sales_count,
       max(marketing_spend) AS marketing_spend_max, median(customer_satisfaction) AS customer_satisfaction_median
FROM d GROUP BY store_id
"""

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) AS duplicate_rows
FROM customer_records
"""

_TEXT_VALUES_SQL = """
WITH l AS (
  UNPIVOT (SELECT name, email, phone, segment, signup_date, notes FROM customer_records)
  ON name, email, phone, segment, signup_date, notes INTO NAME column_name VALUE value
),
c AS (SELECT column_name, value, count(*) AS count FROM l GROUP BY column_name, value)
"""

TOP_VALUES_SQL = _TEXT_VALUES_SQL + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank,
         count(*) OVER (PARTITION BY column_name) AS distinct_count
  FROM c
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count, distinct_count FROM r WHERE rank <= 5
"""

DESCRIBE_CATEGORICAL_SQL = _TEXT_VALUES_SQL + """
SELECT column_name, sum(count)::BIGINT AS count, count(*) AS unique, arg_min(value, (-count, value)) AS top, max(count) AS freq
FROM c GROUP BY column_name
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT income AS x FROM customer_records WHERE income IS NOT NULL AND NOT isnan(income)),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v
),
e AS (
  SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 20) AS lower, CASE WHEN i = 20 THEN hi ELSE lo + i * ((hi - lo) / 20) END AS upper
  FROM b CROSS JOIN range(1, 21) t(i)
)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 20 AND x <= upper))) AS count
FROM e
"""

PREVIEW_SQL = """
SELECT *, count(*) OVER () AS total_rows FROM customer_records
ORDER BY record_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, age NULLS FIRST, income NULLS FIRST,
         spending NULLS FIRST, satisfaction NULLS FIRST, score NULLS FIRST, discount_rate NULLS FIRST, segment NULLS FIRST,
         signup_date NULLS FIRST, is_active NULLS FIRST, notes NULLS FIRST
LIMIT 10
"""

# Columns of the customer dataset with their Spark type names, for the SQL below.
_CUSTOMER_TYPES = [
    ("record_id", "bigint"), ("name", "string"), ("email", "string"), ("phone", "string"), ("age", "bigint"),
    ("income", "double"), ("spending", "double"), ("satisfaction", "double"), ("score", "double"),
    ("discount_rate", "double"), ("segment", "string"), ("signup_date", "string"), ("is_active", "boolean"), ("notes", "string"),
]


def _profile_select(c: str, t: str) -> str:
    present = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c
    missing = f"count_if({c} IS NULL OR isnan({c}))" if t == "double" else f"count_if({c} IS NULL)"
    value = f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" if t == "boolean" else f"CAST({present} AS DOUBLE)"
    numeric = t != "string"
    stats = f"min({value}), max({value}), avg({value})" if numeric else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    return (
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, {missing} AS null_count, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * {missing} / count(*) END AS null_percent, "
        f"count(DISTINCT {present}) AS distinct_count, {stats} FROM customer_records"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c, t) for c, t in _CUSTOMER_TYPES)
