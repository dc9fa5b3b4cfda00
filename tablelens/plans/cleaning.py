"""Cleaning jobs on the customer dataset and the feature matrix."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import cleaning, repair
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table

FEATURES = ["feature1", "feature2", "feature3", "feature4", "feature5"]


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_missing(read_table(spark, base_dir, "customer_records"), ["email", "income"])


def fill_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_mean(read_table(spark, base_dir, "feature_samples"), FEATURES + ["outcome"])


def fill_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_value(read_table(spark, base_dir, "customer_records"), 0, ["age", "income", "spending", "satisfaction"])


def remove_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.remove_duplicates(read_table(spark, base_dir, "customer_records"))


def normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.normalize(read_table(spark, base_dir, "feature_samples"), FEATURES)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.standardize(read_table(spark, base_dir, "feature_samples"), FEATURES)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.one_hot_encode(read_table(spark, base_dir, "feature_samples"), ["cohort"])


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.label_encode(read_table(spark, base_dir, "customer_records"), "segment")


def select_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.select_by_type(read_table(spark, base_dir, "customer_records"), "numeric")


def repaired_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer dataset in uniform formats without implausible values, and beside it what was emptied."""
    repaired, emptied = repair.repair(
        read_table(spark, base_dir, "customer_records"), "record_id",
        lower=["segment"], compact=["phone"], dates=["signup_date"], ranges={"age": (0, 150), "discount_rate": (0, 100)},
    )
    folder = new_output_dir(spark, "repaired-customers")
    emptied.write.parquet(os.path.join(folder, "emptied"))
    repaired.write.parquet(os.path.join(folder, "customers"))
    return spark.read.parquet(os.path.join(folder, "customers"))


# Reference SQL (DuckDB dialect) for the cleaning jobs, used by the tests.

_CUSTOMER_COLUMNS = (
    "record_id, name, email, phone, age, income, spending, satisfaction, score, discount_rate, segment, signup_date, is_active, notes"
)

DROP_MISSING_SQL = f"""
SELECT {_CUSTOMER_COLUMNS} FROM customer_records WHERE email IS NOT NULL AND income IS NOT NULL AND NOT isnan(income)
"""

FILL_VALUE_SQL = """
SELECT record_id, name, email, phone, coalesce(age, 0) AS age,
       CASE WHEN income IS NULL OR isnan(income) THEN 0 ELSE income END AS income,
       CASE WHEN spending IS NULL OR isnan(spending) THEN 0 ELSE spending END AS spending,
       CASE WHEN satisfaction IS NULL OR isnan(satisfaction) THEN 0 ELSE satisfaction END AS satisfaction,
       score, discount_rate, segment, signup_date, is_active, notes
FROM customer_records
"""

REMOVE_DUPLICATES_SQL = f"SELECT DISTINCT {_CUSTOMER_COLUMNS} FROM customer_records"

SELECT_BY_TYPE_SQL = "SELECT record_id, age, income, spending, satisfaction, score, discount_rate FROM customer_records"

LABEL_ENCODE_SQL = """
WITH c AS (SELECT *, coalesce(segment, 'nan') AS label FROM customer_records),
codes AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT label FROM c))
SELECT record_id, name, email, phone, age, income, spending, satisfaction, score, discount_rate, code AS segment,
       signup_date, is_active, notes
FROM c JOIN codes USING (label)
"""

_FEATURE_VALUES = """
WITH v AS (
  SELECT sample_id, cohort, outcome,
         CASE WHEN isnan(feature1) THEN NULL ELSE feature1 END AS f1, CASE WHEN isnan(feature2) THEN NULL ELSE feature2 END AS f2,
         CASE WHEN isnan(feature3) THEN NULL ELSE feature3 END AS f3, CASE WHEN isnan(feature4) THEN NULL ELSE feature4 END AS f4,
         CASE WHEN isnan(feature5) THEN NULL ELSE feature5 END AS f5
  FROM feature_samples
)
"""

NORMALIZE_SQL = _FEATURE_VALUES + """,
s AS (SELECT min(f1) l1, max(f1) h1, min(f2) l2, max(f2) h2, min(f3) l3, max(f3) h3, min(f4) l4, max(f4) h4, min(f5) l5, max(f5) h5 FROM v)
SELECT sample_id,
       CASE WHEN h1 = l1 THEN f1 ELSE (f1 - l1) / (h1 - l1) END AS feature1,
       CASE WHEN h2 = l2 THEN f2 ELSE (f2 - l2) / (h2 - l2) END AS feature2,
       CASE WHEN h3 = l3 THEN f3 ELSE (f3 - l3) / (h3 - l3) END AS feature3,
       CASE WHEN h4 = l4 THEN f4 ELSE (f4 - l4) / (h4 - l4) END AS feature4,
       CASE WHEN h5 = l5 THEN f5 ELSE (f5 - l5) / (h5 - l5) END AS feature5,
       cohort, outcome
FROM v, s
"""

STANDARDIZE_SQL = _FEATURE_VALUES + """,
s AS (SELECT avg(f1) m1, stddev_samp(f1) s1, avg(f2) m2, stddev_samp(f2) s2, avg(f3) m3, stddev_samp(f3) s3,
             avg(f4) m4, stddev_samp(f4) s4, avg(f5) m5, stddev_samp(f5) s5 FROM v)
SELECT sample_id,
       CASE WHEN s1 = 0 THEN f1 ELSE (f1 - m1) / s1 END AS feature1,
       CASE WHEN s2 = 0 THEN f2 ELSE (f2 - m2) / s2 END AS feature2,
       CASE WHEN s3 = 0 THEN f3 ELSE (f3 - m3) / s3 END AS feature3,
       CASE WHEN s4 = 0 THEN f4 ELSE (f4 - m4) / s4 END AS feature4,
       CASE WHEN s5 = 0 THEN f5 ELSE (f5 - m5) / s5 END AS feature5,
       cohort, outcome
FROM v, s
"""

FILL_MEAN_SQL = _FEATURE_VALUES + """,
o AS (SELECT *, CASE WHEN isnan(outcome) THEN NULL ELSE outcome END AS y FROM v),
s AS (SELECT avg(f1) m1, avg(f2) m2, avg(f3) m3, avg(f4) m4, avg(f5) m5, avg(y) my FROM o)
SELECT sample_id, coalesce(f1, m1) AS feature1, coalesce(f2, m2) AS feature2, coalesce(f3, m3) AS feature3,
       coalesce(f4, m4) AS feature4, coalesce(f5, m5) AS feature5, cohort, coalesce(y, my) AS outcome
FROM o, s
"""

_TRIMMED = r"nullif(regexp_replace({0}, '^\s+|\s+$', '', 'g'), '')"

REPAIRED_CUSTOMERS_SQL = f"""
WITH t AS (
  SELECT * REPLACE ({", ".join(_TRIMMED.format(c) + " AS " + c for c in ("name", "email", "phone", "segment", "signup_date", "notes"))}) FROM customer_records
)
SELECT DISTINCT record_id, name, email, nullif(regexp_replace(phone, '[\\s()-]', '', 'g'), '') AS phone, CASE WHEN age BETWEEN 0 AND 150 THEN age END AS age,
       CASE WHEN NOT isnan(income) THEN income END AS income, CASE WHEN NOT isnan(spending) THEN spending END AS spending,
       CASE WHEN NOT isnan(satisfaction) THEN satisfaction END AS satisfaction, CASE WHEN NOT isnan(score) THEN score END AS score,
       CASE WHEN discount_rate BETWEEN 0 AND 100 THEN discount_rate END AS discount_rate, lower(segment) AS segment,
       CAST(coalesce(try_strptime(signup_date, '%Y-%m-%d'), try_strptime(signup_date, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(signup_date, '%Y-%m-%dT%H:%M:%S'), try_strptime(signup_date, '%d/%m/%Y')) AS DATE) AS signup_date, is_active, notes
FROM t
"""
