"""Correlation and hypothesis-test jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import correlation, hypothesis
from tablelens.plans.profiling import CUSTOMER_MEASURES
from tablelens.sources.tables import read_table


def correlation_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_analysis(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES)


def correlation_pvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_pvalues(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES)


def correlation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_summary(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES)


def correlated_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlated_points(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES)


def t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.t_test(read_table(spark, base_dir, "feature_samples"), "feature1", "feature3")


def chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.chi_square_test(read_table(spark, base_dir, "customer_records"), "segment", "is_active")


def anova_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.anova_test(read_table(spark, base_dir, "feature_samples"), ["feature1", "feature2", "feature5"])


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["feature1", "feature2", "feature3", "feature4", "feature5", "outcome"]
    return hypothesis.shapiro_wilk(read_table(spark, base_dir, "feature_samples"), cols)


# Reference SQL (DuckDB dialect) for the correlated points, used by the tests.
_MEASURES_SQL = ", ".join(
    f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in CUSTOMER_MEASURES
)
_PAIRS = [(a, b) for i, a in enumerate(CUSTOMER_MEASURES) for b in CUSTOMER_MEASURES[i + 1:]]

CORRELATED_POINTS_SQL = (
    f"WITH m AS (SELECT {_MEASURES_SQL} FROM customer_records), r AS (SELECT "
    + ", ".join(f"corr({b}, {a}) AS r_{a}_{b}" for a, b in _PAIRS)
    + " FROM m)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS x, {b} AS y FROM m, r "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND abs(r_{a}_{b}) > 0.5"
        for a, b in _PAIRS
    )
)
