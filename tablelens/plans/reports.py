"""Report jobs: a comprehensive report and the flattened descriptive analysis,
stacked into (section, subject, metric, value) rows and written out."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import numeric_columns
from tablelens.operators import correlation, profile
from tablelens.plans.profiling import CUSTOMER_MEASURES
from tablelens.session import new_output_dir
from tablelens.sources import exports
from tablelens.sources.tables import read_table

STATISTICS = [c for c in profile.DESCRIBE_COLUMNS if c != "column_name"]


def descriptive_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """(section = column, metric, value) for every statistic of the descriptive
    analysis; a NULL statistic stays as a row with a NULL value."""
    d = profile.describe(df, columns)
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in STATISTICS])
    return d.select(F.col("column_name").alias("section"), F.inline(items))


def export_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flattened descriptive analysis as CSV and as JSON Lines."""
    rows = descriptive_rows(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES).persist()
    out = new_output_dir(spark, "analysis-export")
    exports.write_csv(rows, os.path.join(out, "csv"))
    exports.write_json(rows, os.path.join(out, "json"))
    result = spark.read.schema(rows.schema).json(os.path.join(out, "json"))
    rows.unpersist()
    return result


def report_sections(df: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """The sections a report may have, as ``section, subject, metric, value`` rows."""
    s = profile.dataset_summary(df)
    summary = s.select(F.inline(F.array(*[
        F.struct(F.lit("summary").alias("section"), F.lit("").alias("subject"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("rows", "columns", "numeric_columns", "categorical_columns")
    ])))
    desc = descriptive_rows(df, columns).select(F.lit("descriptive").alias("section"), F.col("section").alias("subject"), "metric", "value")
    corr = correlation.pearson_pairs(df, columns).select(
        F.lit("correlation").alias("section"), F.concat_ws("|", "col_a", "col_b").alias("subject"), F.lit("pearson").alias("metric"), F.col("r").alias("value"))
    return {"summary": summary, "descriptive": desc, "correlation": corr}


TEMPLATES = {"summary": ["summary"], "statistical": ["descriptive", "correlation"], "comprehensive": ["summary", "descriptive", "correlation"]}


def write_reports(datasets: dict[str, DataFrame], folder: str, templates: dict[str, list[str]] = TEMPLATES) -> dict[tuple[str, str], str]:
    """Write one report per data set and template, and return their paths.

    A data set's sections are computed once, over all its numeric columns, and
    each template then copies those it holds.
    """
    paths = {}
    for name, df in datasets.items():
        found = {}
        for section, rows in report_sections(df, numeric_columns(df)).items():
            found[section] = os.path.join(folder, name, "sections", section)
            rows.write.parquet(found[section])
        for template, sections in templates.items():
            paths[name, template] = os.path.join(folder, name, template)
            df.sparkSession.read.parquet(*(found[s] for s in sections)).write.parquet(paths[name, template])
    return paths


def dataset_reports(spark: SparkSession, base_dir: str, names: tuple[str, ...] = ("customer_records", "daily_metrics", "feature_samples")) -> DataFrame:
    """All reports of the named tables, each written on its own and read back."""
    paths = write_reports({name: read_table(spark, base_dir, name) for name in names}, new_output_dir(spark, "reports"))
    reports = [
        spark.read.parquet(path).select(F.lit(name).alias("dataset"), F.lit(template).alias("template"), "section", "subject", "metric", "value")
        for (name, template), path in paths.items()
    ]
    return reduce(DataFrame.unionAll, reports)


def report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary, descriptive and correlation sections of the customer dataset, written out."""
    sections = report_sections(read_table(spark, base_dir, "customer_records"), CUSTOMER_MEASURES)
    path = new_output_dir(spark, "report")
    reduce(DataFrame.unionByName, sections.values()).write.parquet(path)
    return spark.read.parquet(path)
