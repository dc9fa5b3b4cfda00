"""Saved cleaning pipelines: step definitions are read from the ``transform_steps``
table and folded into one Spark plan over the input dataset.

Row and column counts after each step are gathered with ``observe`` while
the output is written, so reporting them costs no extra pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import cleaning, profile, quality
from tablelens.plans import ingest
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table


@dataclass
class Step:
    order: int
    step_type: str
    columns: list[str]
    params: dict = field(default_factory=dict)


def load_steps(spark: SparkSession, base_dir: str, pipeline_id: int) -> list[Step]:
    """Steps of one pipeline in ascending step order; equal orders keep stored order.
    Definitions are small metadata rows, read to the driver."""
    rows = read_table(spark, base_dir, "transform_steps").where(F.col("pipeline_id") == pipeline_id).collect()
    steps = [Step(r["step_order"], r["step_type"], list(r["columns"] or []), json.loads(r["params"] or "{}")) for r in rows]
    return sorted(steps, key=lambda s: s.order)


def apply_step(df: DataFrame, step: Step) -> DataFrame | None:
    """The step applied to ``df``, or None for a step type this runner does not execute."""
    t, cols, p = step.step_type, step.columns, step.params
    if t == "filter_rows":
        return cleaning.filter_rows(df, p.get("condition", ""))
    if t == "clean_missing":
        strategy = p.get("strategy", "drop")
        if strategy == "drop":
            return cleaning.drop_missing(df, cols or None)
        if strategy == "fill_mean":
            return cleaning.fill_mean(df, cols or None)
        if strategy == "fill_value":
            return cleaning.fill_value(df, p.get("fill_value", 0), cols or None)
        return None
    if t == "remove_duplicates":
        return cleaning.remove_duplicates(df, cols or None)
    if t == "normalize":
        return cleaning.normalize(df, cols or None)
    if t == "standardize":
        return cleaning.standardize(df, cols or None)
    if t == "encode_categorical":
        method = p.get("method", "onehot")
        if method == "onehot":
            return cleaning.one_hot_encode(df, cols)
        if method == "label":
            out = df
            for c in [c for c in cols if c in df.columns]:
                out = cleaning.label_encode(out, c)
            return out
        return None
    if t == "select_columns":
        return cleaning.select_columns(df, cols)
    if t == "aggregate":
        keys = [k for k in p.get("group_by", []) if k in df.columns]
        funcs = {c: f for c, f in p.get("agg_functions", {}).items() if c in df.columns}
        return profile.group_aggregate(df, keys, funcs)
    return None


def run_steps(df: DataFrame, steps: list[Step]) -> tuple[DataFrame, list[tuple[int, Step, bool, Observation | None, int]]]:
    """Fold the steps over ``df``; each executed step's output is observed.
    The trace holds (index, step, executed, observation, columns after)."""
    trace = []
    for i, step in enumerate(steps):
        out = apply_step(df, step)
        if out is None:
            trace.append((i, step, False, None, len(df.columns)))
            continue
        obs = Observation(f"step_{i}")
        df = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        trace.append((i, step, True, obs, len(df.columns)))
    return df, trace


def run_pipeline(spark: SparkSession, base_dir: str, pipeline_id: int, out_path: str | None = None):
    """Run a saved pipeline over the customer dataset, write the output (and the
    per-step rows next to it, in ``<output>-steps``) and return (output path,
    per-step rows).

    Per-step rows: (pipeline_id, step_index, step_type, status, rows_after, columns_after).
    """
    steps = load_steps(spark, base_dir, pipeline_id)
    df, trace = run_steps(read_table(spark, base_dir, "customer_records"), steps)
    out_path = out_path or new_output_dir(spark, f"pipeline-{pipeline_id}")
    df.write.mode("overwrite").parquet(out_path)
    rows = []
    last_rows = None
    for i, step, ran, obs, width in trace:
        n = obs.get["rows"] if ran else last_rows
        last_rows = n
        rows.append((pipeline_id, i, step.step_type, "applied" if ran else "skipped", n, width))
    spark.createDataFrame(rows, METRICS_SCHEMA).write.mode("overwrite").parquet(out_path.rstrip("/") + "-steps")
    return out_path, rows


def run_over_sources(spark: SparkSession, sources: list[DataFrame], steps: dict[str, Callable[[DataFrame], DataFrame]], out_path: str) -> DataFrame:
    """Run named steps over several inputs stacked by column name, and write the output to ``out_path``.

    The inputs are loaded once and written to ``<output>-input``, as steps that fit
    something (a mean) read them again. The rows and columns after each step go
    to ``<output>-steps``. Returns the output, read back.
    """
    loaded = out_path + "-input"
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).write.parquet(loaded)
    df = spark.read.parquet(loaded)
    trace = []
    for name, step in steps.items():
        seen = Observation(f"after_{name}")
        df = step(df).observe(seen, F.count(F.lit(1)).alias("rows"))
        trace.append((name, seen, len(df.columns)))
    df.write.parquet(out_path)
    rows = [(i, name, seen.get["rows"], width) for i, (name, seen, width) in enumerate(trace)]
    spark.createDataFrame(rows, "step_index int, step string, rows_after bigint, columns_after int").write.parquet(out_path + "-steps")
    return spark.read.parquet(out_path)


def by_department(employees: DataFrame) -> DataFrame:
    """Size, means and share of remote work of each department."""
    return employees.where("department is not null").groupBy("department").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("employee_id").alias("employees"),
        F.avg("salary").alias("salary_mean"), F.avg("age").alias("age_mean"), F.avg("performance_score").alias("performance_mean"),
        F.avg(F.col("remote_work").cast("double")).alias("remote_share"),
    )


def workforce_rollup(spark: SparkSession, base_dir: str, formats: tuple[str, ...] = ("csv", "json", "workbooks", "documents")) -> DataFrame:
    """The workforce by department, over all uploads of the chosen formats; each distinct record counts once."""
    loaded = ingest.employee_sources(spark, base_dir)
    steps = {
        "remove_duplicates": cleaning.remove_duplicates,
        "fill_mean": lambda df: cleaning.fill_mean(df, ["age", "salary"]),
        "aggregate": by_department,
    }
    return run_over_sources(spark, [loaded[name].drop("source", "file_id") for name in formats], steps, new_output_dir(spark, "workforce"))


METRICS_SCHEMA = "pipeline_id bigint, step_index int, step_type string, status string, rows_after bigint, columns_after int"


def saved_step_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns after each step of saved pipeline 1."""
    _, rows = run_pipeline(spark, base_dir, 1)
    return spark.createDataFrame(rows, METRICS_SCHEMA).select("pipeline_id", "step_index", "step_type", "rows_after", "columns_after")


def saved_rollup_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved pipeline 2 (select, fill, aggregate by segment), written and read back."""
    path, _ = run_pipeline(spark, base_dir, 2)
    out = spark.read.parquet(path)
    return out.select("segment", "income_mean", "spending_sum", F.col("record_id_count").cast("long"))


def run_transform_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved pipeline over the customer dataset: each output is written, and
    the result lists each step with its status and the rows and columns after it."""
    ids = sorted(r[0] for r in read_table(spark, base_dir, "transform_steps").select("pipeline_id").distinct().collect())
    rows = []
    for pid in ids:
        rows += run_pipeline(spark, base_dir, pid)[1]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def cleaning_quality_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scorecard before and after the first three steps of pipeline 1."""
    df = read_table(spark, base_dir, "customer_records")
    steps = load_steps(spark, base_dir, 1)[:3]
    after = df
    for s in steps:
        after = apply_step(after, s)
    before_rows = {r[0]: r[1] for r in quality.scorecard_rows(quality.quality_facts(df, measures=quality.MEASURES["quality_assessment"]))}
    after_rows = {r[0]: r[1] for r in quality.scorecard_rows(quality.quality_facts(after, measures=quality.MEASURES["quality_assessment"]))}
    rows = [(d, before_rows[d], after_rows[d], after_rows[d] - before_rows[d]) for d in (*quality.DIMENSIONS, "overall")]
    return spark.createDataFrame(rows, "dimension string, before double, after double, gain double")


# Reference SQL (DuckDB dialect) for the saved roll-up pipeline, used by the tests.

SAVED_ROLLUP_RUN_SQL = """
SELECT segment, avg(CASE WHEN isnan(income) THEN NULL ELSE income END) AS income_mean,
       coalesce(sum(CASE WHEN isnan(spending) THEN NULL ELSE spending END), 0) AS spending_sum, count(record_id) AS record_id_count
FROM customer_records WHERE segment IS NOT NULL GROUP BY segment
"""
