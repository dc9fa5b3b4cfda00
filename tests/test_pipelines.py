"""Saved pipelines: step order, skipped step types and per-step counts."""

from __future__ import annotations

import json

import pytest

from tablelens.plans import pipelines


@pytest.fixture()
def tables(spark, tmp_path):
    # made-up customer rows and saved steps, with equal step orders and unsupported types
    customers = spark.createDataFrame(
        [(1, "a@x.io", 30, 10.0, "Retail"), (1, "a@x.io", 30, 10.0, "Retail"), (2, None, 200, None, "retail"),
         (3, "c@x.io", 40, float("nan"), None), (4, "d@x.io", 50, 30.0, "Online")],
        "record_id bigint, email string, age bigint, income double, segment string",
    )
    steps = spark.createDataFrame(
        [(1, 0, "filter_rows", [], json.dumps({"condition": "age >= 0 and age <= 150"})),
         (1, 1, "remove_duplicates", [], "{}"),
         (1, 1, "clean_missing", ["income"], json.dumps({"strategy": "fill_mean"})),
         (1, 2, "merge_datasets", [], json.dumps({"with": "other"})),
         (1, 3, "encode_categorical", ["segment"], json.dumps({"method": "onehot"}))],
        "pipeline_id bigint, step_order int, step_type string, columns array<string>, params string",
    )
    base = tmp_path / "tables"
    customers.coalesce(1).write.parquet(str(base / "customer_records.parquet"))
    steps.coalesce(1).write.parquet(str(base / "transform_steps.parquet"))
    return str(base)


def test_steps_run_in_order_with_counts(spark, tables, tmp_path):
    path, rows = pipelines.run_pipeline(spark, tables, 1, str(tmp_path / "out"))
    got = [(r[2], r[3], r[4], r[5]) for r in rows]
    assert got == [
        ("filter_rows", "applied", 4, 5),
        ("remove_duplicates", "applied", 3, 5),
        ("clean_missing", "applied", 3, 5),
        ("merge_datasets", "skipped", 3, 5),
        ("encode_categorical", "applied", 3, 6),
    ]
    out = spark.read.parquet(path)
    assert sorted(out.columns) == sorted(["record_id", "email", "age", "income", "segment_Online", "segment_Retail"])
    incomes = sorted(r["income"] for r in out.collect())
    assert incomes == [10.0, 20.0, 30.0]
