"""Columns with one value have no correlation and no scale, however Spark sums them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelens.operators import cleaning, correlation


def constant_table(spark):
    rows = spark.range(0, 20_000, 1, 7)
    return rows.select(F.lit(0.1).alias("flat"), F.lit(3.3).alias("even"), F.rand(3).alias("x"), (F.col("id") % 50).cast("double").alias("y"))


def test_pearson_is_null_for_a_constant(spark):
    got = {(r.col_a, r.col_b): r.r for r in correlation.pearson_pairs(constant_table(spark), ["flat", "even", "x", "y"]).collect()}
    assert {k for k, r in got.items() if r is not None} == {("x", "y")}


def test_spearman_is_null_for_a_constant(spark):
    t = constant_table(spark)
    points = t.select(F.lit(0).alias("pair"), F.col("flat").alias("x"), F.col("y")).union(t.select(F.lit(1), "x", "y"))
    got = {r.pair: r.spearman for r in correlation.spearman_pairs(points).collect()}
    assert got[0] is None and abs(got[1]) < 0.05


def test_standardize_keeps_a_constant(spark):
    got = cleaning.standardize(constant_table(spark), ["flat", "x"]).agg(F.min("flat"), F.max("flat"), F.stddev_samp("x")).first()
    assert got[0] == got[1] == 0.1 and abs(got[2] - 1) < 1e-9
