import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablelens.operators.ordering import average_ranks, block_boundaries, dense_codes, prefix_sum, row_positions


def test_prefix_sum_matches_cumsum(spark):
    rng = np.random.RandomState(1)
    pdf = pd.DataFrame({"k": rng.randint(0, 3, 500), "v": rng.permutation(500).astype(float), "w": rng.randint(1, 5, 500)})
    got = prefix_sum(spark.createDataFrame(pdf), ["k"], ["v"], "w", blocks=7).toPandas()
    exp = pdf.sort_values(["k", "v"]).assign(before=lambda d: d.groupby("k")["w"].cumsum() - d["w"])
    m = got.merge(exp, on=["k", "v", "w"], suffixes=("", "_e"))
    assert len(m) == 500 and (m["before"] == m["before_e"]).all()


def test_average_ranks_with_ties(spark):
    pdf = pd.DataFrame({"g": [1] * 6, "v": [3.0, 1.0, 3.0, 2.0, 3.0, 1.0]})
    got = average_ranks(spark.createDataFrame(pdf), ["g"], "v").toPandas().sort_values("v")
    assert sorted(got["rank"].tolist()) == sorted(pdf["v"].rank().tolist())


def test_row_positions_and_codes(spark):
    df = spark.createDataFrame([(5, "b"), (1, "a"), (5, "b"), (3, "c")], "t int, s string")
    pos = row_positions(df, ["t", "s"]).orderBy("position").collect()
    assert [r["position"] for r in pos] == [0, 1, 2, 3]
    assert [r["t"] for r in pos] == [1, 3, 5, 5]
    codes = dict(dense_codes(df, "s").collect())
    assert codes == {"a": 0, "b": 1, "c": 2}


def test_rows_of_one_day_are_numbered_in_many_blocks(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [(day, i) for i in range(3000)] + [(day, None), (None, 7), (None, None)]
    df = spark.createDataFrame(rows, "day timestamp, id long").repartition(5)
    got = row_positions(df, ["day", "id"])
    at = {(r.day, r.id): r.position for r in got.collect()}
    assert [at[k] for k in [(None, None), (None, 7), (day, None), *rows[:3000]]] == list(range(3003))
    bounds = block_boundaries(df.withColumn("by", F.struct("day", "id")), [], "by", 8)
    assert len(bounds[()]) == 7


def test_prefix_sum_with_many_keys_shares_boundaries(spark):
    from tablelens.operators import ordering

    rng = np.random.RandomState(4)
    pdf = pd.DataFrame({"k": rng.randint(0, 60, 2000), "v": rng.permutation(2000).astype(float), "w": 1})
    old = ordering.MAX_KEYED_BOUNDARIES
    ordering.MAX_KEYED_BOUNDARIES = 10
    try:
        got = prefix_sum(spark.createDataFrame(pdf), ["k"], ["v"], "w", blocks=5).toPandas()
    finally:
        ordering.MAX_KEYED_BOUNDARIES = old
    exp = pdf.sort_values(["k", "v"]).assign(before=lambda d: d.groupby("k").cumcount())
    m = got.merge(exp, on=["k", "v"], suffixes=("", "_e"))
    assert len(m) == 2000 and (m["before"] == m["before_e"]).all()
