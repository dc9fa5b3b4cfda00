"""Random forests checked against trees grown one node at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from tablelens.operators import forest

SEED, DEPTH = 5, 4


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (700, 3)).astype(float)
    return x, x[:, 0] * (x[:, 1] > 4) + rng.normal(0, 0.5, 700), (x[:, 1] > 4) + (x[:, 2] > 6) * 1.0


def _frame(spark, x, y):
    given = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "x array<double>, y double").coalesce(1)
    return given.select(array_to_vector("x").alias("vec"), "y")


def _grown(x, y, weight, level=0):
    """A function that predicts one row, from the split that leaves the least squared error."""
    mean = np.average(y, axis=0, weights=weight)
    error = lambda side: weight[side] @ ((y[side] - np.average(y[side], axis=0, weights=weight[side])) ** 2).sum(1)
    cuts = [(i, c) for i in range(x.shape[1]) for c in np.unique(x[:, i])[:-1]]
    if level == DEPTH or not cuts or error(weight > 0) < 1e-9:
        return lambda row: mean
    i, c = min(cuts, key=lambda cut: error(x[:, cut[0]] <= cut[1]) + error(x[:, cut[0]] > cut[1]))
    low, high = (_grown(x[s], y[s], weight[s], level + 1) for s in (x[:, i] <= c, x[:, i] > c))
    return lambda row: low(row) if row[i] <= c else high(row)


@pytest.mark.parametrize("classes", [0, 3])
def test_trees_are_those_grown_node_by_node(spark, rows, classes):
    x, value, label = rows
    model = forest.grow(_frame(spark, x, label if classes else value), "y", 3, DEPTH, SEED, classes)
    y = np.eye(3)[label.astype(int)] if classes else value[:, None]
    trees = []
    for tree in range(3):
        weight = forest.DRAWN[np.frombuffer(np.random.default_rng([SEED, tree, 0]).bytes(2 * len(x)), np.uint16)]
        drawn = weight > 0
        trees.append(_grown(x[drawn], y[drawn], weight[drawn].astype(float)))
    expected = np.array([np.mean([t(row) for t in trees], axis=0) for row in x])
    assert np.allclose(model.predict(x), expected)
    got = model.transform(_frame(spark, x, value)).toPandas()["prediction"]
    assert np.allclose(got, expected.argmax(1) if classes else expected[:, 0])


def test_bootstrap_draws_have_mean_and_variance_one():
    assert forest.DRAWN.mean() == pytest.approx(1, abs=1e-3) and forest.DRAWN.var() == pytest.approx(1, abs=1e-3)


def test_rows_without_a_split_give_their_mean(spark):
    model = forest.grow(_frame(spark, np.ones((4, 2)), [1.0, 1.0, 1.0, 1.0]), "y", 20, DEPTH, SEED)
    assert model.predict(np.array([[1.0, 1.0], [7.0, 0.0]])).tolist() == [[1.0], [1.0]]
    assert model.featureImportances.toArray().tolist() == [0, 0]


def test_rows_are_held_in_a_byte_for_each_feature_and_their_target(spark, rows):
    x, value, _ = rows
    bounds = [forest._bounds(column) for column in x.T]
    given = _frame(spark, x, value).select(vector_to_array("vec"), "y")
    (block,) = forest._packed(given, bounds, lambda y: y).collect()
    assert len(block.bins) == x.size and len(block.target) == 8 * len(x)
