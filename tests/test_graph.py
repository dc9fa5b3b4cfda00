"""Connected components on chains, stars and odd edges."""

from __future__ import annotations

import random

from tablelens.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    edges = spark.createDataFrame([(i, i + 1) for i in order[:-1]], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in order], "v long")
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}


def test_random_graph(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(None, 3), (7, 7)]
    label = {i: i for i in range(200)}
    for a, b in pairs:
        if a is not None:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    nodes = spark.range(200).toDF("v")
    got = connected_components(nodes, spark.createDataFrame(pairs, "a long, b long"))
    assert {r.v: r.label for r in got.collect()} == label
