"""Density clusters against a comparison of all pairs, on made-up points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tablelens.operators import density


def check(x: np.ndarray, got: list[int], eps: float, min_samples: int) -> None:
    """Equal to the definition: noise, core rows linked step by step, and border rows beside their cluster."""
    near = ((x[:, None] - x[None]) ** 2).sum(-1) <= eps * eps
    core = near.sum(1) >= min_samples
    label = np.where(core, np.arange(len(x)), len(x))
    while True:
        least = np.where(core, np.where(near & core, label, len(x)).min(1), len(x))
        if (least == label).all():
            break
        label = least
    got = np.array(got)
    assert ((got == -1) == ~(near & core).any(1)).all()
    pairs = set(zip(label[core], got[core], strict=True))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert sorted({b for _, b in pairs}) == list(range(len(pairs)))
    for i in np.flatnonzero(~core & (got >= 0)):
        assert (got[near[i] & core] == got[i]).any()


def points(kind: str) -> tuple[np.ndarray, float]:
    rng = np.random.default_rng(5)
    if kind == "blobs":
        return np.vstack([rng.normal(0, 0.2, (80, 2)), rng.normal(3, 0.2, (80, 2)), rng.uniform(-2, 5, (40, 2))]), 0.5
    if kind == "copies":  # a third of all rows are one point
        return np.vstack([np.zeros((100, 4)), rng.normal(0, 1, (200, 4))]), 0.5
    if kind == "dense":  # full cells whose first points are too far apart to link them
        return np.vstack([rng.uniform(0, 1, (400, 2)) * [0.3, 4], rng.uniform(0, 1, (400, 2)) * [0.3, 4] + [0.62, 0]]), 0.35
    return rng.uniform(-20, 20, (300, 1)), 0.2  # one dimension, thin everywhere


@pytest.mark.parametrize(("kind", "part"), [("blobs", 4096), ("copies", 50), ("dense", 50), ("line", 4096)])
def test_clusters_match_all_pairs(spark, monkeypatch, kind, part):
    monkeypatch.setattr(density, "PART", part)
    x, eps = points(kind)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>")
    got = {r.id: r.cluster for r in density.dbscan(df, "id", eps=eps, min_samples=5).collect()}
    check(x, [got[i] for i in range(len(x))], eps, 5)


def test_rows_without_usable_features_are_noise(spark):
    rows = [(1, [0.0, 0.0])] * 5 + [(1, [9.0, 9.0]), (2, None), (3, [None, 1.0]), (None, [float("nan"), 0.0])]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    got = density.dbscan(df, "id").collect()
    assert sorted((r.id or 0, r.cluster) for r in got) == [(0, -1), (1, -1), *[(1, 0)] * 5, (2, -1), (3, -1)]
    assert density.dbscan(df.where("id > 1"), "id").count() == 2
    assert density.dbscan(df.limit(0), "id").count() == 0
    summary = density.dbscan_summary(density.dbscan(df, "id")).first()
    assert (summary.clusters, summary.noise, summary.warning) == (1, 4, True)


@pytest.fixture
def compared(monkeypatch):
    """Sizes of the distance matrices that are worked out."""
    sizes, within = [], density._within
    monkeypatch.setattr(density, "_within", lambda a, b, eps: sizes.append(len(a) * len(b)) or within(a, b, eps))
    return sizes


def block(x: np.ndarray, **columns) -> pa.Table:
    """Every point both stored and searching."""
    n = len(x)
    both = {"features": pa.array([*x.tolist()] * 2), "point": np.tile(np.arange(n), 2), "stored": np.arange(2 * n) < n}
    return pa.table(both | {name: np.tile(v, 2) for name, v in columns.items()})


def test_neighbours_are_counted_among_near_points_only(compared):
    x = np.random.default_rng(3).uniform(0, 6, (2000, 2))
    got = density._count(0.3)(block(x, n_rows=np.full(2000, 2))).to_pandas().set_index("point")["near"]
    assert (got.sort_index() == 2 * (((x[:, None] - x[None]) ** 2).sum(-1) <= 0.09).sum(1)).all()
    assert sum(compared) < len(x) ** 2 / 4


def test_groups_are_linked_by_near_points_only(compared):
    x = np.random.default_rng(4).uniform(0, 6, (2000, 2))
    x = x[(x[:, 0] < 2.5) | (x[:, 0] > 3)]
    cell = np.floor(x / 0.2).astype(int) @ [100, 1]
    links = density._link(0.3)(block(x, group_id=cell)).to_pandas()
    assert not links["joins"].any()
    root = {c: c for c in cell.tolist()}
    for a, b in zip(links["a"], links["b"], strict=True):
        old, new = root[a], root[b]
        root = {c: new if r == old else r for c, r in root.items()}
    assert len({root[c] for c in cell.tolist()}) == 2
    assert sum(compared) < len(x) ** 2 / 4


def test_dense_points_come_together_in_small_sets(compared):
    x = np.random.default_rng(6).uniform(0, 2, (4000, 2))
    x = np.vstack([x, x + [5, 0], [[30, 30]]])
    n = len(x)
    columns = {"point": np.arange(n), "features": pa.array(x.tolist()), "n_rows": np.ones(n, np.int64)}
    table = pa.table(columns | {"group_id": np.arange(n), "core": np.zeros(n, bool)})
    found = density._gather(0.3, 5, 0)(table).to_pandas()
    assert found["core"].tolist() == [True] * (n - 1) + [False]
    assert (found["met"] // 4000 == found["group_id"] // 4000).all()
    assert found["met"].nunique() < n / 50
    assert sum(compared) < n * density.CHUNK * 1.1


def test_one_point_stands_for_a_full_cell(spark, monkeypatch):
    dealt, gathered = [], density._gathered
    monkeypatch.setattr(density, "_gathered", lambda points, *a: dealt.append(points.count()) or gathered(points, *a))
    x = np.vstack([np.random.default_rng(7).uniform(0, 1, (3000, 2)), [[5.0, 5.0]]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>")
    got = {r.id: r.cluster for r in density.dbscan(df, "id", eps=0.5).collect()}
    assert got == dict.fromkeys(range(3000), 0) | {3000: -1}
    assert dealt == [10] * density.TURNS  # 3 by 3 cells, and the point far out
