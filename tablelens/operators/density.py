"""Density clusters (DBSCAN, Ester et al. 1996), exact and without a table of neighbour pairs.

Most core points and links show up among few points, so these are found first:

1. Space is cut into cells less than ``eps`` across. The points of a cell with enough
   rows are core points of one group, and one of them stands for all in step 2.
2. Points are dealt into small sets of points close together, and compared within
   their set only. This is done a few times, cut along other directions each time, so
   that sets overlap and dense data come together as large groups.
3. Points that have too few neighbours in their sets count all their neighbours.
4. Points look for core points of groups larger than their own, and points that aren't
   core for any core neighbour. So the largest group of a place needn't search there.

Points meet in blocks of space. A block with many points is compared in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.graph import connected_components
from tablelens.operators.ordering import dense_codes
from tablelens.session import shared_dir

PART = 16384  #: points of a block compared at once with as many others
CHUNK = 128  #: searching points per distance matrix, at most
TURNS = 3  #: times that points are dealt into small sets
GRID_DIMS = 3  #: coordinates that blocks are cut along; each doubles the copies of a searching point at most


def _within(a: np.ndarray, b: np.ndarray, eps: float) -> np.ndarray:
    """Whether each point of ``a`` lies within ``eps`` of each of ``b``."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        apart = a[:, i, None] - b[:, i]
        total += apart * apart
    return total <= eps * eps


def _close_together(x: np.ndarray, some: np.ndarray) -> Iterator[np.ndarray]:
    """``some`` points in chunks that each take up little space."""
    if len(some) <= CHUNK:
        if len(some):
            yield some
        return
    half, widest = len(some) // 2, np.ptp(x[some], axis=0).argmax()
    order = np.argpartition(x[some, widest], half)
    yield from _close_together(x, some[order[:half]])
    yield from _close_together(x, some[order[half:]])


def _around(x: np.ndarray, some: np.ndarray, others: np.ndarray, eps: float) -> np.ndarray:
    """Those of ``others`` that may lie within ``eps`` of one of ``some``: what is in the box around them."""
    reach = eps * (1 + 1e-9)
    for i in range(x.shape[1]):
        at = x[others, i]
        others = others[(at >= x[some, i].min() - reach) & (at <= x[some, i].max() + reach)]
    return others


def _coordinates(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _gather(eps: float, min_samples: int, turn: int):
    """Core points among small sets of points, with the least group that each is linked to there as ``met``."""

    def run(table: pa.Table) -> pa.Table:
        x, rows, group = _coordinates(table), table["n_rows"].to_numpy(), table["group_id"].to_numpy()
        core, met = table["core"].to_numpy().copy(), group.copy()
        turned = x @ np.linalg.qr(np.random.default_rng(turn).normal(size=(x.shape[1],) * 2))[0]
        for some in _close_together(turned, np.arange(len(x))):
            near = _within(x[some], x[some], eps)
            core[some] |= near @ rows[some] >= min_samples
            some, near = some[core[some]], near[np.ix_(core[some], core[some])]
            while len(some):
                least = np.where(near, met[some], np.iinfo(np.int64).max).min(1)
                if (least == met[some]).all():
                    break
                met[some] = least
        return table.select(["point", "features", "n_rows", "group_id"]).append_column("core", pa.array(core)).append_column("met", pa.array(met))

    return run


def _count(eps: float):
    """Rows within ``eps`` of each searching point."""

    def run(table: pa.Table) -> pa.Table:
        x, stored = _coordinates(table), table["stored"].to_numpy()
        home, seek = np.flatnonzero(stored), np.flatnonzero(~stored)
        rows, near = table["n_rows"].to_numpy(), np.zeros(len(x), np.int64)
        for some in _close_together(x, seek):
            others = _around(x, some, home, eps)
            near[some] = _within(x[some], x[others], eps) @ rows[others]
        return pa.table({"point": table["point"].take(pa.array(seek)), "near": near[seek]})

    return run


def _link(eps: float):
    """Links between groups with points within ``eps``, as few as connect them, and a group near each point without one (-1)."""

    def run(table: pa.Table) -> pa.Table:
        x, stored, point = _coordinates(table), table["stored"].to_numpy(), table["point"].to_numpy()
        names, group = np.unique(table["group_id"].to_numpy(), return_inverse=True)
        home, seek = np.flatnonzero(stored), np.flatnonzero(~stored)
        root = np.arange(len(names))
        links, joins = [], []
        # a large group has chunks of its own, which needn't meet the group itself
        large = np.bincount(group[seek], minlength=len(names)) >= CHUNK
        sets = [(seek[group[seek] == g], home[group[home] != g]) for g in np.flatnonzero(large)] + [(seek[~large[group[seek]]], home)]
        for some, others in ((some, _around(x, some, others, eps)) for mine, others in sets for some in _close_together(x, mine)):
            near = _within(x[some], x[others], eps)
            for j in np.flatnonzero(near.any(1)):
                met = group[others[near[j]]]
                mine = group[some[j]]
                if names[mine] < 0:
                    joins.append((point[some[j]], names[met.min()]))
                    continue
                new = np.setdiff1d(root[met], root[mine])
                if len(new):
                    links += [(names[mine], names[r]) for r in new]
                    root[np.isin(root, new)] = root[mine]
        found = np.array(links + joins, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1], "joins": np.arange(len(found)) >= len(links)})

    return run


def _cell(eps: float, dims: int) -> Column:
    return F.array(*[F.floor(F.col("features")[i] / (eps / dims**0.5)) for i in range(dims)])


def _full_cells(points: DataFrame, eps: float, min_samples: int, dims: int) -> DataFrame:
    """Each ``cell`` whose points are all core points of one group, with the first of them as ``first``.

    A cell is so small that all its points lie within ``eps`` of each other. With at least
    ``min_samples`` rows they are all core points.
    """
    x = [F.col("features")[i] for i in range(dims)]
    across = sum((F.max(v) - F.min(v)) * (F.max(v) - F.min(v)) for v in x)
    cells = points.groupBy(_cell(eps, dims).alias("cell")).agg(F.min("point").alias("first"), F.sum("n_rows").alias("rows"), across.alias("across"))
    return cells.where((F.col("rows") >= min_samples) & (F.col("across") < eps * eps * (1 - 1e-9))).select("cell", "first")


def _gathered(points: DataFrame, eps: float, min_samples: int, dims: int, turn: int) -> DataFrame:
    """``points`` after one turn of ``_gather`` in blocks of space, whose borders differ by turn."""
    block = F.array(*[F.floor(F.col("features")[i] / (2.01 * eps) + turn / TURNS) for i in range(min(GRID_DIMS, dims))])
    placed = points.withColumn("block", block)
    sizes = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / (8 * PART)).cast("long").alias("parts"))
    placed = placed.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("point"), "parts")).drop("parts")
    schema = "point long, features array<double>, n_rows long, group_id long, core boolean, met long"
    return placed.groupBy("block", "part").applyInArrow(_gather(eps, min_samples, turn), schema).checkpoint()


def _meet(stored: DataFrame, seeking: DataFrame, eps: float, dims: int, compare: Callable, schema: str, rank: Column | None = None) -> DataFrame:
    """``compare`` over every searching point and the stored points around it.

    Blocks are a little over 2 ``eps`` wide, so what lies within ``eps`` of a point
    is in its own block or the next. With a ``rank``, points search only blocks
    that store a point of a higher one.
    """
    side = 2.01 * eps
    axes = range(min(GRID_DIMS, dims))
    place = lambda i, by: F.floor((F.col("features")[i] + by) / side)
    probes = seeking.select("*", F.lit(False).alias("stored"))
    for i in axes:
        probes = probes.withColumn(f"_{i}", F.explode(F.array_distinct(F.array(place(i, -1.001 * eps), place(i, 1.001 * eps)))))
    probes = probes.select(*seeking.columns, "stored", F.array(*[f"_{i}" for i in axes]).alias("block"))
    points = stored.select("*", F.lit(True).alias("stored"), F.array(*[place(i, 0) for i in axes]).alias("block"))
    if rank is not None:
        highest = points.groupBy("block").agg(F.max(rank).alias("highest"))
        probes = probes.join(highest, "block").where(rank < F.col("highest")).drop("highest")
    points = points.unionByName(probes)
    parts = lambda flag: F.ceil(F.count_if(F.col("stored") == flag) / PART).cast("long")
    sizes = points.groupBy("block").agg(parts(True).alias("homes"), parts(False).alias("seekers"))
    placed = points.join(sizes.where("homes > 0 and seekers > 0"), "block")
    mine, others = (F.when(F.col("stored"), F.col(a)).otherwise(F.col(b)) for a, b in (("homes", "seekers"), ("seekers", "homes")))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("point"), mine)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    home, seeker = (F.when(F.col("stored") == flag, F.col("own")).otherwise(F.col("other")) for flag in (True, False))
    return placed.select("block", home.alias("home"), seeker.alias("seeker"), "stored", *stored.columns).groupBy("block", "home", "seeker").applyInArrow(compare, schema)


def dbscan(points: DataFrame, id_col: str, eps: float = 0.5, min_samples: int = 5, features: str = "features") -> DataFrame:
    """``id_col, cluster`` for every row: clusters are numbered from 0, noise is -1.

    A core row has at least ``min_samples`` rows within ``eps``, itself and equal
    rows included. Core rows within ``eps`` of each other share a cluster; another
    row near core rows joins one of their clusters. Rows whose features are null or
    hold null or NaN are noise. Ids are only passed through and may repeat.
    """
    shared_dir(points.sparkSession)
    good = F.forall(features, lambda v: v.isNotNull() & ~F.isnan(v))
    rows = points.select(id_col, F.col(features).cast("array<double>").alias("features"))
    first = rows.where(good).first()
    dims = len(first["features"]) if first else 0
    if not dims:
        return points.select(id_col, F.lit(-1).alias("cluster"))
    distinct = rows.where(good).groupBy("features").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = distinct.withColumn("point", F.monotonically_increasing_id()).checkpoint()
    full = _full_cells(distinct, eps, min_samples, dims).checkpoint()
    known = distinct.withColumn("cell", _cell(eps, dims)).join(full, "cell", "left")
    known = known.select("point", "features", "n_rows", F.coalesce("first", "point").alias("lead"), F.col("first").isNotNull().alias("core")).checkpoint()
    leads = known.where("point = lead").select("point", "features", "n_rows", F.col("lead").alias("group_id"), "core")
    leads = _gathered(leads, eps, min_samples, dims, 0).withColumn("group_id", F.col("met"))
    met = []
    for turn in range(1, TURNS):
        leads = _gathered(leads.drop("met"), eps, min_samples, dims, turn)
        met.append(leads.select(F.col("group_id").alias("a"), F.col("met").alias("b")).where("a != b"))

    few = leads.where("not core").select("point", "features", "n_rows")
    near = _meet(known.select("point", "features", "n_rows"), few, eps, dims, _count(eps), "point long, near long")
    core = near.groupBy("point").agg(F.sum("near").alias("near")).where(F.col("near") >= min_samples).select("point", F.lit(True).alias("many"))
    leads = leads.join(core, "point", "left").where(F.col("core") | F.col("many").isNotNull()).select(F.col("point").alias("lead"), "group_id").checkpoint()

    groups = connected_components(leads.select(F.col("group_id").alias("v")).distinct(), reduce(DataFrame.union, met))
    member = leads.join(groups, F.col("group_id") == F.col("v")).select("lead", F.col("label").alias("group_id"))
    member = known.join(member, "lead", "left").select("point", "features", "lead", F.coalesce("group_id", F.lit(-1)).alias("group_id")).checkpoint()
    sizes = member.where("group_id >= 0").groupBy("group_id").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    grouped = member.join(sizes, "group_id", "left").select("point", "features", "group_id", F.coalesce("size", F.lit(0)).alias("size"))
    largest = sizes.agg(F.max_by("group_id", F.struct("size", "group_id"))).first()[0]
    seeking = grouped if largest is None else grouped.where(F.col("group_id") != largest)
    links = _meet(grouped.where("group_id >= 0"), seeking, eps, dims, _link(eps), "a long, b long, joins boolean", F.struct("size", "group_id")).checkpoint()
    whole = connected_components(sizes.select(F.col("group_id").alias("v")), links.where("not joins"))
    whole = whole.join(dense_codes(whole.select("label"), "label", out="cluster"), "label").select(F.col("v").alias("group_id"), F.col("cluster").cast("int"))
    joined = links.where("joins").groupBy(F.col("a").alias("point")).agg(F.min("b").alias("near"))
    member = member.where("point = lead").join(joined, "point", "left").select("point", "features", F.coalesce("near", "group_id").alias("group_id"))
    clusters = member.join(whole, "group_id").select("point", "features", "cluster").checkpoint()
    # rows of full cells find their cluster by cell, all others by their features
    by_cell = full.join(clusters, F.col("first") == F.col("point")).select("cell", F.col("cluster").alias("shared"))
    alone = clusters.join(full, F.col("first") == F.col("point"), "left_anti").select("features", "cluster")
    found = rows.withColumn("cell", F.when(good, _cell(eps, dims))).join(by_cell, "cell", "left").join(alone, "features", "left")
    return found.select(id_col, F.coalesce("shared", "cluster", F.lit(-1)).alias("cluster"))


def dbscan_summary(labels: DataFrame, noise_warning: float = 0.10) -> DataFrame:
    """Cluster count, noise count and share, and a warning above ``noise_warning``."""
    s = labels.agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
        F.count_if(F.col("cluster") == -1).alias("noise"),
        F.count(F.lit(1)).alias("rows"),
    )
    share = F.try_divide(F.col("noise"), F.col("rows"))
    return s.select("clusters", "noise", share.alias("noise_share"), (share > noise_warning).alias("warning"))
