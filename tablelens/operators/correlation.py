"""Pairwise correlation: Pearson, Spearman, Kendall tau-b, p-values and summaries.

Each pair uses only the rows where both columns have a value. Pearson for
all pairs comes from one aggregate of ``regr_*`` sums (which skip rows with
a NULL on either side). Spearman ranks and Kendall's discordant pairs need
order, so a long form ``(pair, x, y)`` is ranked with range-blocked
prefix sums and cut into range strips; no step sorts a large pair in one task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.functions.distributions import t_two_sided
from tablelens.operators.ordering import prefix_sum

# Strength bands of |r| (strictly above each cut), strongest first.
STRENGTH_BANDS = ((0.7, "strong"), (0.3, "moderate"), (0.1, "weak"))


def column_pairs(columns: list[str], diagonal: bool = False) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for j, b in enumerate(columns) if (j > i or (diagonal and j == i))]


def _pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pearson_pairs(df: DataFrame, columns: list[str], diagonal: bool = False) -> DataFrame:
    """``(col_a, col_b, n, r)`` for each pair from a single aggregate; r is NULL
    when n < 2 or a side is constant on the shared rows."""
    sums = pair_points(df, columns, diagonal).groupBy("pair").agg(
        ((F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))).alias("flat"),
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
    )
    names = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit(i).alias("pair")) for i, (a, b) in enumerate(column_pairs(columns, diagonal))]
    pairs = df.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*names)))
    # one row for each pair of columns, however long the table is; pairs without shared rows have none
    return pairs.join(F.broadcast(sums), "pair", "left").select(
        "col_a", "col_b", "pair", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when((F.col("n") >= 2) & ~F.col("flat"), _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("r"),
    )


def strength(r: Column) -> Column:
    a = F.abs(r)
    out = F.when(r.isNull(), F.lit(None).cast("string"))
    for cut, label in STRENGTH_BANDS:
        out = out.when(a > cut, F.lit(label))
    return out.otherwise(F.lit("very_weak"))


def pair_points(df: DataFrame, columns: list[str], diagonal: bool = False) -> DataFrame:
    """Long form ``(pair, x, y)`` of the rows where both columns of a pair have a value."""
    pairs = column_pairs(columns, diagonal)
    x = {c: as_double(df, c) for c in columns}
    items = [F.struct(F.lit(i).alias("pair"), x[a].alias("x"), x[b].alias("y")) for i, (a, b) in enumerate(pairs)]
    return df.select(F.inline(F.array(*items))).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _keep(frame: DataFrame, held: list[DataFrame] | None) -> DataFrame:
    """``frame``, which is read several times. With a list ``held`` it is persisted and
    added there, so that the owner of the list can let it go."""
    if held is not None:
        held.append(frame.persist())
    return frame


def axis_ranks(pts: DataFrame, axis: str, held: list[DataFrame] | None = None) -> DataFrame:
    """Per pair and distinct value of one axis: its weight, the weight below it,
    and its average rank (ties share the mean rank)."""
    vals = _keep(pts.groupBy("pair", axis).agg(F.sum("w").alias("c" + axis)), held)
    ranked = prefix_sum(vals, ["pair"], [axis], "c" + axis, out="below" + axis)
    return ranked.withColumn("r" + axis, F.col("below" + axis) + (F.col("c" + axis) + 1) / 2.0)


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct (pair, x, y) points with their multiplicity ``w``."""
    return points.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))


def spearman_from_ranks(ranked: DataFrame) -> DataFrame:
    """``(pair, spearman)``: weighted Pearson r of the average ranks."""
    w, rx, ry = F.col("w"), F.col("rx"), F.col("ry")
    s = ranked.groupBy("pair").agg(
        F.sum(w).alias("n"), F.sum(w * rx).alias("sx"), F.sum(w * ry).alias("sy"),
        F.sum(w * rx * rx).alias("sxx"), F.sum(w * ry * ry).alias("syy"), F.sum(w * rx * ry).alias("sxy"),
        ((F.min(rx) == F.max(rx)) | (F.min(ry) == F.max(ry))).alias("flat"),
    )
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    return s.select("pair", F.when((n >= 2) & ~F.col("flat"), F.try_divide(cov, F.sqrt(vx * vy))).alias("spearman"))


def spearman_pairs(points: DataFrame) -> DataFrame:
    """``(pair, spearman)``: Pearson r of average ranks within each pair's rows."""
    pts = weighted_points(points)
    ranked = pts.join(axis_ranks(pts, "x"), ["pair", "x"]).join(axis_ranks(pts, "y"), ["pair", "y"])
    return spearman_from_ranks(ranked)


def _discordant(xs: np.ndarray, ys: np.ndarray, ws: np.ndarray) -> float:
    """Weighted count of pairs with x_i < x_j and y_i > y_j.

    After sorting by (x, y), these are the weighted inversions of the y
    sequence. A bottom-up merge sort counts them level by level with NumPy:
    at each level every left run is matched against its right neighbour by
    one global ``searchsorted`` (run index times the rank range is added to
    keep runs apart), then runs are merged by a stable sort.
    """
    n = len(xs)
    if n < 2:
        return 0.0
    order = np.lexsort((ys, xs))
    r = np.unique(ys[order], return_inverse=True)[1].astype(np.int64)
    w = ws[order].astype(float)
    big = int(r.max()) + 1
    idx = np.arange(n)
    total = 0.0
    size = 1
    while size < n:
        block = idx // (2 * size)
        right = (idx % (2 * size)) >= size
        left = ~right
        key_left = block[left] * big + r[left]
        cum = np.concatenate([[0.0], np.cumsum(w[left])])
        blocks = np.arange(int(block.max()) + 1)
        start = np.searchsorted(block[left], blocks, "left")
        end = np.searchsorted(block[left], blocks, "right")
        b = block[right]
        at_or_below = cum[np.searchsorted(key_left, b * big + r[right], "right")] - cum[start[b]]
        total += float((w[right] * ((cum[end[b]] - cum[start[b]]) - at_or_below)).sum())
        merged = np.lexsort((r, block))
        r, w = r[merged], w[merged]
        size *= 2
    return total


# Distinct points whose discordance one task counts; a larger set is cut into strips.
TASK_POINTS = 200_000


def _counted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"pair": pdf["pair"].iloc[:1], "d": [_discordant(*(pdf[c].to_numpy(float) for c in ("x", "y", "w")))]})


def _strip_number(below: Column, same: Column, total: Column, task_points: int) -> Column:
    """Number of a value's strip, from what lies below the value, what shares it, and all there is."""
    # all cells of the grid together must fit one task
    strips = F.least(F.lit(math.isqrt(task_points) // 2), F.ceil(4 * total / task_points))
    return (2 * F.floor(below * strips / total) + (same * strips > total).cast("int")).cast("double")


def _strips(points: DataFrame, axis: str, task_points: int) -> DataFrame:
    """``points`` with ``b<axis>``, the number of the strip that holds the value on one axis.

    Equal values share a strip, and strips ascend with the values. A value with as
    many points as a whole strip should hold has one to itself.
    """
    part = ["pair", "part"]
    values = points.groupBy(*part, axis, "points").agg(F.count(F.lit(1)).alias("same"))
    below = prefix_sum(values, part, [axis], "same", out="below")
    number = _strip_number(F.col("below"), F.col("same"), F.col("points"), task_points)
    return points.join(below.select(*part, axis, number.alias("b" + axis)), [*part, axis])


def _cut(cells: DataFrame) -> DataFrame:
    """Smaller sets of points that hold the same discordant pairs, each pair once. ``cells`` are points with their strips.

    Two points in different strips on both axes are compared by their strips
    alone, so there the cells of the grid stand for their points. Points that share an
    x strip are compared in it. Points that share only a y strip are compared there,
    by x strip.
    """
    grid = cells.groupBy("pair", F.concat("part", F.lit("g")).alias("part"), F.col("bx").alias("x"), F.col("by").alias("y")).agg(F.sum("w").alias("w"))
    in_x = F.struct(F.concat("part", F.lit("x"), F.col("bx").cast("long")).alias("part"), "x", "y", "w")
    in_y = F.struct(F.concat("part", F.lit("y"), F.col("by").cast("long")).alias("part"), F.col("bx").alias("x"), "y", "w")
    return grid.union(cells.select("pair", F.inline(F.array(in_x, in_y))))


def discordance(points: DataFrame, task_points: int = TASK_POINTS, held: list[DataFrame] | None = None) -> DataFrame:
    """``(pair, d)``: the weight of all pairs of points of which one has the larger x and the other the larger y.

    A set with a single value on an axis has none. Sets of more than
    ``task_points`` (64 at least) are cut until all are small enough. ``points``
    hold the ranks of ``axis_ranks``, which give the strips of the first cut.
    """
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = ["belowx", "cx", "belowy", "cy"]
    left, counted = points.select("pair", F.lit("").alias("part"), "x", "y", "w", *ranks), []
    while True:
        sizes = left.groupBy("pair", "part").agg(F.count(F.lit(1)).alias("points"), F.sum("w").alias("rows"), *[f(c).alias(f.__name__ + c) for f in (F.min, F.max) for c in "xy"])
        sizes = _keep(sizes.where("minx < maxx and miny < maxy").select("pair", "part", "points", "rows"), held)
        # at first there is one set for each pair of columns; later their number follows the data
        sized = left.join(F.broadcast(sizes) if ranks else sizes, ["pair", "part"])
        # counting takes far longer than its few bytes suggest, so the number of tasks is fixed
        small = sized.where(F.col("points") <= task_points).select("pair", "part", "x", "y", "w").repartition(tasks, "pair", "part")
        counted.append(small.groupBy("pair", "part").applyInPandas(_counted, "pair int, d double"))
        large = sized.where(F.col("points") > task_points)
        if sizes.where(F.col("points") > task_points).isEmpty():
            return reduce(DataFrame.union, counted).groupBy("pair").agg(F.sum("d").alias("d"))
        if ranks:
            cells = large.withColumns({"b" + c: _strip_number(F.col("below" + c), F.col("c" + c), F.col("rows"), task_points) for c in "xy"})
        else:
            cells = _strips(_strips(large, "x", task_points), "y", task_points)
        left, ranks = _cut(cells).checkpoint(), []


def kendall_from_ranks(ranked: DataFrame, task_points: int = TASK_POINTS, held: list[DataFrame] | None = None) -> DataFrame:
    """``(pair, kendall)``: tau-b = (n0 - n1 - n2 + n3 - 2D) / sqrt((n0 - n1)(n0 - n2)).

    n0 counts all pairs, n1/n2 pairs tied on x/y, n3 pairs tied on both, and D
    discordant pairs. ``ranked`` holds pair, x, y, w and the weight of each value
    (``cx``, ``cy``).
    """
    w = F.col("w")
    ties = ranked.groupBy("pair").agg(
        F.sum(w).alias("n"),
        F.sum(w * (F.col("cx") - 1) / 2).alias("n1"),
        F.sum(w * (F.col("cy") - 1) / 2).alias("n2"),
        F.sum(w * (w - 1) / 2).alias("n3"),
    )
    parts = ties.join(discordance(ranked, task_points, held), "pair", "left").fillna(0.0, subset=["d"])
    n0 = F.col("n") * (F.col("n") - 1) / 2
    num = n0 - F.col("n1") - F.col("n2") + F.col("n3") - 2 * F.col("d")
    den = F.sqrt((n0 - F.col("n1")) * (n0 - F.col("n2")))
    return parts.select("pair", F.when(F.col("n") >= 2, F.try_divide(num, den)).alias("kendall"))


def kendall_pairs(points: DataFrame, task_points: int = TASK_POINTS) -> DataFrame:
    pts = weighted_points(points)
    ranked = pts.join(axis_ranks(pts, "x"), ["pair", "x"]).join(axis_ranks(pts, "y"), ["pair", "y"])
    return kendall_from_ranks(ranked, task_points)


def correlation_analysis(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson, Spearman and Kendall per pair (col_a before col_b) with the Pearson band.

    The result has one row per pair of columns, so it is worked out at once. The
    columns are read once; they and what several steps share are held until then.
    """
    held: list[DataFrame] = []
    measures = _keep(df.select(*[col(c) for c in dict.fromkeys(columns)]), held)
    base = pearson_pairs(measures, columns)
    pts = _keep(weighted_points(pair_points(measures, columns)), held)
    ranked = _keep(pts.join(axis_ranks(pts, "x", held), ["pair", "x"]).join(axis_ranks(pts, "y", held), ["pair", "y"]), held)
    out = base.join(spearman_from_ranks(ranked), "pair", "left").join(kendall_from_ranks(ranked, held=held), "pair", "left")
    out = out.orderBy("pair").select(
        "col_a", "col_b", "n", F.col("r").alias("pearson"), "spearman", "kendall", strength(F.col("r")).alias("strength")
    )
    rows = out.collect()
    for frame in reversed(held):
        frame.unpersist()
    return df.sparkSession.createDataFrame(rows, out.schema)


def correlation_pvalues(df: DataFrame, columns: list[str]) -> DataFrame:
    """Two-sided p-value of each Pearson r (diagonal included, where it is 0)."""
    pr = pearson_pairs(df, columns, diagonal=True)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    n = F.col("n").cast("double")
    t = r * F.sqrt((n - 2) / (1 - r * r))
    p = (
        F.when(F.col("col_a") == F.col("col_b"), F.lit(0.0))
        .when((F.col("n") <= 2) | F.col("r").isNull(), F.lit(None).cast("double"))
        .when(F.abs(r) == 1.0, F.lit(0.0))
        .otherwise(t_two_sided(t, n - 2))
    )
    return pr.orderBy("pair").select("col_a", "col_b", "n", r.alias("r"), p.alias("p_value"))


def correlation_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Band counts over distinct pairs and |r| extremes over the full matrix (diagonal included)."""
    full = pearson_pairs(df, columns, diagonal=True)
    off = F.col("col_a") != F.col("col_b")
    band = strength(F.col("r"))
    a = F.abs(F.col("r"))
    # every off-diagonal cell appears twice in the full matrix: weight 2 for the mean
    weight = F.when(off, 2).otherwise(1)
    return full.agg(
        F.count_if(off & (band == "strong")).alias("strong_pairs"),
        F.count_if(off & (band == "moderate")).alias("moderate_pairs"),
        F.count_if(off & (band == "weak")).alias("weak_pairs"),
        F.count_if(off & (band == "very_weak")).alias("very_weak_pairs"),
        F.max(a).alias("max_abs_r"),
        F.min(a).alias("min_abs_r"),
        (F.sum(F.when(a.isNotNull(), a * weight)) / F.sum(F.when(a.isNotNull(), weight))).alias("mean_abs_r"),
        F.max(F.when(off, a)).alias("max_abs_r_off_diagonal"),
    )


def correlated_points(df: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """The (x, y) points of every pair with |r| above ``threshold``. The pair list
    (bounded by the number of column pairs) is decided first, then one pass emits the points."""
    strong = [(r["col_a"], r["col_b"]) for r in pearson_pairs(df, columns).where(F.abs(F.col("r")) > threshold).collect()]
    if not strong:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, x double, y double")
    x = {c: as_double(df, c) for c in columns}
    items = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), x[a].alias("x"), x[b].alias("y")) for a, b in strong]
    return df.select(F.inline(F.array(*items))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
