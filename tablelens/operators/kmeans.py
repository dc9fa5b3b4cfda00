"""Many k-means fits over one set of points, which share their passes over the points.

While centres move a little, only points about as near to a second centre change
sides. A pass hands on those open points of each fit, up to a fixed number, and the
sums of all others. Each fit then takes Lloyd's steps on what it got, in a task of its
own, until no centre moves or the centres have moved so far that another point
could change sides. So a pass does the work of many steps, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 2048  #: points compared with the centres at once
SAMPLE = 20_000  #: points, about, among which each fit finds its first centres
OPEN = 30_000  #: points of a fit that may change sides between two passes
TIE = 1e-9  #: distances that differ by less count as equal
TASK = 100_000  #: points of a task, about, when there are more than one for each core
MAX_PASSES = 500


@dataclass
class Summary:
    trainingCost: float
    clusterSizes: list[float]


@dataclass
class Fit:
    """Centres of one fit, used like a model of MLlib's KMeans."""

    centres: np.ndarray
    summary: Summary

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)

    def transform(self, points: DataFrame) -> DataFrame:
        """``points`` with the number of the nearest centre to ``_vec`` as ``cluster``."""
        x = F.col("_x")
        apart = [sum((x[i] - float(v)) * (x[i] - float(v)) for i, v in enumerate(c)) for c in self.centres]
        nearest = F.array_min(F.array(*[F.struct(d.alias("apart"), F.lit(j).alias("cluster")) for j, d in enumerate(apart)]))
        return points.withColumn("_x", vector_to_array("_vec")).withColumn("cluster", nearest["cluster"]).drop("_x")


def _scores(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How near each point is to each centre, by x*c - c*c/2."""
    return centres @ x.T - (centres * centres).sum(1)[:, None] / 2


def _nearest(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centre and point whether it is the point's nearest (the first of equals), and the score of the nearest."""
    best = score.max(0)
    mine = score == best
    if np.count_nonzero(mine) != score.shape[1]:
        mine = np.arange(len(score))[:, None] == score.argmax(0)
    return mine, best


def _rows(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.column_stack([weight, x * weight[:, None]])


def _costs(x: np.ndarray, weight: np.ndarray, fits: list[np.ndarray]) -> np.ndarray:
    """Per fit: weighted squared distances of the points to their nearest centres, then the weight of each centre's points."""
    found = []
    for c in fits:
        own = _scores(x, c).argmax(0)
        found += [[weight @ ((x - c[own]) ** 2).sum(1)], np.bincount(own, weight, len(c))]
    return np.concatenate(found)


def _moments(x: np.ndarray, weight: np.ndarray, fits: list[np.ndarray]) -> np.ndarray:
    """Number of points, weighted sum of squares, weight and weighted coordinates."""
    return np.concatenate([[len(x), weight @ (x * x).sum(1)], _rows(x, weight).sum(0)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            weight = batch.column(1).to_numpy(zero_copy_only=False)
            for i in range(0, len(x), CHUNK):
                yield x[i : i + CHUNK], weight[i : i + CHUNK]


def _total(points: DataFrame, measure: Callable, fits: list[np.ndarray]) -> np.ndarray:
    """``measure`` of all points: one pass."""

    def run(batches):
        total = sum(measure(x, weight, fits) for x, weight in _chunks(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = [np.frombuffer(r.total) for r in points.mapInArrow(run, "total binary").collect()]
    return np.sum(parts, axis=0)


def _draw(points: DataFrame, known: np.ndarray | None, count: int, seed: int) -> list[list[float]]:
    """``count`` points, drawn with chances in proportion to weight times squared distance to the nearest known one."""

    def run(batches):
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        keys, kept = np.zeros(0), None
        for x, weight in _chunks(batches):
            if known is not None:
                weight = weight * ((x - known[_scores(x, known).argmax(0)]) ** 2).sum(1)
            some = weight > 0
            key = np.log(1 - rng.random(some.sum())) / weight[some]
            keys, kept = np.append(keys, key), x[some] if kept is None else np.concatenate([kept, x[some]])
            top = np.argsort(-keys)[:count]
            keys, kept = keys[top], kept[top]
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(kept), pa.list_(pa.float64()))], ["key", "x"])

    drawn = points.mapInArrow(run, "key double, x array<double>").orderBy(F.desc("key"), "x").limit(count).collect()
    return [r.x for r in drawn]


def _spread(x: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` different points of ``x``, drawn far from those before them (k-means++); of a few draws the best stays."""
    rng = np.random.default_rng([seed, k])
    chosen = [rng.choice(len(x), p=weight / weight.sum())]
    apart = ((x - x[chosen[0]]) ** 2).sum(1)
    while len(chosen) < k and (chance := weight * apart).any():
        drawn = rng.choice(len(x), 2 + int(np.log(k)), p=chance / chance.sum())
        left = [np.minimum(apart, ((x - x[i]) ** 2).sum(1)) for i in drawn]
        best = int(np.argmin([weight @ far for far in left]))
        chosen.append(drawn[best])
        apart = left[best]
    return x[chosen]


def _sample(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """About ``SAMPLE`` points, with weights that stand for all (a lightweight coreset, Bachem et al. 2018).

    A third of the chances is equal, a third goes by weight, and a third by weight times
    squared distance to the mean, so that small groups far out are in.
    """
    n, squares, total, *sums = _total(points, _moments, [])
    mean = np.array(sums) / total
    spread = max(squares - total * (mean @ mean), 1e-300)

    def run(batches):
        rng = np.random.default_rng([SAMPLE, TaskContext.get().partitionId()])
        for x, weight in _chunks(batches):
            chance = np.minimum(1, SAMPLE / 3 * (1 / n + weight / total + weight * ((x - mean) ** 2).sum(1) / spread))
            some = rng.random(len(x)) < chance
            yield pa.RecordBatch.from_arrays([pa.array([x[some].tobytes()]), pa.array([(weight[some] / chance[some]).tobytes()])], ["x", "weight"])

    drawn = points.mapInArrow(run, "x binary, weight binary").collect()
    return np.frombuffer(b"".join(r.x for r in drawn)).reshape(-1, len(mean)), np.frombuffer(b"".join(r.weight for r in drawn))


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Every centre at the mean of its points; one without points stays."""
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1e-300), centres)


def _steps(x: np.ndarray, weight: np.ndarray, centres: np.ndarray, others: np.ndarray | float = 0.0, far: float = np.inf) -> tuple[np.ndarray, bool]:
    """Lloyd's steps until no centre moves (then true), or two centres have moved by ``far`` together.

    ``others`` are sums per centre of further points, which keep their centres.
    """
    rows, start = _rows(x, weight), centres
    for _ in range(MAX_PASSES):
        new = _moved(centres, others + _nearest(_scores(x, centres))[0].astype(float) @ rows)
        if (new == centres).all():
            return new, True
        centres = new
        if np.sort(np.sqrt(((centres - start) ** 2).sum(1)))[-2:].sum() >= far:
            break
    return centres, False


def _first_centres(points: DataFrame, jobs: list[tuple[int, int]], tasks: int) -> list[np.ndarray]:
    """Centres of each (k, seed) of ``jobs``, fitted to a sample of the points."""
    x, weight = _sample(points)
    most = max(k for k, _ in jobs)
    while len(np.unique(x, axis=0)) < most and (more := _draw(points, x if len(x) else None, most, len(x))):
        x, weight = np.concatenate([x.reshape(-1, len(more[0])), more]), np.append(weight, np.ones(len(more)))
    order = np.lexsort([weight, *x.T])  # the same draws however the points are dealt out
    x, weight = x[order], weight[order]

    def run(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                centres, _ = _steps(x, weight, _spread(x, weight, *jobs[i]))
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([centres.tobytes()])], ["fit", "centres"])

    found = points.sparkSession.range(len(jobs)).repartition(tasks).mapInArrow(run, "fit long, centres binary").collect()
    return [np.frombuffer(r.centres).reshape(-1, x.shape[1]) for r in sorted(found, key=lambda r: r.fit)]


def _pass(points: DataFrame, fits: list[np.ndarray], tasks: int) -> list[tuple[np.ndarray, bool]]:
    """The centres of every fit after one pass over the points, and whether they stand still."""
    room = -(-OPEN // tasks)

    def survey(batches):
        sums = [0.0] * len(fits)
        cuts = [np.inf] * len(fits)  # points with a larger gap between their two nearest centres aren't handed on
        kept = [[] for _ in fits]

        def trim(i):
            rows = np.concatenate(kept[i])
            if len(rows) > room:
                order = np.argpartition(rows[:, 0], room)
                cuts[i], rows = rows[order[room], 0], rows[order[:room]]
            kept[i] = [rows]

        for x, weight in _chunks(batches):
            rows, squares = _rows(x, weight), (x * x).sum(1)
            apart = lambda score: np.sqrt(np.maximum(squares - 2 * score, 0))
            for i, c in enumerate(fits):
                score = _scores(x, c)
                mine, best = _nearest(score)
                sums[i] = sums[i] + mine.astype(float) @ rows
                score[mine] = -np.inf
                gap = apart(score.max(0)) - apart(best)
                near = gap < cuts[i]
                kept[i].append(np.column_stack([gap[near], mine[:, near].argmax(0), weight[near], x[near]]))
                if sum(map(len, kept[i])) > 2 * room:
                    trim(i)
        for i in range(len(fits)):
            if kept[i]:
                trim(i)
                values = [[i], [cuts[i]], [sums[i].tobytes()], [kept[i][0].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["fit", "cut", "sums", "open"])

    def settle(found: pa.Table) -> pa.Table:
        i = found["fit"][0].as_py()
        centres = fits[i]
        sums = sum(np.frombuffer(v) for v in found["sums"].to_pylist()).reshape(len(centres), -1)
        rows = np.frombuffer(b"".join(found["open"].to_pylist())).reshape(-1, centres.shape[1] + 3)
        own, weight, x = rows[:, 1].astype(int), rows[:, 2], rows[:, 3:]
        np.subtract.at(sums, own, _rows(x, weight))
        centres, still = _steps(x, weight, centres, sums, max(min(found["cut"].to_pylist()), TIE))
        return pa.table({"fit": [i], "centres": [centres.tobytes()], "still": [still]})

    surveyed = points.mapInArrow(survey, "fit long, cut double, sums binary, open binary").repartition(tasks, "fit")
    moved = surveyed.groupBy("fit").applyInArrow(settle, "fit long, centres binary, still boolean").collect()
    return [(np.frombuffer(r.centres).reshape(fits[r.fit].shape), r.still) for r in sorted(moved, key=lambda r: r.fit)]


def fit_all(points: DataFrame, jobs: list[tuple[int, int]], features: str = "features", weight: str | None = None, count: int | None = None) -> list[Fit]:
    """One fit for each (k, seed) of ``jobs``, with Lloyd's steps over all points until no centre moves.

    Each fit starts from centres drawn far from each other (k-means++) in a sample of
    bounded size, and first moved there. Fits that come to the same centres go on as
    one. Fewer distinct points than k give fewer centres. ``weight`` names a column
    with the number of rows that a point stands for, and ``count`` is the number of points, if known.
    """
    if not jobs:
        return []
    # a pass over few points is quicker than the start of a task, so there are no more tasks than needed
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-(points.count() if count is None else count) // TASK))
    rows = F.col(weight).cast("double") if weight else F.lit(1.0)
    pts = points.select(F.col(features).cast("array<double>").alias("x"), rows.alias("weight")).repartition(tasks).persist()
    fits = _first_centres(pts, jobs, tasks)
    names = list(range(len(fits)))  # of the fit that each job has now
    moving = set(names)
    for _ in range(MAX_PASSES):
        known: dict[bytes, int] = {}
        same = {i: known.setdefault(np.unique(fits[i].round(9) + 0.0, axis=0).tobytes(), i) for i in sorted(set(names), key=lambda i: (i in moving, i))}
        names = [same[i] for i in names]
        now = sorted(moving & set(names))
        if not now:
            break
        for i, (centres, still) in zip(now, _pass(pts, [fits[i] for i in now], tasks), strict=True):
            fits[i] = centres
            if still:
                moving.discard(i)
    left = sorted(set(names))
    found = np.split(_total(pts, _costs, [fits[i] for i in left]), np.cumsum([len(fits[i]) + 1 for i in left])[:-1])
    pts.unpersist()
    done = {i: Fit(fits[i], Summary(float(cost), sizes.tolist())) for i, (cost, *_), sizes in zip(left, found, [f[1:] for f in found], strict=True)}
    return [done[i] for i in names]
