"""Near-duplicate vectors through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codewords, one
per half, is a cell of a product grid. Every vector is stored in the cell of its
nearest codewords and looks for partners in every cell that can hold a vector
within the wanted distance, so no partner is missed.
Cosines of the vectors met there are computed in full, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.graph import connected_components
from tablelens.session import new_output_dir

SAMPLE = 10_000  #: vectors used for the codebooks, at most (in expectation)
CELL = 300  #: vectors of one label a cell should hold on average
CODEWORDS = 64  #: codewords of each half, at most
BLOCK = 4096  #: stored or searching vectors of a cell compared at once


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows of x, from centres spread over them."""
    rng = np.random.default_rng(11)
    centres = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        near = _squares(x, centres).argmin(1)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(n > 0, total / np.maximum(n, 1), centres)
    return np.unique(centres, axis=0)


def _squares(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ c.T + (c**2).sum(1), 0)


def _borders(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword, and the squared distance to the border with every other one's cell."""
    d = _squares(x, c)
    near = d.argmin(1)
    apart = np.sqrt(_squares(c, c))[near]
    gap = (d - d[np.arange(len(x)), near][:, None]) / np.maximum(2 * apart, 1e-12)
    gap[np.arange(len(x)), near] = 0
    return near, gap**2


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision of a column of equally long lists."""
    x = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _visits(books: dict[int, list[np.ndarray]], radius: float):
    """Each vector once in its own cell (stored) and once in each cell it searches."""

    def run(batches):
        for batch in batches:
            size = pc.list_value_length(batch.column("embedding")).to_numpy()
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                for part in np.array_split(rows, -(-len(rows) // 2000)):
                    some = batch.take(pa.array(part))
                    x = _units(some.column("embedding"))
                    (a, da), (b, db) = (_borders(h, c) for h, c in zip(np.split(x, [width // 2], 1), books[int(width)], strict=True))
                    grid = da[:, :, None] + db[:, None, :] <= radius**2 + 1e-9  # the rest is for rounding
                    who, i, j = np.nonzero(grid)
                    n = len(part)
                    at = np.concatenate([np.arange(n), who])
                    cell = np.concatenate([a * db.shape[1] + b, i * db.shape[1] + j])
                    stored = np.arange(len(at)) < n
                    out = some.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [out.column("label"), pa.array(cell * 65536 + width), pa.array(stored), *(out.column(c) for c in ("node", "copies", "embedding"))],
                        ["label", "cell", "stored", "node", "copies", "embedding"],
                    )

    return run


def _links(threshold: float):
    """Partners of each searching vector among the stored ones, and links that connect all of them."""

    def run(table: pa.Table) -> pa.Table:
        stored = table["stored"].to_numpy()
        table = table.combine_chunks()
        x = _units(table["embedding"].chunk(0) if table["embedding"].num_chunks else table["embedding"])
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        home, seek = np.flatnonzero(stored), np.flatnonzero(~stored)
        names, slot = np.unique(node, return_inverse=True)
        root = np.arange(len(names))
        count = np.zeros(len(seek), np.int64)
        a, b = [], []
        for part in np.array_split(np.arange(len(seek)), -(-max(len(seek), 1) // 512)):
            near = (x[seek[part]] @ x[home].T >= threshold) & (node[seek[part]][:, None] != node[home])
            count[part] = near @ copies[home]
            for i in np.flatnonzero(near.any(1)):
                me = slot[seek[part[i]]]
                for r in np.setdiff1d(root[slot[home[near[i]]]], root[me]):
                    other = slot[home[near[i]]]
                    a.append(names[me])
                    b.append(names[other[root[other] == r][0]])
                    root[root == r] = root[me]
        none = pa.nulls(len(a), pa.int64())
        some = np.flatnonzero(count)
        return pa.table({
            "a": pa.concat_arrays([pa.array(np.array(a, np.int64)), pa.array(node[seek[some]])]),
            "b": pa.concat_arrays([pa.array(np.array(b, np.int64)), pa.nulls(len(some), pa.int64())]),
            "partners": pa.concat_arrays([none, pa.array(count[some])]),
        })

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of the same label are linked when their cosine is at least
    ``threshold``; n_links counts the ids linked directly, component_id is the
    smallest id reachable over links. Vectors that are null or zero or hold null
    or non-finite values, and rows without label or id, are linked with nothing.
    Equal vectors are compared once. Vectors of different lengths never meet.
    Rows that repeat an id are one vertex with the links of all of them.

    The codebooks come from at most about SAMPLE vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.col(label_col).alias("label"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & good)
    path = new_output_dir(spark, "vector-groups")
    usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")).write.parquet(path)
    groups = spark.read.parquet(path)
    sizes = groups.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("label").alias("labels")).collect()
    books = {}
    for r in sizes:
        some = groups.where(F.size("embedding") == r.width).where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / r.n)) + 1)
        x = _units(pa.array(some.select("embedding").limit(2 * SAMPLE).toPandas()["embedding"].tolist() or [[1.0] * r.width]))
        k = int(np.clip(np.ceil(np.sqrt(r.n / max(r.labels, 1) / CELL)), 1, CODEWORDS))
        books[r.width] = [codebook(h, k) for h in np.split(x, [r.width // 2], 1)]
    visits = groups.mapInArrow(_visits(books, float(np.sqrt(2 - 2 * threshold))), f"label {dict(groups.dtypes)['label']}, cell long, stored boolean, node long, copies long, embedding array<double>")
    sizes = visits.groupBy("label", "cell").agg(*(F.ceil(F.count_if(F.col("stored") == s) / BLOCK).cast("int").alias(n) for s, n in ((True, "homes"), (False, "seekers"))))
    one = F.pmod(F.xxhash64("node"), F.when(F.col("stored"), F.col("homes")).otherwise(F.col("seekers"))).cast("int")
    placed = visits.join(sizes, ["label", "cell"]).where("homes > 0 and seekers > 0").withColumn("own", one)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("stored"), F.col("seekers")).otherwise(F.col("homes")) - 1)))
    placed = placed.withColumn("block", F.when(F.col("stored"), F.struct(F.col("own").alias("h"), F.col("other").alias("s"))).otherwise(F.struct(F.col("other").alias("h"), F.col("own").alias("s"))))
    found = placed.select("label", "cell", "block", "stored", "node", "copies", "embedding").groupBy("label", "cell", "block").applyInArrow(_links(threshold), "a long, b long, partners long")
    found = found.checkpoint()
    partners = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    own = usable.join(groups, ["label", "embedding"]).select("vec_id", "node", "copies").distinct()
    # an id that repeats ties its vectors' groups together; copies of a vector hang on the group's smallest id
    links = found.where("b is not null").select("a", "b").union(own.select("vec_id", "node"))
    label = connected_components(own.select(F.col("vec_id").alias("v")).distinct(), links).toDF("vec_id", "component")
    count = own.join(partners, "node", "left").groupBy("vec_id").agg(F.sum(F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id").join(count, "vec_id", "left").join(label, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
