"""Order-dependent building blocks that scale past one task.

An unpartitioned window (``Window.orderBy(...)`` without ``partitionBy``)
sorts the whole input in a single task. The helpers here instead cut the
rows into value ranges (boundaries from a quantile sketch, fixed once),
number or sum them inside each range, and add the totals of the earlier
ranges, so every step runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _blocks(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


_SKETCHABLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)


# Above this many key groups one set of boundaries serves every group.
MAX_KEYED_BOUNDARIES = 1000


def block_boundaries(df: DataFrame, keys: list[str], column: str, blocks: int) -> dict:
    """Upper block boundaries of ``column`` per key group, computed once on the
    driver (at most ``blocks`` values per key), so every later use of them
    assigns rows to the same blocks. With many key groups, boundaries over all
    rows are shared by the groups (key ``()``): blocks stay ordered by value
    within every group, only less even."""
    dt = df.schema[column].dataType
    if blocks <= 1:
        return {}
    if isinstance(dt, _SKETCHABLE):
        probs = [i / blocks for i in range(1, blocks)]
        sketch = df.groupBy(*keys).agg(F.percentile_approx(column, probs, 1000).alias("_b"))
        rows = sketch.limit(MAX_KEYED_BOUNDARIES + 1).collect()
        if keys and len(rows) > MAX_KEYED_BOUNDARIES:
            return block_boundaries(df, [], column, blocks)
        return {tuple(r[k] for k in keys): sorted(set(v for v in (r["_b"] or []) if v is not None)) for r in rows}
    if keys and df.select(*keys).distinct().limit(MAX_KEYED_BOUNDARIES + 1).count() > MAX_KEYED_BOUNDARIES:
        return block_boundaries(df, [], column, blocks)
    total = df.count()
    if total == 0:
        return {}
    frac = min(1.0, 64.0 * blocks / total)
    # in Spark's order, which is also defined for missing values inside structs
    sample = df.select(*keys, column).sample(False, frac, seed=17).orderBy(column).collect()
    groups: dict = {}
    for r in sample:
        if r[column] is not None:
            groups.setdefault(tuple(r[k] for k in keys), []).append(r[column])
    out = {}
    for k, vals in groups.items():
        out[k] = list(dict.fromkeys(vals[(i * len(vals)) // blocks] for i in range(1, blocks)))
    return out


def _literal(v) -> Column:
    """A literal column for a collected value, structs included."""
    from pyspark.sql import Row

    if isinstance(v, Row):
        return F.struct(*[_literal(v[f]).alias(f) for f in v.__fields__])
    return F.lit(v)


def _block_of(df: DataFrame, keys: list[str], column: str, bounds: dict) -> Column:
    dt = df.schema[column].dataType
    arr_type = T.ArrayType(dt)

    def lit_array(values) -> Column:
        return F.array(*[_literal(v) for v in values]).cast(arr_type) if values else F.array().cast(arr_type)

    if not bounds:
        return F.lit(0)
    if not keys or () in bounds:
        arr = lit_array(bounds.get((), []))
    else:
        key = F.struct(*[F.col(k) for k in keys])
        pairs = []
        for k, values in bounds.items():
            key_type = T.StructType([df.schema[name] for name in keys])
            pairs += [F.struct(*[_literal(v).alias(name) for v, name in zip(k, keys)]).cast(key_type), lit_array(values)]
        lookup = F.create_map(*pairs)
        arr = F.coalesce(F.try_element_at(lookup, key), lit_array([]))
    return F.size(F.filter(arr, lambda b: b <= F.col(column)))


def prefix_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    weight: Column | str,
    out: str = "before",
    blocks: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the rows of the same ``keys`` that sort
    strictly before this row by ``order`` (rows should be unique in keys+order).

    Rows are cut into blocks by boundaries over all order columns (fixed on
    the driver, so both uses agree; one value on many rows doesn't hold a block together); block totals (at most one row per key and
    block) give each block's offset, and a window inside each block adds the
    running sum. ``keys`` should have few groups; each group needs its own
    boundaries.
    """
    blocks = blocks or _blocks(df)
    w = F.col(weight) if isinstance(weight, str) else weight
    ranged = df.withColumn("_w", w).withColumn("_by", F.col(order[0]) if len(order) == 1 else F.struct(*order))
    ranged = ranged.withColumn("_blk", _block_of(ranged, keys, "_by", block_boundaries(ranged, keys, "_by", blocks))).drop("_by")
    totals = ranged.groupBy(*keys, "_blk").agg(F.sum("_w").alias("_blk_total"))
    by_key = Window.partitionBy(*keys).orderBy("_blk") if keys else Window.orderBy("_blk")
    offsets = totals.select(
        *keys,
        "_blk",
        F.coalesce(
            F.sum("_blk_total").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_blk_offset"),
    )
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    detail = ranged.withColumn("_in_blk", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    joined = detail.join(offsets, [*keys, "_blk"])
    return joined.withColumn(out, F.col("_blk_offset") + F.col("_in_blk")).drop(
        "_w", "_blk", "_blk_offset", "_in_blk"
    )


def average_ranks(df: DataFrame, keys: list[str], value: str, out: str = "rank") -> DataFrame:
    """Average rank (1-based, ties share the mean rank) of ``value`` within ``keys``.

    Distinct values are counted first, so a value repeated on many rows is one
    row in the prefix sum; the ranks are joined back to the rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sum(counts, keys, [value], "_c", out="_below")
    ranked = ranked.select(*keys, value, (F.col("_below") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranked, [*keys, value])


# Positions per block when expanding counts into consecutive positions.
POSITION_BLOCK = 4096


def expand_positions(counts: DataFrame, start: str, count: str, out: str = "pos") -> DataFrame:
    """One row per position start+1 .. start+count, expanded in blocks so a value
    with a huge count is spread over many rows before the second expansion."""
    blk = POSITION_BLOCK
    lo = F.col(start) + 1
    hi = F.col(start) + F.col(count)
    blocks = counts.withColumn("_blk", F.explode(F.sequence(F.floor(lo / blk), F.floor(hi / blk))))
    blocks = blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism)
    first = F.greatest(lo, F.col("_blk") * blk)
    last = F.least(hi, F.col("_blk") * blk + blk - 1)
    return blocks.withColumn(out, F.explode(F.sequence(first.cast("long"), last.cast("long")))).drop("_blk")


def row_positions(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Number rows 0..n-1 by ``order`` without sorting everything in one task.

    When the rows carry only the order columns, rows tied on all of them are
    interchangeable: their count is expanded into consecutive positions in
    blocks, so even a very large group of copies is spread over many tasks.
    Otherwise ties are numbered by a window over the tie group.
    """
    counted = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_c"))
    offsets = prefix_sum(counted, [], list(order), "_c", out="_start")
    if set(df.columns) <= set(order):
        expanded = expand_positions(offsets, "_start", "_c", out="_p")
        return expanded.select(*df.columns, (F.col("_p") - 1).alias(out))
    tie = Window.partitionBy(*order).orderBy(*order)
    # Rows equal on every order column are interchangeable: number them inside
    # their tie group (the group is one key of this window, hence one task).
    numbered = df.withColumn("_tie", F.row_number().over(tie) - 1)
    return numbered.join(offsets.drop("_c"), order).select(
        *df.columns, (F.col("_start") + F.col("_tie")).alias(out)
    )


def dense_codes(values: DataFrame, value: str, out: str = "code") -> DataFrame:
    """Number the distinct values 0..k-1 in ascending order (code-point order for text)."""
    distinct = values.select(value).distinct().withColumn("_one", F.lit(1))
    coded = prefix_sum(distinct, [], [value], "_one", out=out)
    return coded.select(value, F.col(out).cast("long").alias(out))


def rank_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float], count: str | None = None) -> DataFrame:
    """Exact quantiles per key by linear interpolation at rank p*(n-1), without
    holding a key's values in one buffer.

    Distinct values are counted and ranked by range-blocked prefix sums; the
    wanted ranks (two per probability and key) are matched to the value whose
    rank interval holds them. Returns ``keys`` plus an array ``q`` of the quantiles in ``probs`` order (NULL without values).
    ``count`` names a column with the number of times a row counts.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.sum(count) if count else F.count(F.lit(1))).alias("_c"))
    ranked = prefix_sum(counts, keys, [value], "_c", out="_below")
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    wanted = sizes.select(
        *keys, "_n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("_q"),
    ).select(*keys, F.col("_q.i").alias("_i"), (F.col("_q.p") * (F.col("_n") - 1)).alias("_pos"))
    wanted = wanted.select(
        *keys, "_i", "_pos",
        F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_r"),
    ).distinct()
    # At most 2 x probs rows per key: few without keys; otherwise Spark looks at their size.
    hit = ranked.join(wanted if keys else F.broadcast(wanted), keys).where(
        (F.col("_r") >= F.col("_below")) & (F.col("_r") < F.col("_below") + F.col("_c"))
    )
    per_prob = hit.groupBy(*keys, "_i", "_pos").agg(
        F.max_by(value, F.col("_r")).alias("_hi"), F.min_by(value, F.col("_r")).alias("_lo")
    )
    q = per_prob.select(
        *keys, "_i", (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))).alias("_v")
    )
    gathered = q.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_i", "_v"))).alias("_l"))
    out = gathered.select(*keys, F.transform("_l", lambda x: x["_v"]).alias("q"))
    return values.select(*keys).distinct().join(out, keys, "left")
