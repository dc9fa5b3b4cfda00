"""Column profiles and descriptive statistics.

Per-column statistics are computed on a long form ``(column_name, value)``
so one aggregation serves any number of columns; results have one row per
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import (
    as_double,
    col,
    field_type,
    is_floating_type,
    is_missing,
    is_numeric_type,
    numeric_columns,
    string_columns,
)

QUARTILES = [0.25, 0.5, 0.75]


def melt_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(column_name, ord, value)``: each column as double, NaN as NULL.
    Nulls are kept so that columns without values still appear."""
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"), as_double(df, c).alias("value"))
             for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*items)))


def melt_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(column_name, ord, value)`` of text columns (NULLs kept)."""
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"), col(c).cast("string").alias("value"))
             for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*items)))


def sample_skewness(n: Column, g1: Column, constant: Column) -> Column:
    """Bias-adjusted skewness G1 from the population skewness g1; NULL below 3 values."""
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def sample_kurtosis(n: Column, g2: Column, constant: Column) -> Column:
    """Bias-adjusted excess kurtosis G2 from the population excess kurtosis g2; NULL below 4 values."""
    n = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise((n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3)))
    )


def describe(df: DataFrame, columns: list[str] | None = None, quantiles: str = "ranked") -> DataFrame:
    """Moments, quartiles, 95% confidence interval and IQR outliers per column.

    One aggregation gives the moments; the fences (one row per column, so the
    broadcast is bounded by the schema) are joined back to count values
    strictly outside them. ``quantiles`` picks how quartiles are found:
    ``"ranked"`` (exact, from range-blocked ranks; no task holds a whole
    column), ``"exact"`` (Spark's ``percentile``: exact, faster on small
    inputs, but one buffer of a column's distinct values) or ``"approx"``
    (a quantile sketch).
    """
    from tablelens.operators.ordering import rank_quantiles

    columns = columns if columns is not None else numeric_columns(df)
    long = melt_numeric(df, columns)
    if quantiles == "approx":
        pct = F.percentile_approx("value", QUARTILES, 10000)
    elif quantiles == "exact":
        pct = F.percentile("value", QUARTILES)
    else:
        pct = F.lit(None).cast("array<double>")
    stats = long.groupBy("column_name", "ord").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        pct.alias("_q"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    if quantiles == "ranked":
        ranks = rank_quantiles(long, ["column_name"], "value", QUARTILES)
        stats = stats.drop("_q").join(ranks.withColumnRenamed("q", "_q"), "column_name", "left")
    return _described(stats, long.withColumn("n", F.lit(1)))


def value_counts_by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, ord, value, n``: what ``describe_counts`` needs to know of a table.
    Counts of several tables add up to those of all their rows."""
    return melt_numeric(df, columns).groupBy("column_name", "ord", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_counts(counts: DataFrame) -> DataFrame:
    """The result of ``describe`` from counted values, quartiles exact."""
    from tablelens.operators.ordering import rank_quantiles

    counts = counts.groupBy("column_name", "ord", "value").agg(F.sum("n").alias("n"))
    n = F.when(F.col("value").isNotNull(), F.col("n"))
    basic = counts.groupBy("column_name", "ord").agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("count"), F.try_divide(F.sum(n * F.col("value")), F.sum(n)).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    off = F.col("value") - F.col("mean")
    moments = counts.join(F.broadcast(basic.select("column_name", "mean")), "column_name").groupBy("column_name").agg(
        *[F.sum(n * off**k).alias(f"_m{k}") for k in (2, 3, 4)]  # one row per column is broadcast
    )
    size, m2 = F.col("count"), F.col("_m2")
    stats = basic.join(moments, "column_name").join(rank_quantiles(counts, ["column_name"], "value", QUARTILES, "n").withColumnRenamed("q", "_q"), "column_name", "left")
    stats = stats.withColumns({
        "std": F.when((size > 1) & (F.col("min") == F.col("max")), 0.0).otherwise(F.sqrt(F.try_divide(m2, size - 1))),
        "_g1": F.try_divide(F.sqrt(size.cast("double")) * F.col("_m3"), m2**1.5),
        "_g2": F.try_divide(size * F.col("_m4"), m2 * m2) - 3,
    })
    return _described(stats, counts)


def _described(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Intervals and outliers from each column's moments and quartiles (``_q``); ``counts`` holds the values, each ``n`` times."""
    constant = F.col("min") == F.col("max")
    q1, med, q3 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double"), F.col("_q")[2].cast("double")
    stats = stats.select(
        "column_name", "ord", "count", "mean", "std", "min",
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), "max",
        sample_skewness(F.col("count"), F.col("_g1"), constant).alias("skewness"),
        sample_kurtosis(F.col("count"), F.col("_g2"), constant).alias("kurtosis"),
    )
    stats = (
        stats.withColumn("std_error", F.col("std") / F.sqrt(F.col("count").cast("double")))
        .withColumn("ci_low", F.col("mean") - 1.96 * F.col("std_error"))
        .withColumn("ci_high", F.col("mean") + 1.96 * F.col("std_error"))
        .withColumn("iqr_low", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
        .withColumn("iqr_high", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    )
    fences = stats.select("column_name", "iqr_low", "iqr_high")
    outside = F.when((F.col("value") < F.col("iqr_low")) | (F.col("value") > F.col("iqr_high")), F.col("n"))
    outliers = (
        counts.join(F.broadcast(fences), "column_name")
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum(outside), F.lit(0)).alias("outlier_count"),
            F.try_divide(F.sum(outside * F.col("value")), F.sum(outside)).alias("outlier_mean"),
        )
    )
    out = stats.join(outliers, "column_name").withColumn(
        "outlier_percent",
        F.when(F.col("count") > 0, 100.0 * F.col("outlier_count") / F.col("count")),
    )
    return out.orderBy("ord")


DESCRIBE_COLUMNS = [
    "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max", "skewness", "kurtosis",
    "std_error", "ci_low", "ci_high", "iqr_low", "iqr_high", "outlier_count", "outlier_percent",
]


def column_profile(df: DataFrame) -> DataFrame:
    """Type, null count and share, exact distinct count; min, max, mean for numbers and booleans."""
    rows = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        dt = field_type(df, c)
        value = col(c)
        if is_floating_type(dt):
            value = F.nanvl(value, F.lit(None).cast(dt))
        aggs.append(F.count_if(is_missing(df, c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(value).alias(f"_d{i}"))
        if is_numeric_type(dt) or isinstance(dt, T.BooleanType):
            d = as_double(df, c)
            aggs += [F.min(d).alias(f"_lo{i}"), F.max(d).alias(f"_hi{i}"), F.avg(d).alias(f"_m{i}")]
            rows.append((c, dt.simpleString().lower(), i, True))
        else:
            rows.append((c, dt.simpleString().lower(), i, False))
    wide = df.agg(*aggs)
    items = []
    for c, tname, i, numeric in rows:
        none = F.lit(None).cast("double")
        items.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(tname).alias("data_type"),
            F.col(f"_n{i}").alias("null_count"),
            F.when(F.col("_rows") > 0, 100.0 * F.col(f"_n{i}") / F.col("_rows")).alias("null_percent"),
            F.col(f"_d{i}").alias("distinct_count"),
            (F.col(f"_lo{i}") if numeric else none).alias("min"),
            (F.col(f"_hi{i}") if numeric else none).alias("max"),
            (F.col(f"_m{i}") if numeric else none).alias("mean"),
        ))
    return wide.select(F.inline(F.array(*items)))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Row and column counts by kind and an in-memory size estimate in bytes.

    The estimate sums each fixed-width column's type size per row and the
    UTF-8 length of text values, plus a 16-byte header per row.
    """
    fields = df.schema.fields
    numeric = sum(1 for f in fields if is_numeric_type(f.dataType))
    categorical = sum(1 for f in fields if isinstance(f.dataType, T.StringType))
    fixed = sum(_width(f.dataType) for f in fields if not isinstance(f.dataType, (T.StringType, T.BinaryType)))
    var = [F.coalesce(F.octet_length(col(f.name)), F.lit(0)) for f in fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    var_sum = F.sum(sum(var[1:], var[0])) if var else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(fields)).alias("columns"),
        F.lit(numeric).alias("numeric_columns"),
        F.lit(categorical).alias("categorical_columns"),
        (F.count(F.lit(1)) * (fixed + 16) + F.coalesce(var_sum, F.lit(0))).cast("long").alias("memory_bytes"),
    )


def _width(dt: T.DataType) -> int:
    """Bytes per value of a fixed-width type."""
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL, NaN equals NaN) and the surplus.
    Copies collapse in the map-side partial aggregation before any shuffle."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, ord, value, count)`` for every distinct non-null text value."""
    return (
        melt_text(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "ord", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    columns = columns if columns is not None else string_columns(df)
    freq = value_frequencies(df, columns)
    per = freq.groupBy("column_name").agg(
        F.sum("count").cast("long").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct((-F.col("count")).alias("n"), F.col("value").alias("v")),
                 F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))).alias("_top"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, ord int")
    return (
        names.join(per, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
            F.col("_top.v").alias("top"),
            (-F.col("_top.n")).cast("long").alias("freq"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


def top_values(df: DataFrame, columns: list[str] | None = None, k: int = 5) -> DataFrame:
    """Per text column the k most frequent values (ties by value) and the distinct count.
    The rank filter becomes a per-partition group limit before the shuffle."""
    from pyspark.sql import Window

    columns = columns if columns is not None else string_columns(df)
    freq = value_frequencies(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    distinct = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    top = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(distinct, "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("count").cast("long").alias("count"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value of one column."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.select("value", "count", (F.col("count") / F.lit(total if total else None).cast("double")).alias("share"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed), empty bins kept.

    A constant column spans min-0.5 .. max+0.5. Bin edges are lo + i*w and
    membership is checked against those edges, so values on an edge always
    fall in the upper bin.
    """
    x = as_double(df, column)
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.when(i > bins, F.lit(hi)).otherwise(F.lit(lo) + (i - 1) * F.lit(w))

    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    b = values.withColumn("b", guess)
    b = b.withColumn("b", F.when((F.col("b") > 1) & (F.col("x") < edge(F.col("b"))), F.col("b") - 1).otherwise(F.col("b")))
    b = b.withColumn("b", F.when((F.col("b") < bins) & (F.col("x") >= edge(F.col("b") + 1)), F.col("b") + 1).otherwise(F.col("b")))
    counts = b.groupBy(F.col("b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


LEVELS_PER_LIST = 1000  #: levels of one column that are put next to a level of the other at once


def level_grid(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts of every (a, b) level pair present in rows where both are non-null,
    including pairs that never occur together (count 0).

    The grid is the output itself (|A| x |B| rows). The levels of ``b`` are gathered
    in lists of bounded length, and each level of ``a`` meets every list.
    """
    both = df.where(col(a).isNotNull() & col(b).isNotNull()).select(col(a).alias("a"), col(b).alias("b"))
    counts = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    levels = counts.select("b").distinct()
    lists = -(-levels.count() // LEVELS_PER_LIST)
    gathered = levels.groupBy(F.pmod(F.xxhash64("b"), F.lit(max(lists, 1))).alias("list")).agg(F.collect_list("b").alias("levels"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(lists - 1, 0)).cast("long")))
    grid = counts.select("a").distinct().select("a", every.alias("list")).join(gathered, "list").select("a", F.explode("levels").alias("b"))
    return grid.join(counts, ["a", "b"], "left").select(
        F.col("a").alias(a), F.col("b").alias(b), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def group_aggregate(df: DataFrame, group_by: list[str], agg_functions: dict, order_by: str | None = None) -> DataFrame:
    """Group by keys (rows with a NULL key are dropped) and apply named functions.

    ``agg_functions`` maps a column to a function name or a list of names;
    outputs are named ``<column>_<function>``. Supported: sum, prod, mean,
    median, min, max, count, size, nunique, std, var, sem, skew, first, last,
    any, all. NaN counts as missing.
    """
    if not group_by or not agg_functions:
        return df
    base = df.where(F.lit(True))
    for k in group_by:
        base = base.where(col(k).isNotNull())
    order = col(order_by) if order_by else None
    exprs = []
    for c, fns in agg_functions.items():
        for fn in [fns] if isinstance(fns, str) else list(fns):
            exprs.append(_named_agg(df, c, fn, order).alias(f"{c}_{fn}"))
    return base.groupBy(*[col(k) for k in group_by]).agg(*exprs)


def _named_agg(df: DataFrame, c: str, fn: str, order: Column | None) -> Column:
    dt = field_type(df, c)
    v = col(c)
    if is_floating_type(dt):
        v = F.nanvl(v, F.lit(None).cast(dt))
    n = F.count(v).cast("double")
    if fn == "sum":
        return F.coalesce(F.sum(v), F.lit(0).cast(T.DoubleType() if is_floating_type(dt) else dt))
    if fn == "prod":
        return F.coalesce(F.product(v), F.lit(1.0))
    if fn == "mean":
        return F.avg(v)
    if fn == "median":
        return F.median(v)
    if fn == "min":
        return F.min(v)
    if fn == "max":
        return F.max(v)
    if fn == "count":
        return F.count(v)
    if fn == "size":
        return F.count(F.lit(1))
    if fn == "nunique":
        return F.count_distinct(v)
    if fn == "std":
        return F.stddev_samp(v)
    if fn == "var":
        return F.var_samp(v)
    if fn == "sem":
        return F.stddev_samp(v) / F.sqrt(n)
    if fn == "skew":
        return sample_skewness(F.count(v), F.skewness(v), F.min(v) == F.max(v))
    if fn in ("first", "last"):
        if order is None:
            raise ValueError(f"{fn!r} needs order_by")
        pick = F.min_by if fn == "first" else F.max_by
        return pick(v, F.when(v.isNotNull(), order))
    if fn == "any":
        return F.bool_or(v.cast("boolean"))
    if fn == "all":
        return F.bool_and(v.cast("boolean"))
    raise ValueError(f"unsupported aggregate {fn!r}")


def preview(df: DataFrame, order_by: list[str], rows: int = 10) -> DataFrame:
    """The first ``rows`` rows in the given order (nulls first, NaN after numbers)
    with the total row count; a top-k, not a full sort."""
    total = df.count()
    ordered = df.orderBy(*[col(c).asc_nulls_first() for c in order_by]).limit(rows)
    return ordered.withColumn("total_rows", F.lit(total).cast("long"))


def approx_profile(df: DataFrame, columns: list[str], relative_error: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """One pass of sketches: HyperLogLog++ distinct counts and Greenwald-Khanna quartiles."""
    long = melt_numeric(df, columns)
    q = F.percentile_approx("value", QUARTILES, accuracy)
    return (
        long.groupBy("column_name", "ord")
        .agg(
            F.count("value").alias("count"),
            F.approx_count_distinct("value", relative_error).alias("approx_distinct"),
            q.alias("_q"),
        )
        .orderBy("ord")
        .select(
            "column_name", "count", F.col("approx_distinct").cast("long").alias("approx_distinct"),
            F.col("_q")[0].alias("approx_q1"), F.col("_q")[1].alias("approx_median"), F.col("_q")[2].alias("approx_q3"),
        )
    )
