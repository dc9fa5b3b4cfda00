"""Cleaning steps: selection, filtering, missing values, duplicates, scaling, encoding.

Fitted steps (fill with mean, min-max, z-score, encodings) first compute a
small, bounded summary of the input (one value per column, or a vocabulary
of checked size) and then apply it as literals, so a chain of steps stays
one linear plan instead of re-reading its input at every step.
"""

from __future__ import annotations

from functools import reduce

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
from tablelens.operators.ordering import dense_codes

MAX_LEVELS = 10000


def select_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the listed columns (those present) in the given order; an empty list keeps all."""
    present = [c for c in (columns or []) if c in df.columns]
    return df.select(*[col(c) for c in present]) if columns else df


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep integer/floating columns (``numeric``) or text columns (``categorical``)."""
    names = numeric_columns(df) if kind == "numeric" else string_columns(df)
    return df.select(*[col(c) for c in names])


def filter_rows(df: DataFrame, condition: str | Column | None = None) -> DataFrame:
    """Keep rows where the predicate (a Column or Spark SQL text) is true; empty keeps all."""
    if condition is None or (isinstance(condition, str) and not condition.strip()):
        return df
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column (default: all columns)."""
    columns = [c for c in (columns or df.columns) if c in df.columns]
    if not columns:
        return df
    keep = reduce(lambda a, b: a & b, [~is_missing(df, c) for c in columns])
    return df.where(keep)


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of each column over non-null, non-NaN values (one small aggregate)."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(as_double(df, c)).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    return {c: row[i] for i, c in enumerate(columns)}


def fill_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL/NaN in numeric columns by the column mean; other columns are skipped.
    Filled columns become double; a column without values stays NULL."""
    targets = [c for c in (columns or df.columns) if c in df.columns and is_numeric_type(field_type(df, c))]
    means = column_means(df, targets)
    return df.select(*[
        F.coalesce(as_double(df, c), F.lit(means[c]).cast("double")).alias(c) if c in means else col(c)
        for c in df.columns
    ])


def fill_value(df: DataFrame, value, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) in the listed columns by a constant. An integer column
    filled with a fractional value becomes double; text columns take the text."""
    targets = set(columns or df.columns)
    out = []
    for c in df.columns:
        if c not in targets:
            out.append(col(c))
            continue
        dt = field_type(df, c)
        if isinstance(dt, T.StringType):
            out.append(F.coalesce(col(c), F.lit(str(value))).alias(c))
        elif is_numeric_type(dt):
            if isinstance(value, float) and not float(value).is_integer() and not is_floating_type(dt):
                dt = T.DoubleType()
            v = col(c).cast(dt)
            if is_floating_type(dt):
                v = F.nanvl(v, F.lit(None).cast(dt))
            out.append(F.coalesce(v, F.lit(value).cast(dt)).alias(c))
        elif isinstance(dt, T.BooleanType) and isinstance(value, bool):
            out.append(F.coalesce(col(c), F.lit(value)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def remove_duplicates(df: DataFrame, subset: list[str] | None = None, order_by: str | None = None) -> DataFrame:
    """One row per distinct row (NULL equals NULL, NaN equals NaN), or per distinct
    ``subset`` key keeping the first row by ``order_by`` (else the smallest row).

    The keyed form is an aggregate, so map-side partial aggregation already
    collapses a key that holds a large share of the rows.
    """
    subset = [c for c in (subset or []) if c in df.columns]
    if not subset:
        return df.distinct()
    rest = [c for c in df.columns]
    row = F.struct(*[col(c) for c in rest])
    pick = F.min_by(row, col(order_by)) if order_by else F.min(row)
    return df.groupBy(*[col(c) for c in subset]).agg(pick.alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in df.columns]
    )


def normalize(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min-max scale to [0, 1]; a constant column is unchanged; NULL/NaN become NULL."""
    targets = [c for c in (columns or numeric_columns(df)) if c in df.columns and is_numeric_type(field_type(df, c))]
    if not targets:
        return df
    row = df.agg(*[x for i, c in enumerate(targets) for x in (F.min(as_double(df, c)).alias(f"lo{i}"), F.max(as_double(df, c)).alias(f"hi{i}"))]).first()
    out = []
    for c in df.columns:
        if c in targets:
            i = targets.index(c)
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            x = as_double(df, c)
            out.append((x if lo is None or lo == hi else (x - lo) / (hi - lo)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def standardize(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """z-score with the sample standard deviation; a constant column stays unchanged."""
    targets = [c for c in (columns or numeric_columns(df)) if c in df.columns and is_numeric_type(field_type(df, c))]
    if not targets:
        return df
    x = {c: as_double(df, c) for c in targets}
    # rounding can give a constant column a tiny deviation, so its extremes decide
    row = df.agg(*[a for i, c in enumerate(targets) for a in (
        F.avg(x[c]).alias(f"m{i}"), F.when(F.min(x[c]) < F.max(x[c]), F.stddev_samp(x[c])).alias(f"s{i}"))]).first()
    out = []
    for c in df.columns:
        if c in targets:
            i = targets.index(c)
            m, s = row[f"m{i}"], row[f"s{i}"]
            out.append((x[c] if s is None or s == 0 else (x[c] - m) / s).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def vocabulary(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-null values of a column, refusing more than ``max_levels``."""
    values = [r[0] for r in df.where(col(column).isNotNull()).select(col(column)).distinct().limit(max_levels + 1).collect()]
    if len(values) > max_levels:
        raise ValueError(f"column {column!r} has more than {max_levels} distinct values")
    return sorted(values)


def one_hot_encode(df: DataFrame, columns: list[str], max_levels: int = MAX_LEVELS) -> DataFrame:
    """Replace each listed column by boolean columns ``<column>_<value>``, one per
    distinct non-null value in ascending order, appended after the other columns.
    NULL gives false everywhere. Spark resolves names without regard to case, so
    a name equal to an earlier one up to case gets a numeric suffix."""
    out = df
    for c in [c for c in columns if c in df.columns]:
        levels = vocabulary(out, c, max_levels)
        dt = field_type(out, c)
        keep = [col(x) for x in out.columns if x != c]
        taken = {x.lower() for x in out.columns if x != c}
        flags = []
        for v in levels:
            name, k = f"{c}_{v}", 2
            while name.lower() in taken:
                name, k = f"{c}_{v}_{k}", k + 1
            taken.add(name.lower())
            flags.append(F.coalesce(col(c) == F.lit(v).cast(dt), F.lit(False)).alias(name))
        out = out.select(*keep, *flags)
    return out


def label_encode(df: DataFrame, column: str, missing_text: str = "nan") -> DataFrame:
    """Replace a column by integer codes 0..k-1 of its distinct texts in code-point
    order; NULL is first replaced by ``missing_text``. Codes come from a
    range-partitioned numbering of the distinct values, joined back."""
    text = F.coalesce(col(column).cast("string"), F.lit(missing_text))
    keyed = df.withColumn("_label", text)
    codes = dense_codes(keyed, "_label", out="_code")
    joined = keyed.join(codes, "_label")
    return joined.select(*[F.col("_code").cast("int").alias(c) if c == column else col(c) for c in df.columns])


def concat(frames: list[DataFrame]) -> DataFrame:
    """Union all by column name; columns missing from an input are NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
