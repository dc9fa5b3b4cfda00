"""Model inputs: mean-filled, population z-scored feature vectors and a repeatable split."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.operators.cleaning import drop_missing


def fill_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Per column: mean over present values and the population sd of the
    mean-filled column (filling adds values at the mean, shrinking the variance
    by the present share). One aggregate; the result is bounded by the columns."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = as_double(df, c)
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"c{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        m, v, k, n = row[f"m{i}"], row[f"v{i}"], row[f"c{i}"], row["_n"]
        sd = (v * k / n) ** 0.5 if (v is not None and n) else 0.0
        out[c] = (m, sd)
    return out


def mean_filled(df: DataFrame, columns: list[str], stats=None) -> DataFrame:
    """Replace NULL/NaN in ``columns`` by the column mean (as double)."""
    stats = stats or fill_stats(df, columns)
    return df.select(*[
        F.coalesce(as_double(df, c), F.lit(stats[c][0]).cast("double")).alias(c) if c in stats else col(c)
        for c in df.columns
    ])


def prepare_features(df: DataFrame, columns: list[str], keep: list[str], out: str = "features", incomplete: str = "fill") -> DataFrame:
    """``keep`` columns plus ``out`` = array of mean-filled values z-scored with the
    population sd of the filled column (an sd of 0 gives 0). With ``incomplete="drop"``,
    rows that lack a value are left out instead of filled."""
    if incomplete == "drop":
        df = drop_missing(df, columns)
    stats = fill_stats(df, columns)
    scaled = []
    for c in columns:
        m, sd = stats[c]
        filled = F.coalesce(as_double(df, c), F.lit(m).cast("double"))
        scaled.append(((filled - F.lit(m)) / F.lit(sd)) if sd and sd > 0 else F.lit(0.0))
    return df.select(*[col(k) for k in keep], F.array(*scaled).alias(out))


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def split_column(id_col: str, test_size: float = 0.2, seed: int = 42):
    """'test' or 'train' from a hash of the seed and the row id only, so a row's side
    does not depend on partitioning or order and copies of a row share a side."""
    u = F.pmod(F.xxhash64(F.lit(seed), col(id_col)), F.lit(1 << 40)) / float(1 << 40)
    return F.when(u < test_size, "test").otherwise("train")
