"""Type helpers and null handling.

Missing numbers are SQL NULL or floating-point NaN in the inputs; every
statistic here treats both as missing, so NaN is turned into NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer and floating-point types; booleans are not numeric."""
    return isinstance(dt, INTEGER_TYPES + FRACTIONAL_TYPES)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL; booleans map to 0/1."""
    dt = field_type(df, name)
    c = F.col(quote(name))
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double")
    c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(quote(name))
    if is_floating_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def null_nan(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns listed (default all)."""
    names = names if names is not None else df.columns
    targets = {n for n in names if is_floating_type(field_type(df, n))}
    return df.select(
        *[
            F.nanvl(col(c), F.lit(None).cast(field_type(df, c))).alias(c) if c in targets else col(c)
            for c in df.columns
        ]
    )
