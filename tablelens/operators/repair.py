"""Repairs of formats and implausible values, with a record of what was emptied."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, field_type, is_floating_type
from tablelens.functions.text import parse_date, unicode_trim

SEPARATORS = r"(?U)[\s()-]"  #: what people put between the digits of a phone number


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def repair(
    df: DataFrame, id_col: str, lower: Iterable[str] = (), compact: Iterable[str] = (), dates: Iterable[str] = (), ranges: Mapping[str, tuple[float, float]] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(repaired, emptied)``: the repaired rows, each once, and the dates and numbers that were lost.

    Text loses white space at both ends, and empty text becomes null. Columns in
    ``lower`` become lower case, those in ``compact`` lose SEPARATORS, and those in
    ``dates`` become dates (null if the text states none). NaN becomes null, as does
    a number outside its range in ``ranges`` (both ends belong to it). Repairing the
    result again changes nothing. ``emptied`` has ``id_col``, column_name and the
    old_value as text, for every row that lost a value.
    """
    lower, compact, dates, ranges = set(lower), set(compact), set(dates), ranges or {}
    repaired, emptied = [], []
    for name in df.columns:
        kind, value = field_type(df, name), col(name)
        old = value
        if isinstance(kind, T.StringType):
            old = value = _filled(unicode_trim(value))
            if name in lower:
                value = F.lower(value)
            if name in compact:
                value = _filled(F.regexp_replace(value, SEPARATORS, ""))
            if name in dates:
                value = F.to_date(parse_date(value))
        if is_floating_type(kind):
            value = F.nanvl(value, F.lit(None).cast(kind))
        if name in ranges:
            value = F.when(value.between(*ranges[name]), value)
        repaired.append(value.alias(name))
        if name in dates or name in ranges or is_floating_type(kind):
            lost = old.isNotNull() & value.isNull()
            emptied.append(F.when(lost, F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"))))
    losses = F.array_compact(F.array(*emptied).cast("array<struct<column_name:string,old_value:string>>"))
    return df.select(*repaired).distinct(), df.select(col(id_col), F.inline(losses))
