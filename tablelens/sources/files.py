"""Reading uploaded data files: CSV with a header and JSON documents.

Text is read as strings first; missing-value tokens become NULL, and each
column's type is then chosen from one aggregate over all of its values
(integer, floating, boolean, else text). Date-like text stays text, so
quality checks can still see how dates were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.text import MISSING_TOKENS, NUMBER_PATTERN, full_match

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
BOOLEAN_TEXT = ("True", "False", "true", "false")


def infer_types(text: DataFrame) -> DataFrame:
    """Cast string columns whose every non-null value is an integer, a number or a
    boolean; other columns stay text, also those with integers too long for a
    bigint, so that no digit is lost. One aggregate decides all columns."""
    checks = []
    for i, c in enumerate(text.columns):
        v = col(c)
        digits = full_match(v, INTEGER_PATTERN)
        fits = ~digits | v.try_cast("bigint").isNotNull()
        checks += [
            F.bool_and(v.isNull() | (digits & fits)).alias(f"i{i}"),
            F.bool_and(v.isNull() | (full_match(v, NUMBER_PATTERN) & fits) | v.isin("NaN", "inf", "-inf")).alias(f"n{i}"),
            F.bool_and(v.isNull() | v.isin(*BOOLEAN_TEXT)).alias(f"b{i}"),
        ]
    kinds = text.agg(*checks).first().asDict() if text.columns else {}
    out = []
    for i, c in enumerate(text.columns):
        v = col(c)
        if kinds.get(f"i{i}"):
            out.append(v.cast("bigint").alias(c))
        elif kinds.get(f"n{i}"):
            out.append(v.cast("double").alias(c))
        elif kinds.get(f"b{i}"):
            out.append(F.lower(v).cast("boolean").alias(c))
        else:
            out.append(v)
    return text.select(*out)


def null_tokens(text: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    return text.select(*[F.when(~col(c).isin(*tokens), col(c)).alias(c) for c in text.columns])


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header row; doubled quotes inside quoted fields."""
    text = (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
        .option("inferSchema", "false").option("nullValue", "\u0000").csv(path)
    )
    return infer_types(null_tokens(text))


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON document holding either an array of records or a column-oriented
    object ``{column: {row index: value}}``."""
    first = spark.read.text(path, wholetext=True).select(F.substring(F.ltrim("value"), 1, 1).alias("c")).first()
    if first is not None and first["c"] == "{":
        doc = spark.read.text(path, wholetext=True).select(F.from_json("value", "map<string,map<string,string>>").alias("m"))
        cells = doc.select(F.explode("m").alias("column", "values")).select("column", F.explode("values").alias("idx", "value"))
        names = [r["column"] for r in cells.select("column").distinct().collect()]
        wide = cells.groupBy(F.col("idx").cast("long").alias("_row")).pivot("column", sorted(names)).agg(F.first("value"))
        return infer_types(wide.orderBy("_row").drop("_row"))
    return spark.read.option("multiLine", "true").json(path)
