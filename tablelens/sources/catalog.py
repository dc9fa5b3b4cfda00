"""Dataset listing: format, bytes on storage, rows and columns of each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import table_path


def dataset_info(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """One row per table. Rows and file sizes come from one pass over the
    files' metadata columns (no data columns are read)."""
    rows = []
    for name in names:
        df = spark.read.parquet(table_path(base_dir, name))
        per_file = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).groupBy("p").agg(
            F.count(F.lit(1)).alias("n"), F.first("s").alias("s")
        )
        rows.append(per_file.agg(
            F.lit(name).alias("name"), F.lit("parquet").alias("file_type"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"),
        ))
    return reduce(lambda a, b: a.unionByName(b), rows)
