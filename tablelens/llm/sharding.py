"""Stable assignment of keys to shards through a permutation-filled lookup table.

The table (Maglev hashing, Eisenbud et al. 2016) has a prime number of slots.
Each shard has a preference order over all slots; shards take turns, each
claiming its most preferred free slot, until the table is full. Every shard gets
an equal number of slots up to one, and adding or removing a shard moves few keys
that it does not have to.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  #: a prime, at least 100 times the number of shards for an even split


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, one at least")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be a prime no smaller than the number of shards")
    place = [zlib.crc32(f"offset {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"skip {s}".encode()) % (slots - 1) + 1 for s in shards]
    table = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while table[place[k]] >= 0:
            place[k] = (place[k] + step[k]) % slots
        table[place[k]] = k
    return table


def lookup(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as ``slot, shard``: one row per slot, whatever the data's size."""
    owner = F.split(F.lit(" ".join(map(str, fill_table(shards, slots)))), " ")
    names = F.array(*[F.lit(s) for s in shards])
    rows = spark.range(1).select(F.posexplode(owner).alias("slot", "owner"))
    return rows.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(df: DataFrame, shards: list[str], *keys: str | Column, slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard``, from a hash of the key columns.

    Rows with equal keys share a shard, null keys included. A key that holds
    much of the data needs a further column among the keys to spread it.
    Columns already named slot or shard are replaced. The broadcast table has
    ``slots`` rows.
    """
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup(df.sparkSession, shards, slots)), "slot").select(*df.drop("slot", "shard").columns, "slot", "shard")
