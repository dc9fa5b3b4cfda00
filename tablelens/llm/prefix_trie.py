"""The trie of conversation beginnings: what conversations share, and what caching it saves.

A node is a distinct sequence of first turns. Conversations are cut into shards of
bounded size. A shard lists its distinct prefixes and gives each a slot by a minimal
perfect hash of its 128-bit digest, checked against the digest stored there. Counts
are scattered into flat arrays by slot and added up through the slots of the
parents, deepest level first. Shards then meet node by node, where a prefix comes
once per shard, however many conversations begin with it.

What the arrays hold is defined per conversation, so that it may be added across
shards: a node belongs to its smallest member. The turns of a subtree that members
don't own are its repeated ones; the members that own a childless last node are its
leaves, one each.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.running import power, running
from tablelens.llm.words import mix
from tablelens.session import new_output_dir

BASES = {"low": 0x9E3779B97F4A7C13, "high": 0xC2B2AE3D27D4EB4B}  #: of the two halves of a prefix digest
PIECE = 12  #: a long conversation is cut after every 2**PIECE turns
SHARD = 1 << 16  #: turns after which a shard ends, up to the end of a piece

DIGEST = np.dtype([("low", "<u8"), ("high", "<u8")])


class Slots:
    """A minimal perfect hash of distinct digests: n digests have the slots 0 to n - 1.

    Level by level, digests that meet no other one at their hashed bit are done and
    the rest go on. The rank of a digest's bit is its slot.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.stored, done = [], np.zeros(len(digests), DIGEST), 0
        left = digests
        while len(left):
            at = self._hash(left, len(self.levels), size := 2 * len(left) + 1)
            alone = np.bincount(at, minlength=size) == 1
            slot = done + np.cumsum(alone) - 1
            self.levels.append((alone, slot))
            here = alone[at]
            self.stored[slot[at[here]]] = left[here]
            done, left = done + int(alone.sum()), left[~here]

    @staticmethod
    def _hash(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * BASES["low"] % 2**64)
        return (mix(mix(digests["low"] + seed) ^ digests["high"]) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest; -1 where the digest stored there is another one."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._hash(digests[left], level, len(alone))
            here = alone[at]
            out[left[here]] = slot[at[here]]
            left = left[~here]
        found = out >= 0
        out[found] = np.where(self.stored[out[found]] == digests[found], out[found], -1)
        return out


_NODES = "low long, high long, parent_low long, parent_high long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _digests(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    out = np.zeros(len(low), DIGEST)
    out["low"], out["high"] = low, high
    return out


def _shard(rows: pa.Table) -> pa.RecordBatch:
    """Node table of a shard: one row per distinct prefix, with what the shard adds to it."""
    col = {name: rows[name].to_numpy() for name in rows.column_names}
    depth, conv = col["depth"], col["conv_id"]
    total = {half: col[f"{half}_total"].view(np.uint64) for half in BASES}
    last = {half: col[half].view(np.uint64) * power(base, depth) for half, base in BASES.items()}
    own = _digests(**total)
    parent = _digests(**{half: total[half] - last[half] for half in BASES})

    digests, row = np.unique(np.concatenate([own, parent]), return_index=True)
    slots = Slots(digests)
    where = slots.find(digests)
    n = len(digests)
    level = np.zeros(n, np.int64)
    level[where] = np.concatenate([depth, depth - 1])[row]
    slot, up = slots.find(own), slots.find(parent)

    owned = depth >= col["first_owned"]
    bottom = (depth == col["last_depth"]) | (depth + 1 & (1 << PIECE) - 1 == 0)
    below = np.maximum(col["shared_bytes"] - col["bytes_total"], 0)  # repeated turns in later pieces
    members, children, leaves, saved, smallest = (np.full(n, x, np.int64) for x in (0, 0, 0, 0, 2**63 - 1))
    np.add.at(members, slot, 1)
    np.minimum.at(smallest, slot, conv)
    np.add.at(children, up[owned & (depth > 0)], 1)
    np.add.at(leaves, slot[bottom], col["leaf"][bottom])
    np.add.at(saved, slot, np.where(owned, 0, col["bytes"]) + np.where(bottom, below, 0))

    above = np.full(n, -1)
    above[slot] = up
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        if len(nodes) and level[nodes[0]] & (1 << PIECE) - 1:  # the piece above has counted what lies below it
            nodes = nodes[above[nodes] >= 0]
            np.add.at(leaves, above[nodes], leaves[nodes])
            np.add.at(saved, above[nodes], saved[nodes])
    over = _digests(np.zeros(n, np.uint64), np.zeros(n, np.uint64))
    over[slot] = parent
    return pa.RecordBatch.from_pydict({
        "low": slots.stored["low"].view(np.int64), "high": slots.stored["high"].view(np.int64),
        "parent_low": pa.array(over["low"].view(np.int64), mask=members == 0), "parent_high": pa.array(over["high"].view(np.int64), mask=members == 0),
        "depth": level, "conv_id": smallest, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    })


def _shards(batches):
    """Cut a task's turns, in order of conversation and depth, into shards of whole pieces."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= SHARD:
            conv, piece = held["conv_id"].to_numpy(), held["depth"].to_numpy() >> PIECE
            cut = np.flatnonzero((conv[1:] != conv[:-1]) | (piece[1:] != piece[:-1]))[-1] + 1
            yield _shard(held[:cut])
            held = held[cut:]
    if held is not None and held.num_rows:
        yield _shard(held)


def _end_lists(batches):
    """SHA-256 of each node's list of ids, from rows in order of node and id. One id is held at a time."""
    node, digest, n = None, None, 0
    for batch in batches:
        done = []
        for low, high, conv in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if node != (low, high):
                if node:
                    done.append((*node, n, digest.hexdigest()))
                node, digest, n = (low, high), sha256(str(conv).encode()), 0
            else:
                digest.update(f",{conv}".encode())
            n += 1
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), ["low", "high", "n_ends", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_pydict({"low": [node[0]], "high": [node[1]], "n_ends": [n], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, equal ones by a hash of what they
    say; a null role or text is empty. ``conversations`` may list ids (conv_id) that
    have no turn: they belong to the root. Turns without a conv_id are left out.

    Returns conv_id (the smallest member, which with depth names a node), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (bytes of text in the subtree that a prefix cache saves:
    each node's last text, for every member but one) and ends_sha256 (of the ids, in
    ascending order and joined by commas, of the conversations that end here).
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), F.col("turn").cast("long"),
        F.xxhash64(F.lit(1), role, text).alias("low"), F.xxhash64(F.lit(2), role, text).alias("high"), F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(0).alias("kind"), zero.alias("turn"), zero.alias("low"), zero.alias("high"), zero.alias("bytes"))
    rows = running(said.unionAll(roots), "conv_id", ["kind", "turn", "low", "high"], {**BASES, "bytes": 1}, position="depth")

    node = [F.col(f"{half}_total").alias(half) for half in BASES]
    ends = rows.groupBy("conv_id").agg(F.max("depth").alias("last_depth"), F.max_by(F.struct(*node), "depth").alias("node"), F.max("bytes_total").alias("bytes"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ended = ends.select("node.low", "node.high", "conv_id").repartition(tasks, "low", "high").sortWithinPartitions("low", "high", "conv_id")
    path = new_output_dir(spark, "conversation-ends")
    ended.mapInArrow(_end_lists, "low long, high long, n_ends long, ends_sha256 string").write.parquet(path)
    ended = spark.read.parquet(path)

    before = F.col("bytes_total") - F.col("bytes")
    nodes = rows.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.min("depth").alias("depth"), F.min_by(before, "conv_id").alias("before"))
    nodes = nodes.join(ended, ["low", "high"], "left")
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("first_owned"), F.min_by("before", "depth").alias("before"), F.max(F.col("n_ends").eqNullSafe(F.col("n")).cast("long")).alias("leaf"))
    facts = ends.join(owners, "conv_id", "left").select(
        "conv_id", "last_depth", F.coalesce("first_owned", F.col("last_depth") + 1).alias("first_owned"),
        F.coalesce("before", "bytes").alias("shared_bytes"), F.coalesce("leaf", zero).alias("leaf"),
    )

    pieces = rows.drop("kind", "turn").join(facts, "conv_id")
    pieces = pieces.withColumn("piece", F.shiftright("depth", PIECE)).repartition(tasks, "conv_id", "piece").sortWithinPartitions("conv_id", "depth").drop("piece")
    parts = pieces.mapInArrow(_shards, _NODES)
    merged = parts.groupBy("low", "high").agg(
        F.max("parent_low").alias("parent_low"), F.max("parent_high").alias("parent_high"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    path = new_output_dir(spark, "trie-nodes")
    merged.join(ended.drop("n_ends"), ["low", "high"], "left").write.parquet(path)
    merged = spark.read.parquet(path)
    parents = merged.where("n_children > 0 and depth > 0").select(F.col("low").alias("parent_low"), F.col("high").alias("parent_high"), F.col("conv_id").alias("parent_conv_id"))
    smallest = merged.where("depth = 0").select("conv_id").first()  # all first turns have the root as parent
    top = merged.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest[0] if smallest else None).cast("long")))
    linked = merged.where("depth > 1").join(parents, ["parent_low", "parent_high"]).unionByName(top)
    none = F.lit(sha256(b"").hexdigest())
    return linked.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
