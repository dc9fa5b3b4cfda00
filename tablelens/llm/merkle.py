"""A hash tree over a data set: one digest for all rows, and a short proof for each.

Rows are leaves, in order inside their group (a language, a source). Two
neighbours make a parent, a last node without a neighbour makes one alone, and
what remains of a group is its subroot. The subroots, in order of their groups,
make the root in the same way. A row's proof is its neighbour on every level: with
it, anyone who holds the root can check one row without the others.

A tree is stored as blocks: aligned subtrees of a fixed height, whose roots are
the leaves of the next layer of blocks. So a group of any size is built by many
tasks. A block is one array of digests in van Emde Boas order: its upper half comes
first, then each subtree of its lower half, all split again in the same way, so a
walk from a leaf to the top touches few stretches of memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.names import unused
from tablelens.llm.running import running
from tablelens.session import new_output_dir

SIZE = 32  #: bytes of a digest
STEP = np.dtype([("side", "u1"), ("digest", f"V{SIZE}")])  #: a neighbour in a proof
ALONE, RIGHT, LEFT = 0, 1, 2  #: where the neighbour stands


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row: each value as its length in bytes, a colon and its text, ``-`` if null."""

    def field(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Place of the nodes ``index`` of ``depth`` in a complete tree of ``levels`` levels in van Emde Boas order."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        at += (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


def _nodes(leaves: int, rise: int) -> int:
    """Nodes that stand ``rise`` levels above ``leaves`` leaves."""
    return -(-leaves >> rise)


def _rise(size: int, layer: int, height: int) -> int:
    """Levels that the blocks of ``layer`` climb in a tree of ``size`` leaves."""
    return max(0, min(height, (size - 1).bit_length() - height * layer))


def store(leaves: list[bytes], rise: int) -> np.ndarray:
    """The block above ``leaves``, as digests in van Emde Boas order."""
    out = np.zeros((2 << rise) - 1, f"V{SIZE}")
    level = leaves
    for depth in range(rise, -1, -1):
        out[address(rise + 1, depth, np.arange(len(level)))] = np.frombuffer(b"".join(level), f"V{SIZE}")
        if depth:
            text = [x.hex() for x in level]
            level = [sha256("".join(text[i : i + 2]).encode()).digest() for i in range(0, len(text), 2)]
    return out


def neighbours(block: np.ndarray, leaves: int, rise: int) -> np.ndarray:
    """The steps from each leaf to the block's root, one row per leaf."""
    out = np.zeros((leaves, rise), STEP)
    index = np.arange(leaves)
    for i in range(rise):
        other = (index >> i) ^ 1
        there = other < _nodes(leaves, i)
        out["side"][:, i] = np.where(there, np.where(other & 1, RIGHT, LEFT), ALONE)
        out["digest"][there, i] = block[address(rise + 1, rise - i, other[there])]
    return out


def fold(leaf: bytes, steps: list[tuple[int, str]]) -> str:
    """The root that a leaf and the neighbours of its proof lead to, as hex."""
    node = leaf.hex()
    for side, other in steps:
        node = sha256((other + node if side == LEFT else node + other if side == RIGHT else node).encode()).hexdigest()
    return node


_BLOCK = "tree long, size long, block long, leaves int, root binary, nodes binary"


def _build(layer: int, height: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("position", "ascending")]))
        tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
        block = store(table["digest"].to_pylist(), _rise(size, layer, height))
        return pa.table({
            "tree": [tree], "size": [size], "block": [table["position"][0].as_py() >> height], "leaves": pa.array([table.num_rows], pa.int32()),
            "root": [block[0].tobytes()], "nodes": [block.tobytes()],
        })

    return run


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks of all trees, layer by layer, from ``tree, size, position, digest``."""
    spark, layers = nodes.sparkSession, []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while not layers or largest > 1 << height * len(layers):
        path = new_output_dir(spark, "tree-blocks")
        grouped = nodes.groupBy("tree", F.shiftright("position", height).alias("block"))
        grouped.applyInArrow(_build(len(layers), height), _BLOCK).write.parquet(path)
        layers.append(spark.read.parquet(path))
        nodes = layers[-1].where(F.col("size") > 1 << height * len(layers)).select("tree", "size", F.col("block").alias("position"), F.col("root").alias("digest"))
    return layers


def _tops(layers: list[DataFrame], height: int) -> list[DataFrame]:
    """Of each layer, the blocks that are the last of their trees."""
    return [b.where(F.col("size") <= 1 << height * (i + 1)) for i, b in enumerate(layers)]


def _leaf_paths(layer: int, height: int):
    """One row per leaf of each block: its steps up to the tree's root and beyond."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rise = _rise(row["size"], layer, height)
                steps = neighbours(np.frombuffer(row["nodes"], f"V{SIZE}"), row["leaves"], rise)
                n, first = row["leaves"], row["block"] << height
                yield pa.RecordBatch.from_pydict({"tree": [row["tree"]] * n, "position": np.arange(first, first + n), "path": [x.tobytes() + row["path"] for x in steps]})

    return run


def _with_paths(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the steps from their roots upwards; ``above`` has those of each tree's root."""
    below = None
    for i in reversed(range(len(layers))):
        blocks = _tops(layers, height)[i].join(above, "tree")
        if below is not None:
            inner = layers[i].where(F.col("size") > 1 << height * (i + 1))
            blocks = blocks.unionByName(inner.join(below.withColumnRenamed("position", "block"), ["tree", "block"]))
        below = blocks.mapInArrow(_leaf_paths(i, height), "tree long, position long, path binary")
    return blocks


@dataclass
class Manifest:
    """A sealed data set. All parts are tables in the shared folder."""

    root: str  #: digest of everything, as hex
    groups: DataFrame  #: ``tree, group, size, subroot``: each group's number, rows and digest
    leaves: DataFrame  #: the rows given, with ``tree`` and ``position``
    layers: list[DataFrame]  #: blocks above the leaves
    top: list[DataFrame]  #: blocks above the subroots
    digest: str  #: column of ``leaves`` that holds the digest
    tree: str  #: column of ``leaves`` that holds the group's number
    position: str  #: column of ``leaves`` that holds the row's number inside its group
    height: int  #: levels of a block above its leaves


def seal(rows: DataFrame, group: str, order: list[str], digest: str, height: int = 12) -> Manifest:
    """Build the hash tree over ``rows``, which hold their digests as hex in ``digest``.

    Groups come in ascending order, null first, and rows inside a group in the
    order of ``order``, nulls first, then of their digests. Equal rows are leaves of their
    own. An empty table has the digest of nothing as its root.
    """
    spark = rows.sparkSession
    tree, position = unused(rows, "tree", "position")
    numbered = running(rows, group, [*order, digest], position=position)
    sizes = numbered.groupBy(F.col(group).alias("group")).agg(F.count(F.lit(1)).alias("size"))
    groups = running(sizes.withColumn("all", F.lit(0)), "all", ["group"], position="tree").drop("all")
    numbers = groups.select(F.col("group").alias("_group_"), F.col("tree").alias(tree), F.col("size").alias("_size_"))
    joined = numbered.join(numbers, F.col(group).eqNullSafe(F.col("_group_")))
    nodes = joined.select(F.col(tree).alias("tree"), F.col("_size_").alias("size"), F.col(position).alias("position"), F.unhex(digest).alias("digest"))
    layers = _layers(nodes, height)
    subroots = reduce(DataFrame.unionAll, _tops(layers, height)).select("tree", F.col("root").alias("digest"))
    count = groups.count()
    top = _layers(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("position"), "digest"), height)
    last = reduce(DataFrame.unionAll, _tops(top, height)).first()
    groups = groups.join(subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")), "tree")
    root = last.root.hex() if last else sha256(b"").hexdigest()
    return Manifest(root, groups, joined.drop("_group_", "_size_"), layers, top, digest, tree, position, height)


def _check(rows: list[str], schema: pa.Schema, digest: str, position: str, root: str, height: int):
    def run(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        if not leaves.num_rows:
            return schema.empty_table()
        leaves = leaves.take(pc.sort_indices(leaves, [(position, "ascending")]))
        block = {name: blocks[name][0].as_py() for name in blocks.column_names}
        steps = neighbours(np.frombuffer(block["nodes"], f"V{SIZE}"), block["leaves"], _rise(block["size"], 0, height))
        upper = [(int(s["side"]), s["digest"].tobytes().hex() if s["side"] else "") for s in np.frombuffer(block["path"], STEP)]
        proof, folded = [], []
        for claimed, row in zip(leaves[digest].to_pylist(), steps, strict=True):
            path = [(side, x.hex() if side else "") for side, x in zip(row["side"].tolist(), row["digest"].tolist(), strict=True)] + upper
            proof.append(sha256("".join(x for _, x in path).encode()).hexdigest())
            folded.append(fold(bytes.fromhex(claimed), path))
        n = leaves.num_rows
        return pa.table([*(leaves[c] for c in rows), pa.array([block["subroot"]] * n), pa.array([root] * n), pa.array(proof), pa.array(folded), pa.array([x == root for x in folded])], schema=schema)

    return run


def audit(manifest: Manifest, claimed: str | None = None) -> DataFrame:
    """Check every row against the root by its proof.

    ``claimed`` is a column of the sealed rows with the digest of the row as some
    copy holds it now (default: the sealed digest itself). Adds ``subroot``,
    ``root``, ``proof_sha256`` (SHA-256 of the proof's digests, as hex text from the
    leaf upwards), ``folded_root`` (the root that the claimed digest and the proof
    lead to) and ``verified``.
    """
    spark = manifest.leaves.sparkSession
    start = manifest.groups.limit(1).select(F.lit(0).cast("long").alias("tree"), F.lit(b"").alias("path"))
    tops = _with_paths(manifest.top, start, manifest.height).mapInArrow(_leaf_paths(0, manifest.height), "tree long, position long, path binary")
    above = tops.select(F.col("position").alias("tree"), "path")
    blocks = _with_paths(manifest.layers, above, manifest.height).join(manifest.groups.select("tree", "subroot"), "tree")
    rows = [c for c in manifest.leaves.columns if c not in (manifest.tree, manifest.position)]
    out = manifest.leaves.select(*rows).drop("subroot", "root", "proof_sha256", "folded_root", "verified")
    rows = out.columns
    for name in ("subroot", "root", "proof_sha256", "folded_root"):
        out = out.withColumn(name, F.lit(""))
    out = out.withColumn("verified", F.lit(True))
    schema = spark.createDataFrame([], out.schema).toArrow().schema
    (block,) = unused(manifest.leaves, "block")
    left = manifest.leaves.withColumn(block, F.shiftright(manifest.position, manifest.height)).groupBy(manifest.tree, block)
    right = blocks.groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(_check(rows, schema, claimed or manifest.digest, manifest.position, manifest.root, manifest.height), out.schema)
