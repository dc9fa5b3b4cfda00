"""The hash tree against a plain recomputation, level by level. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tablelens.llm import merkle
from tablelens.llm.running import running


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level):
    """Root of a list of digests, and each one's proof steps as (side, digest)."""
    paths, where = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, where):
            if i ^ 1 < len(level):
                path.append((merkle.LEFT if i & 1 else merkle.RIGHT, level[i ^ 1]))
            else:
                path.append((merkle.ALONE, ""))
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        where = [i // 2 for i in where]
    return level[0], paths


def expected(rows):
    groups = {}
    for key, text, lang in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(lang, []).append((key, row_digest(key, text, lang)))
    trees = {lang: climb([leaf for _, leaf in rows]) for lang, rows in groups.items()}
    root, upper = climb([subroot for subroot, _ in trees.values()])
    out = []
    for (lang, leaves), above in zip(groups.items(), upper):
        for (key, leaf), path in zip(leaves, trees[lang][1]):
            out.append((str(key), leaf, trees[lang][0], root, h(*(x for _, x in path + above))))
    return sorted(out)


def test_same_digests_as_level_by_level(spark):
    rng = random.Random(3)
    sizes = {None: 1, "de": 70, "en": 200, "es": 2, "fr": 65, "é": 64, "z": 17}
    rows = [(0, lang, n) for lang, n in sizes.items()]
    keys = rng.sample(range(-(10**6), 10**12), sum(sizes.values()))
    rows = [(keys.pop(), rng.choice([None, "", "x\ny", "ü" * 5]), lang) for _, lang, n in rows for _ in range(n)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string").repartition(5)
    docs = docs.withColumns({"leaf": merkle.row_digest("id", "text", "lang"), "block": F.lit(1), "root": F.lit("old"), "Tree": F.lit(2), "place": F.lit(3)})
    want = expected(rows)
    for height in (12, 3):
        got = merkle.audit(merkle.seal(docs, "lang", ["id"], "leaf", height)).collect()
        assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == want
        assert all(r.verified and r.folded_root == r.root and (r.block, r.Tree, r.place) == (1, 2, 3) for r in got)


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(50).withColumns({"lang": F.lit("en"), "leaf": merkle.row_digest("id")})
    docs = docs.withColumn("copy", F.when(F.col("id") % 7 == 0, merkle.row_digest(F.col("id") + 1)).otherwise(F.col("leaf")))
    got = merkle.audit(merkle.seal(docs, "lang", ["id"], "leaf", 2), "copy").collect()
    assert {r.id for r in got if not r.verified} == set(range(0, 50, 7))
    assert len({r.folded_root for r in got}) == 9


def test_odd_tables(spark):
    schema = "id long, lang string, leaf string"
    assert merkle.audit(merkle.seal(spark.createDataFrame([], schema), "lang", ["id"], "leaf")).collect() == []
    same = h("row")
    got = merkle.audit(merkle.seal(spark.createDataFrame([(None, None, same)] * 3, schema), "lang", ["id"], "leaf")).collect()
    assert {r.root for r in got} == {h(h(same, same), h(same))} and all(r.verified for r in got)
    (one,) = merkle.audit(merkle.seal(spark.createDataFrame([(1, "en", same)], schema), "lang", ["id"], "leaf")).collect()
    assert (one.subroot, one.root, one.folded_root, one.proof_sha256) == (same, same, same, h())


def test_addresses_are_a_permutation():
    for levels in range(1, 12):
        nodes = np.concatenate([merkle.address(levels, d, np.arange(1 << d)) for d in range(levels)])
        assert sorted(nodes) == list(range((1 << levels) - 1))


def test_running_totals_span_tasks(spark):
    rng = random.Random(4)
    groups = [None, "a", "b", *["hot"] * 30]
    rows = [(rng.choice(groups), i, rng.randrange(-(2**63), 2**63)) for i in range(3000)]
    got = running(spark.createDataFrame(rows, "g string, i long, x long"), "g", ["i"], {"x": 0x9E3779B97F4A7C15, "i": 1}).collect()
    seen = {}
    for r in sorted(got, key=lambda r: r.i):
        n, digest, total = seen.get(r.g, (0, 0, 0))
        digest = (digest + r.x * pow(0x9E3779B97F4A7C15, n, 2**64)) % 2**64
        assert (r.position, r.x_total % 2**64, r.i_total) == (n, digest, total + r.i)
        seen[r.g] = (n + 1, digest, total + r.i)
    assert len(got) == 3000
