"""Shared lines against a plain count over all documents. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tablelens.llm.common_lines import LineRuns, drop_lines


def key(line):
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def brute(rows, min_docs, min_chars):
    count = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if count[key(x)] < min_docs]
        out.append((str(i), len(lines), len(lines) - len(kept), None if t is None else "\n".join(kept)))
    return sorted(out, key=str)


def texts():
    rng = random.Random(5)
    common = ["Subscribe now", " subscribe NOW\t", "É b", "é b", "漢字", "x", "", "\v \r", " ", "Terms apply.\r"]
    rows = [(None, None), (None, "x\nx"), (None, "x\nx"), (1, ""), (2, "\n\n"), (3, "y " * 9000)]
    for i in range(4, 300):
        lines = [rng.choice(common) if rng.random() < 0.3 else f"line {rng.randrange(400)}" for _ in range(rng.randrange(12))]
        rows.append((i, "\n".join(lines)))
    return rows


def run(spark, rows, min_docs, min_chars, deliveries):
    schema = "doc_id long, text string"
    runs = LineRuns(spark, min_docs, min_chars, fanout=2)
    for i in range(deliveries):
        runs.add(spark.createDataFrame(rows[i::deliveries], schema))
    docs = spark.createDataFrame(rows, schema).withColumns({"row": F.lit(7), "Gone": F.lit(8), "n_lines": F.lit("old")})
    got = drop_lines(docs, runs.common(), min_chars)
    assert got.columns == ["doc_id", "text", "row", "Gone", "n_lines", "n_dropped"]
    return sorted(((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=str), runs


def test_same_lines_as_a_plain_count(spark):
    rows = texts()
    for min_docs, min_chars, deliveries in ((10, 1, 1), (10, 1, 5), (3, 2, 4)):
        got, runs = run(spark, rows, min_docs, min_chars, deliveries)
        assert got == brute(rows, min_docs, min_chars)
        assert all(len(level) < 2 for level in runs.levels)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    runs = LineRuns(spark)
    assert drop_lines(none, runs.common()).collect() == []
    runs.add(none)
    assert drop_lines(none, runs.common()).collect() == []
