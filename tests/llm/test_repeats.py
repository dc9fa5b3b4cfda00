"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tablelens.llm.repeats import remove_repeats


def brute(rows, length):
    words = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in rows]
    least = {}
    for i, w in words:
        for p in range(len(w) - length + 1):
            key = tuple(w[p : p + length])
            least[key] = min(least.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - length + 1):
            if least[tuple(w[p : p + length])] < i:
                gone.update(range(p, p + length))
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out)


def made_up_texts():
    rng = random.Random(1)
    vocab = ["a", "b", "É", "x y", *(f"w{i}" for i in range(30))]
    passages = [rng.choices(vocab, k=k) for k in (4, 12, 13, 14, 25, 60)]
    rows = [(0, None), (1, ""), (2, "\n \t"), (3, "a " * 40), (4, "a " * 50), (5, " ".join(passages[2])), (6, " ".join(passages[2]))]
    for i in range(7, 120):
        text = []
        for _ in range(rng.randrange(5)):
            text += rng.choices(vocab, k=rng.randrange(20)) + rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    rng.shuffle(rows)
    return rows


def test_same_words_as_a_dictionary_of_windows(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"rank": F.lit("kept"), "n_words": F.lit("old")}).repartition(4)
    for size, length in ((1 << 23, 13), (200, 13), (200, 3)):
        monkeypatch.setattr("tablelens.llm.repeats.BLOCK_BYTES", size)
        got = remove_repeats(docs, length)
        assert got.columns == ["doc_id", "text", "rank", "n_words", "n_removed"]
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in got.collect()) == brute(rows, length)


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (5, "x " + text), (9, "new\n" + text)], "doc_id long, text string")
    got = remove_repeats(docs, 13, layout=True).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == sorted(
        [("None", 20, 20, "")] * 2 + [("5", 20, 0, text)] * 2 + [("5", 21, 0, "x " + text), ("9", 21, 20, "new")]
    )
    assert remove_repeats(docs.limit(0)).collect() == []


def test_passages_of_half_equal_hash_stay(spark):
    # the hashes of these two passages agree in their upper 32 bits, and their rarest five words are the same
    head = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"{head} w185041"), (2, f"{head} w266095")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(docs, 13).collect()] == [0, 0]
