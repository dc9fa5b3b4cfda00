"""Near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import random

from tablelens.llm.near_text import near_duplicates


def shingles(text, size):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        folded = folded.replace(c, " ")
    w = [x for x in folded.split(" ") if x]
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows, size, percent):
    label = {i: i for i, _ in rows}
    sets = [(i, shingles(t, size)) for i, t in rows]
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label, {i: len(s) for i, s in sets}


def made_up_texts():
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "É one"), (7, "é one")]
    for base in range(12):
        text = rng.choices(vocab, k=rng.choice([3, 30, 90, 300]))
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows


def test_links_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, family int, component_id int").repartition(5)
    for size in (4, 5):
        got = {r.doc_id: r for r in near_duplicates(docs, size, 80).collect()}
        label, sizes = brute(rows, size, 80)
        assert {i: r.component_id for i, r in got.items()} == label
        assert {i: r.n_shingles for i, r in got.items()} == sizes
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_large_families_are_split(spark, monkeypatch):
    monkeypatch.setattr("tablelens.llm.near_text.BLOCK", 3)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 4, 80).collect()} == brute(rows, 4, 80)[0]


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(50))
    other = " ".join(f"u{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (4, text), (4, other), (9, other), (2, text), (2, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, None, True), (4, 2, False), (4, 2, False), (9, 2, False), (2, 2, True), (2, 2, True)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []
