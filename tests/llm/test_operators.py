"""Corpus operators on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablelens.llm import languages, leaks, licenses, near_vectors, packing, sharding, token_store, toxicity
from tablelens.session import new_output_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "é ü 漢字  x   y\n\nz 1.5, it's. \n"), (6, "word " * 5000), (7, "one<|endoftext|> two")]


def ids(text):
    t = Tokenizer.from_file(TOKENIZER)
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_token_store_round_trip(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    manifest = token_store.write_tokens(docs, new_output_dir(spark, "store"), TOKENIZER)
    got = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_store.read_documents(manifest).collect()))
    start, want = 0, []
    for i, t in ODD:
        x = ids(t)
        want.append((start, i, len(x), zlib.crc32(x.tobytes())))
        start += len(x)
    assert got == want
    found = token_store.look_up(spark, manifest, spark.createDataFrame([(5,), (77,)], "key long")).collect()
    assert [(r.key, r.ids) for r in found] == [(5, ids(ODD[6][1]).tolist())]


def test_index_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    number = token_store.build_index(keys)[1]
    assert sorted(number) == list(range(len(keys)))


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(2)
    rows = ODD + [(i, "ab " * rng.randrange(1, 200)) for i in range(10, 150)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, capacity=256).toPandas()
    assert got["length"].sum() == sum(len(ids(t)) for _, t in rows)
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() <= 256
    long = got[got["doc_id"] == 6].sort_values("piece")
    x = ids(ODD[7][1])
    assert [zlib.crc32(x[a : a + n].tobytes()) for a, n in zip(long["start"], long["length"], strict=True)] == long["ids_crc32"].tolist()
    assert got["sequence_id"].nunique() <= 1.1 * got["length"].sum() / 256 + 1


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + 0.04 * rng.normal(size=(30, 16)), base[:20], 3 * base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 30 % 2) for i, v in enumerate(x)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, base[0].tolist(), None), (204, [None, 1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    lab = np.array([r[2] for r in rows[: len(x)]])
    near = (u @ u.T >= 0.98) & (lab[:, None] == lab)
    np.fill_diagonal(near, False)
    assert [got[i][0] for i in range(len(x))] == near.sum(1).tolist()
    assert all(got[i][1] <= min([i, *np.flatnonzero(near[i])]) for i in range(len(x)))
    assert all(got[i] == (0, i) for i in range(200, 205))


def test_vector_links_across_cells_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 10)
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(12, 64))
    x = kinds[rng.integers(12, size=1000)] + 0.3 * rng.normal(size=(1000, 64))
    # partners that differ along the line between two kinds, and so across the border of their cells
    a, b = kinds[rng.integers(12, size=(2, 500))]
    middle = (a + b) / 2 + 0.02 * rng.normal(size=(500, 64))
    x = np.concatenate([x, middle + 0.07 * (a - b), middle - 0.07 * (a - b)])
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.98
    np.fill_diagonal(near, False)
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(x))] == near.sum(1).tolist()


def test_changed_questions_are_leaks(spark):
    item = "A farmer has 12 cows and buys 30 more cows for 12 dollars each so how many cows does the farmer own now"
    same = item.replace("12", "45").replace("30", "7")
    broken = item.replace("12 cows", "45 cows")
    docs = spark.createDataFrame([(1, f"before it all. {item} and after"), (2, same), (3, broken.replace("12 dollars", "9 dollars")), (4, "nothing of the kind"), *ODD], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.leaks(docs, bench).collect()) == [(1, 7), (2, 7)]
    assert leaks.without_leaks(docs, bench).count() == docs.count() - 2


def test_questions_in_capitals_are_leaks(spark):
    item = "Près de la gare, Élodie Roux pèse 12 kg de pommes et la große Straße reste à côté de chez Marc"
    docs = spark.createDataFrame([(1, f"AVANT!! {item.upper()}!! APRÈS!!"), (2, item.lower()), (3, item.replace("Marc", "Paul")), (4, "TOUT!! AUTRE!! CHOSE!!")], "doc_id long, text string")
    got = leaks.leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3]


def test_questions_made_of_numbers_are_leaks(spark):
    short = "What is the next number: 2, 4, 8, 16, 32?"
    long = "Sort 7, 3, 9, 12, 5, 31, 8, 44, 6, 2, 71, 15, 28, 90, 1"
    texts = [f"Question 9 {short} Answer", f"now {long} please", short.replace("16", "17"), short.replace("16", "8"), long.replace("12", "13").replace("8", "4")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = leaks.leaks(docs, spark.createDataFrame([(7, short), (8, long)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 7), (1, 8), (2, 7)]


def test_license_lines(spark):
    docs = spark.createDataFrame([(1, "prose\nReleased under the MIT license\nmore"), (2, "All rights were reserved for the guests"), *ODD], "doc_id long, text string")
    got = licenses.license_notices(docs, licenses.license_templates(spark)).collect()
    assert [(r.doc_id, r.license, r.dice) for r in got] == [(1, "MIT", 1.0)]


def test_common_licenses_are_told_apart(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
        "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    )
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    names = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from\n"
        "this software without specific prior written permission."
    )
    texts = {
        "GPL-2.0": header.format("General", 2),
        "GPL-3.0": header.format("General", 3),
        "LGPL-3.0": header.format("Lesser General", 3),
        "AGPL-3.0": header.format("Affero General", 3),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": f"{bsd}\n\n{names}",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    }
    docs = spark.createDataFrame([(i, f"some prose\n\n{t}\n\nmore prose") for i, t in enumerate(texts.values())], "doc_id long, text string")
    got = licenses.license_notices(docs, licenses.license_templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(texts))


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    old, new = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(np.bincount(old)) - min(np.bincount(old)) <= 1
    assert sum(a != b for a, b in zip(old, new, strict=True)) < 1009 * 0.3
    got = sharding.assign_shards(spark.createDataFrame(ODD, "doc_id long, shard string"), names, "doc_id", slots=1009)
    assert got.count() == len(ODD) and got.columns == ["doc_id", "slot", "shard"]


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    sound = {"en": "the of and ing", "de": "der und ung sch", "fr": "les eau que oir", "es": "los que cion ado"}
    text = lambda lang: " ".join("".join(rng.choices(sound[lang].split(), k=2)) for _ in range(40))
    rows = [(lang, text(lang)) for lang in sound for _ in range(40)]
    model = languages.fit(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(lang, text(lang)) for lang in sound for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 !")]
    got = languages.predict(spark.createDataFrame(tests, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    bad = ["dunce", "oafish", "blockhead", "nitwit"]
    mark = lambda y: (text("en") + (" " + " ".join(rng.sample(bad, 2)) if y else ""), int(y))
    model = toxicity.fit(spark.createDataFrame([mark(i % 5 == 0) for i in range(300)], "text string, toxic int"))
    tests = [mark(i % 2) for i in range(40)] + [(None, 0), ("", 0)]
    got = toxicity.score(spark.createDataFrame(tests, "text string, toxic int"), model).collect()
    assert all((r.score >= 0.5) == r.toxic for r in got)
