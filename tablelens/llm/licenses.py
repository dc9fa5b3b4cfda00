"""Licence notices in documents, by Dice coefficient over word bigrams.

Candidates are the lines, the paragraphs (lines up to an empty one) and the whole
of each text, without comment marks, and inside texts the stretches as long as a
template that begin with its first two words. After normalising, a candidate is compared only with templates
whose number of bigrams allows the wanted coefficient, and only through bigrams
they share. Texts and candidates without any word that a match needs are left out
before they are normalised. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_KEEP = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, "
    "BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT "
    "OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by the "
    "Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)

#: Notices as licensors publish them, by SPDX identifier; "proprietary" reserves all rights.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("proprietary", "All rights reserved."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", f"{_BSD} {_BSD_KEEP}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_KEEP} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-3-Clause", f"{_BSD} {_BSD_KEEP} 3. {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_KEEP} 3. {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General", "3")),
]


#: What begins a line of a comment in common languages.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|<!--)"


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``license, template``."""
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("license"), F.lit(b).alias("template")) for a, b in TEMPLATES]))
    return spark.range(1).select(rows.alias("t")).select("t.license", "t.template")


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; a full stop between digits stays ("4.0")."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)|(?<!\d)\.", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words, edges of the text included."""
    left, right = F.concat(F.array(F.lit("")), words), F.concat(words, F.array(F.lit("")))
    return F.array_distinct(F.zip_with(left, right, lambda a, b: F.concat_ws(" ", a, b)))


def _windows(words: Column, lengths: dict[str, set[int]]) -> Column:
    """``(at, words)`` of each stretch that begins like a template and is as long; ``lengths`` is by first word pair."""
    known = F.create_map(*[x for pair, sizes in sorted(lengths.items()) for x in (F.lit(pair), F.array(*map(F.lit, sorted(sizes))))])
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    found = F.filter(F.transform(pairs, lambda p, i: F.struct((i + 1).alias("at"), F.try_element_at(known, F.coalesce(p, F.lit(""))).alias("sizes"))), lambda x: x["sizes"].isNotNull())
    return F.flatten(F.transform(found, lambda x: F.transform(x["sizes"], lambda n: F.struct(x["at"].alias("at"), F.slice(words, x["at"], n).alias("words")))))


def _needed_words(pairs: list[str], ratio: float) -> set[str]:
    """Words of a template, longest first, of which every match holds one.

    A match shares at least ``ratio`` of the template's bigrams, so it can't do
    without all words that touch more than the rest of them.
    """
    chosen: set[str] = set()
    open_pairs = [set(p.split(" ")) for p in pairs]
    spare = len(open_pairs) * (1 - ratio) + 1e-9
    for word in sorted(set().union(*open_pairs) - {""}, key=lambda w: (-len(w), w)):
        chosen.add(word)
        if sum(not chosen.isdisjoint(p) for p in open_pairs) > spare:
            break
    return chosen


def _holds_any(text: Column, words: list[str]) -> Column:
    """Whether the text holds one of the words in any case; the array has the text lower-cased once, not once a word."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [low.contains(w) for w in words], F.lit(False)))


def license_notices(docs: DataFrame, templates: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, dice, notice``: the best match of each licence in each document.

    Templates (``license, template``) are few and short by nature; Spark decides
    from their size whether to broadcast them. Null and empty texts have no
    notice. A notice found inside a text is given in normalised words. Documents
    that share an id are reported together, and a null id stays null. Equal coefficients give the notice that sorts first.
    """
    known = templates.where("license is not null and template is not null").select("license", _words(F.col("template")).alias("words"), "template")
    known = known.where(F.size("words") > 0).withColumn("pairs", _bigrams(F.col("words"))).withColumn("t_size", F.size("pairs"))
    # 2 * common / (a + b) >= threshold needs sizes within this ratio
    ratio = threshold / (2 - threshold)
    sizes, needed, lengths = [0], set(), {}
    for row in known.select("t_size", "pairs", "words").toLocalIterator():
        sizes.append(row.t_size)
        needed |= _needed_words(row.pairs, ratio)
        if len(row.words) > 1:
            lengths.setdefault(" ".join(row.words[:2]), set()).add(len(row.words))
    low, high = min(sizes[1:], default=0) * ratio, max(sizes) / ratio
    needed = sorted(w for w in needed if not any(other in w for other in needed - {w}))
    text = F.col("text")
    held = docs.where(_holds_any(F.col(text_col).cast("string"), needed))
    # generated rows hold the bare text and its words once, however often they are read below
    held = held.select(F.col(id_col).cast("long").alias("doc_id"), F.explode(F.array(F.regexp_replace(F.col(text_col).cast("string"), COMMENT_MARKS, ""))).alias("text"))
    paragraphs = F.split(text, r"\r?\n\s*\n")
    units = F.array_distinct(F.concat(F.split(text, r"\r?\n"), F.when(F.size(paragraphs) > 1, paragraphs).otherwise(F.array().cast("array<string>")), F.array(text)))
    unit = held.select("doc_id", F.explode(units).alias("notice")).where(_holds_any(F.col("notice"), needed))
    unit = unit.select("doc_id", F.lit(0).alias("at"), "notice", _words(F.col("notice")).alias("words"))
    if lengths:
        inner = held.select("doc_id", F.explode(F.array(_words(text))).alias("all")).select("doc_id", F.inline(_windows(F.col("all"), lengths)))
        unit = unit.unionByName(inner.select("doc_id", "at", F.array_join("words", " ").alias("notice"), "words"))
    unit = unit.where((F.size("words") > 0) & (F.size("words") + 1 >= low))
    unit = unit.select("doc_id", "at", "notice", _bigrams(F.col("words")).alias("pairs")).where(F.size("pairs").between(low, high))
    parts = unit.select("doc_id", "at", "notice", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    meets = (F.col("size") >= ratio * F.col("t_size")) & (ratio * F.col("size") <= F.col("t_size"))
    pairs = parts.join(known.select("license", "template", "t_size", F.explode("pairs").alias("pair")), "pair").where(meets)
    # rows with equal notices in one document would be counted twice; a set of pairs is not needed for that
    common = pairs.groupBy("doc_id", "at", "notice", "size", "license", "template", "t_size").agg(F.count_distinct("pair").alias("common"))
    dice = common.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("t_size"))).where(F.col("dice") >= threshold)
    # a notice belongs to the licence it resembles most, and of stretches that begin at one place the longest counts
    nearest = dice.groupBy("doc_id", "at", "notice", "size").agg(F.min(F.struct((-F.col("dice")).alias("d"), "license")).alias("near"))
    place = F.when(F.col("at") == 0, F.col("notice"))
    longest = nearest.groupBy("doc_id", "at", place.alias("place")).agg(F.max_by(F.struct("notice", "near.license", "near.d"), "size").alias("n"))
    best = longest.select("doc_id", "n.*").groupBy("doc_id", "license").agg(F.min(F.struct("d", "notice")).alias("best"))
    # the first paragraphs of both BSD licences are the same; the third condition tells them apart
    longer = F.max(F.col("license") == "BSD-3-Clause").over(Window.partitionBy("doc_id"))
    best = best.withColumn("longer", longer).where(~F.col("longer") | (F.col("license") != "BSD-2-Clause") | F.lower("best.notice").contains("2-clause"))
    return best.select("doc_id", "license", (-F.col("best.d")).alias("dice"), "best.notice")
