"""Licence notices where they stand in made-up files: in sentences, comments and long texts."""

from __future__ import annotations

import pytest

from tablelens.llm.licenses import TEMPLATES, license_notices, license_templates

GPL = [t for name, t in TEMPLATES if name == "GPL-3.0" and t.startswith("This program")][0].split(" ")
ISC = [t for name, t in TEMPLATES if name == "ISC"][1]
HEADER = "\n".join(["/* parser.c", " *", *[" * " + " ".join(GPL[i : i + 9]) for i in range(0, len(GPL), 9)], " *", " * Enjoy.", " */", "int main(void) { return 0; }"])

CASES = {
    "This code is released under the MIT License.": {"MIT"},
    "Copyright (c) 2024 X. All rights reserved.": {"proprietary"},
    HEADER: {"GPL-3.0"},
    "# tool\n# Released under the ISC License.\nimport os": {"ISC"},
    f"Some words first. {ISC} And some words after it.": {"ISC"},  # begins like another licence, which it isn't
    "The museum reserved a room, and its license to sell drinks was released under protest.": set(),
    "released": set(),
    "": set(),
    None: set(),
}


def test_notices_inside_texts(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(CASES)], "doc_id long, text string")
    found = {i: set() for i in range(len(CASES))}
    for row in license_notices(docs, license_templates(spark)).collect():
        assert 0.8 <= row.dice <= 1
        found[row.doc_id].add(row.license)
    assert list(found.values()) == list(CASES.values())


@pytest.mark.parametrize("rows", [[], [("X", "word")]])
def test_few_templates(spark, rows):
    docs = spark.createDataFrame([(1, "Word!")], "doc_id long, text string")
    got = license_notices(docs, spark.createDataFrame(rows, "license string, template string")).collect()
    assert [r.license for r in got] == [name for name, _ in rows]
