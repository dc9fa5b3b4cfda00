"""Repairs of a small made-up table, and versions of made-up employee records."""

from __future__ import annotations

import datetime as dt

from tablelens.operators.repair import repair

RULES = {"lower": ["kind"], "compact": ["phone"], "dates": ["day"], "ranges": {"age": (0, 150)}}


def test_repair_is_stable_and_records_what_it_empties(spark):
    rows = [
        (1, " Ann\t", "(030) 12-34", "05/02/2024", 200, float("nan"), " Gold"),
        (1, "Ann", "0301234", "2024-02-05 ", 201, None, "gold"),
        (2, "  ", "( )", "soon", 150, 1.5, None),
        (3, None, None, " ", None, 2.0, ""),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, phone string, day string, age bigint, income double, kind string")
    repaired, emptied = repair(df, "id", **RULES)
    expected = {(1, "Ann", "0301234", dt.date(2024, 2, 5), None, None, "gold"), (2, None, None, None, 150, 1.5, None), (3, None, None, None, None, 2.0, None)}
    assert sorted(map(tuple, repaired.collect())) == sorted(expected)
    assert sorted(map(tuple, emptied.collect())) == [(1, "age", "200"), (1, "age", "201"), (1, "income", "NaN"), (2, "day", "soon")]
    again, nothing = repair(repaired, "id", **RULES)
    assert sorted(map(tuple, again.collect())) == sorted(expected) and nothing.count() == 0
