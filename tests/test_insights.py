"""Rule-based findings on small made-up tables and statistics."""

from __future__ import annotations

import pytest

from tablelens.operators import insights


def test_collinearity_rules_and_many_strong_pairs():
    rows = [{"col_a": "a", "col_b": "a", "r": 1.0, "p_value": 0.0}]
    rows += [{"col_a": f"x{i}", "col_b": f"y{i}", "r": 0.8 if i < 6 else 0.4, "p_value": 0.01} for i in range(8)]
    rows.append({"col_a": "u", "col_b": "v", "r": 0.9, "p_value": 0.2})
    got = insights.collinearity_findings(rows)
    rules = [f[1] for f in got]
    assert rules.count("strong_correlation") == 6 and rules.count("moderate_correlation") == 2
    assert ("correlation", "many_strong_pairs", "medium", "*", 6.0) in got


def test_confidence_is_clamped():
    rows = [{"col_a": "a", "col_b": "b", "r": 0.5, "p_value": 0.01}, {"col_a": "a", "col_b": "c", "r": 0.1, "p_value": 0.5}]
    n, share, warnings, score, tests = insights.confidence(5000, rows, 1)
    assert (share, tests) == (0.5, 2) and score == pytest.approx(0.5 + 0.1 + 0.1 + 0.1 - 0.05)
    assert insights.confidence(10, rows, 30)[3] == 0.0


def test_scans_on_small_table(spark):
    # made-up rows: a mostly missing column, a repeated row, a skewed column and a date column
    rows = [(i, float(i ** 3), None if i % 3 else "x", f"2024-01-{i + 1:02d}", "k") for i in range(12)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "id bigint, v double, sparse string, day string, key string")
    p = insights.build_profile(df)
    found = {(f[1], f[3]) for f in insights.automated(p)}
    assert ("high_missing", "sparse") in found and ("duplicate_rows", "*") in found
    assert ("date_as_text", "day") in found and ("grouping_key", "key") not in found
    assert ("right_skew", "v") in found
    assert ("positive_correlation", "id|v") in found
    for kind in insights.SCANS:  # a profile built for one type of finding gives the same findings
        alone = insights.automated(insights.build_profile(df, [kind]), [kind])
        assert [f[:4] for f in alone] == [f[:4] for f in insights.automated(p) if f[0] == kind]
