"""Hypothesis tests on small samples, against values worked out by hand or from published tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import hypothesis, profile, quality


def test_t_test_of_two_columns(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 4.0), (3.0, 5.0), (4.0, 6.0), (5.0, None), (None, 7.0)], "a double, b double")
    r = hypothesis.t_test(df, "a", "b").first()
    # means 3 and 5, both variances 2.5: t = -2 / sqrt(2.5 * 2 / 5)
    assert (r.n1, r.n2, r.df) == (5, 5, 8)
    assert r.t_statistic == pytest.approx(-2.0)
    assert r.p_value == pytest.approx(0.0805, abs=1e-4) and not r.significant


def test_chi_square_with_and_without_correction(spark):
    def table(cells):
        rows = [(a, b) for (a, b), n in cells.items() for _ in range(n)]
        return hypothesis.chi_square_test(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()

    two = table({("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 20, ("y", "q"): 10})
    # every expected count is 15, each difference 5, less 0.5: 4 * 4.5**2 / 15
    assert (two.n, two.dof) == (60, 1) and two.statistic == pytest.approx(5.4)
    three = table({("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 20, ("y", "q"): 10, ("z", "p"): 15, ("z", "q"): 15})
    assert three.dof == 2 and three.statistic == pytest.approx(4 * 25 / 15)
    assert three.p_value == pytest.approx(0.035674, abs=1e-6) and three.significant


def test_chi_square_with_many_levels_and_empty_cells(spark):
    rng = np.random.default_rng(8)
    a, b = rng.integers(0, 3000, 20_000), rng.integers(0, 12, 20_000)
    for x, y in ((a, b), (b, a), (b % 2, np.minimum(a, 1) * (b % 2))):  # the last has two levels each and an empty cell
        rows = pd.DataFrame({"a": x, "b": y})
        o = pd.crosstab(rows.a, rows.b).to_numpy().astype(float)
        e = np.outer(o.sum(1), o.sum(0)) / o.sum()
        dof = (o.shape[0] - 1) * (o.shape[1] - 1)
        apart = np.abs(o - e) - (np.minimum(0.5, np.abs(o - e)) if dof == 1 else 0)
        r = hypothesis.chi_square_test(spark.createDataFrame(rows), "a", "b").first()
        assert (r.n, r.dof) == (20_000, dof) and r.statistic == pytest.approx((apart**2 / e).sum())
    none = hypothesis.chi_square_test(spark.createDataFrame([("x", None)], "a string, b string"), "a", "b").first()
    assert none.statistic is None and none.p_value is None


def test_level_grid_has_every_pair(spark, monkeypatch):
    monkeypatch.setattr(profile, "LEVELS_PER_LIST", 7)
    rows = pd.DataFrame({"a": np.arange(200) % 9, "b": np.arange(200) % 50})
    got = profile.level_grid(spark.createDataFrame(rows), "a", "b").toPandas()
    want = pd.crosstab(rows.a, rows.b)
    assert len(got) == want.size and all(want.loc[r.a, r.b] == r["count"] for _, r in got.iterrows())
    assert profile.level_grid(spark.createDataFrame(rows.head(0), "a long, b long"), "a", "b").count() == 0


def test_anova_of_three_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 3.0, 6.0), (3.0, 4.0, 7.0)], "a double, b double, c double")
    r = hypothesis.anova_test(df, ["a", "b", "c"]).first()
    # between groups 26 over 2, within groups 6 over 6
    assert r.f_statistic == pytest.approx(13.0) and (r.df_between, r.df_within) == (2, 6)
    assert r.p_value == pytest.approx((1 + 2 * 13 / 6) ** -3)  # the F distribution with 2 degrees above has a closed form


def test_shapiro_wilk_of_published_weights(spark):
    # weights of eleven men, the worked example of Shapiro and Wilk (1965): W = 0.79
    men = [148.0, 154.0, 158.0, 160.0, 161.0, 162.0, 166.0, 170.0, 182.0, 195.0, 236.0]
    r = hypothesis.shapiro_wilk(spark.createDataFrame([(x,) for x in men], "w double"), ["w"]).first()
    assert r.n == 11 and r.w_statistic == pytest.approx(0.79, abs=0.005)
    assert r.p_value == pytest.approx(0.0067, abs=0.001) and not r.is_normal


def test_quality_facts_measure_only_what_is_asked(spark):
    df = spark.createDataFrame([("a@b.org", 1), ("x", 1), (None, 1), ("x", 1)], "mail string, n int")
    facts = quality.quality_facts(df.select("mail"), measures=quality.MEASURES["email"])
    assert (facts.columns[0].present, facts.columns[0].email_ok, facts.columns[0].distinct, facts.distinct_rows) == (3, 1, 0, 4)
    every = quality.quality_facts(df)
    assert (every.columns[0].distinct, every.columns[0].missing, every.distinct_rows) == (2, 1, 3)
