import itertools

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import correlation


def kendall_brute(x, y):
    n = len(x)
    conc = disc = tx = ty = 0
    for i, j in itertools.combinations(range(n), 2):
        dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        if dx == 0:
            tx += 1
        if dy == 0:
            ty += 1
        if dx * dy > 0:
            conc += 1
        elif dx * dy < 0:
            disc += 1
    n0 = n * (n - 1) / 2
    return (conc - disc) / np.sqrt((n0 - tx) * (n0 - ty))


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.RandomState(7)
    a = rng.randint(0, 12, 300).astype(float)  # many ties
    b = a * 0.5 + rng.normal(0, 2, 300)
    c = -a + rng.randint(0, 3, 300)
    b[::17] = np.nan
    c[::23] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "k": np.ones(300)})
    return pdf, spark.createDataFrame(pdf)


def test_pairs_match_pandas_and_brute_force(frame):
    pdf, df = frame
    got = {(r["col_a"], r["col_b"]): r for r in correlation.correlation_analysis(df, ["a", "b", "c"]).collect()}
    for a, b in [("a", "b"), ("a", "c"), ("b", "c")]:
        sub = pdf[[a, b]].dropna()
        row = got[(a, b)]
        assert row["n"] == len(sub)
        assert row["pearson"] == pytest.approx(sub[a].corr(sub[b]), abs=1e-12)
        assert row["spearman"] == pytest.approx(sub[a].rank().corr(sub[b].rank()), abs=1e-12)
        assert row["kendall"] == pytest.approx(kendall_brute(sub[a].to_numpy(), sub[b].to_numpy()), abs=1e-12)


def test_kendall_of_sets_cut_several_times(spark):
    rng = np.random.RandomState(11)
    x = rng.randint(0, 400, 1500).astype(float)
    x[::3] = 7.0  # a third of the rows share one value, which no strip may split
    y = np.where(rng.rand(1500) < 0.2, 3.0, np.round(x + rng.normal(0, 90, 1500)))
    points = spark.createDataFrame(pd.DataFrame({"pair": 0, "x": x, "y": y})).selectExpr("int(pair) pair", "x", "y")
    (row,) = correlation.kendall_pairs(points, task_points=256).collect()
    assert row["kendall"] == pytest.approx(kendall_brute(x, y), abs=1e-12)


def test_first_cut_needs_no_further_ranks(spark, monkeypatch):
    calls, strips = [], correlation._strips
    monkeypatch.setattr(correlation, "_strips", lambda *args: calls.append(args) or strips(*args))
    rng = np.random.default_rng(8)
    x, y = rng.integers(0, 300, 2500).astype(float), rng.normal(size=2500).round(2)
    x[:600] = 7.0
    points = spark.createDataFrame([(0, float(a), float(b)) for a, b in zip(x, y, strict=True)], "pair int, x double, y double")
    (row,) = correlation.kendall_pairs(points, task_points=1024).collect()
    assert row["kendall"] == pytest.approx(kendall_brute(x, y), abs=1e-12)
    assert not calls


def test_input_is_read_once_and_nothing_stays_in_memory(frame, spark, monkeypatch):
    monkeypatch.setattr(correlation.kendall_from_ranks, "__defaults__", (64, None))  # so that the sets are cut, too
    pdf, df = frame
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    rows = correlation.correlation_analysis(df.mapInPandas(counted, df.schema), ["a", "b", "c"]).collect()
    assert len(rows) == 3 and read.value == len(pdf)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept


def test_pairs_without_shared_rows_are_listed(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (2.0, None, float("nan")), (None, 5.0, 1.0), (None, None, None)], "a double, b double, c double")
    got = [tuple(r) for r in correlation.correlation_analysis(df, ["a", "b", "c"]).collect()]
    assert got == [("a", "b", 0, None, None, None, None), ("a", "c", 1, None, None, None, None), ("b", "c", 1, None, None, None, None)]
    got = [tuple(r) for r in correlation.correlation_analysis(df.limit(0), ["a", "b"]).collect()]
    assert got == [("a", "b", 0, None, None, None, None)]


def test_all_pairs_share_one_set_of_sums(frame):
    _, df = frame
    out = correlation.pearson_pairs(df, ["a", "b", "c", "k"], diagonal=True)
    assert [r.pair for r in out.collect()] == list(range(10))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("regr_sxy(") == 1


def test_constant_column_gives_null(frame):
    _, df = frame
    rows = correlation.correlation_analysis(df, ["a", "k"]).collect()
    assert rows[0]["pearson"] is None and rows[0]["strength"] is None


def test_pvalues_diagonal_and_perfect(spark):
    # a perfectly correlated pair gives p = 0; the diagonal is 0 by definition
    df = spark.createDataFrame([(float(i), 2.0 * i, 2.0 * i - 1) for i in range(1, 6)], "a double, b double, c double")
    rows = {(r["col_a"], r["col_b"]): r for r in correlation.correlation_pvalues(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "a")]["p_value"] == 0.0
    assert rows[("a", "b")]["r"] == pytest.approx(1.0) and rows[("a", "b")]["p_value"] == 0.0


def test_pvalue_known_value(spark):
    # r = 0.5 with n = 12: t = 0.5*sqrt(10/0.75) = 1.8257; two-sided p = 0.0979 (t table)
    rng = np.random.RandomState(3)
    x = rng.normal(size=12)
    e = rng.normal(size=12)
    e = e - x * (np.dot(x - x.mean(), e - e.mean()) / np.dot(x - x.mean(), x - x.mean()))
    y = 0.5 * (x - x.mean()) / x.std() + np.sqrt(0.75) * (e - e.mean()) / e.std()
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    row = [r for r in correlation.correlation_pvalues(df, ["x", "y"]).collect() if r["col_a"] != r["col_b"]][0]
    assert row["r"] == pytest.approx(0.5, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.0979, abs=5e-4)
