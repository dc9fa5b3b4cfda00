import math

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import profile

# Known results of the descriptive analysis of 50 draws from N(1000, 200)
# (numpy RandomState(42)); pandas/numpy conventions.
GOLDEN = {
    "mean": 954.9052189487721,
    "std": 186.7337563766223,
    "q1": 827.8041782520829,
    "median": 953.1709668327485,
    "q3": 1067.255110065033,
    "skewness": 0.14017158076560424,
    "kurtosis": -0.37176465738013054,
    "std_error": 26.408141082069267,
    "ci_low": 903.1452624279164,
    "ci_high": 1006.6651754696279,
    "iqr_low": 468.62778053265777,
    "iqr_high": 1426.431507784458,
}
GOLDEN_HISTOGRAM = [2, 2, 3, 2, 3, 1, 1, 8, 2, 5, 3, 5, 3, 2, 3, 1, 0, 1, 2, 1]


@pytest.fixture(scope="module")
def sales(spark):
    rng = np.random.RandomState(42)
    pdf = pd.DataFrame({
        "sales": rng.normal(1000, 200, 50),
        "marketing_spend": rng.normal(500, 100, 50),
        "revenue": rng.normal(5000, 1000, 50),
    })
    return spark.createDataFrame(pdf)


def test_describe_matches_known_results(sales):
    row = {r["column_name"]: r for r in profile.describe(sales, ["sales", "marketing_spend"]).collect()}["sales"]
    for key, value in GOLDEN.items():
        assert math.isclose(row[key], value, rel_tol=1e-9), key
    assert row["outlier_count"] == 0


def test_histogram_matches_known_counts(sales):
    rows = profile.histogram(sales, "sales", bins=20).collect()
    assert [r["count"] for r in rows] == GOLDEN_HISTOGRAM
    assert [r["bin"] for r in rows] == list(range(1, 21))


def test_describe_handles_nan_null_constant_and_empty(spark):
    # nulls, NaN, a constant column and an all-null column
    pdf = pd.DataFrame({"a": [1.0, np.nan, 3.0, None, 5.0], "c": [2.0] * 5, "e": [None] * 5})
    df = spark.createDataFrame(pdf, "a double, c double, e double")
    rows = {r["column_name"]: r for r in profile.describe(df, ["a", "c", "e"]).collect()}
    assert rows["a"]["count"] == 3 and rows["a"]["mean"] == 3.0
    assert rows["c"]["skewness"] == 0.0 and rows["c"]["kurtosis"] == 0.0
    assert rows["e"]["count"] == 0 and rows["e"]["mean"] is None


def test_duplicate_rows_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (2, 1.0, "x")], "k int, v double, s string")
    r = profile.duplicate_rows(df).first()
    assert (r["rows"], r["distinct_rows"], r["duplicate_rows"]) == (3, 2, 1)


def test_describe_categorical_ties_and_empty(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("",), (None,)], "t string")
    r = profile.describe_categorical(df, ["t"]).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (5, 3, "a", 2)


def test_level_grid_keeps_zero_cells(spark):
    df = spark.createDataFrame([("x", True), ("y", False), (None, True)], "a string, b boolean")
    got = {(r["a"], r["b"]): r["count"] for r in profile.level_grid(df, "a", "b").collect()}
    assert got == {("x", True): 1, ("x", False): 0, ("y", True): 0, ("y", False): 1}


def test_ranked_quartiles_equal_exact(spark):
    rng = np.random.RandomState(11)
    pdf = pd.DataFrame({"a": rng.randint(0, 20, 400).astype(float), "b": rng.normal(size=400)})
    pdf.loc[::7, "b"] = np.nan
    df = spark.createDataFrame(pdf)
    exact = {r["column_name"]: r for r in profile.describe(df, ["a", "b"], quantiles="exact").collect()}
    ranked = {r["column_name"]: r for r in profile.describe(df, ["a", "b"], quantiles="ranked").collect()}
    for c in ("a", "b"):
        for k in ("q1", "median", "q3", "outlier_count"):
            assert ranked[c][k] == pytest.approx(exact[c][k], abs=1e-12), (c, k)
        assert ranked[c]["median"] == pytest.approx(pdf[c].median())


def test_histogram_last_bins_match_numpy(spark):
    rng = np.random.RandomState(8)
    x = np.concatenate([rng.uniform(0, 10, 500), [9.99, 9.7, 10.0]])
    df = spark.createDataFrame(pd.DataFrame({"x": x}))
    got = [r["count"] for r in profile.histogram(df, "x", bins=20).collect()]
    assert got == np.histogram(x, bins=20)[0].tolist()


def test_counted_values_give_the_same_description(spark):
    rows = [(float(v), 5.0, None) for v in (1, 2, 2, 3, 3, 3, 50)] + [(None, 5.0, None), (float("nan"), 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    want = profile.describe(df, ["a", "b", "c"]).toPandas()
    got = profile.describe_counts(profile.value_counts_by_column(df, ["a", "b", "c"])).toPandas()
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
