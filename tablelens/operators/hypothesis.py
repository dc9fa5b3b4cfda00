"""Hypothesis tests where each sample is a column: t, chi-square, ANOVA, Shapiro-Wilk.

Test statistics are aggregates; p-values come from the distribution
functions in :mod:`tablelens.functions.distributions`, evaluated in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.functions.distributions import chi2_upper, f_upper, normal_quantile, normal_upper, t_two_sided
from tablelens.operators.ordering import expand_positions, prefix_sum
from tablelens.operators.profile import melt_numeric

ALPHA = 0.05


def t_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Independent two-sample t-test with pooled variance (NULL/NaN dropped per column)."""
    x, y = as_double(df, a), as_double(df, b)
    s = df.agg(
        F.count(x).alias("n1"), F.count(y).alias("n2"), F.avg(x).alias("mean1"), F.avg(y).alias("mean2"),
        F.var_samp(x).alias("v1"), F.var_samp(y).alias("v2"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    dof = n1 + n2 - 2
    pooled = ((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2")) / dof
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(pooled * (1 / n1 + 1 / n2)))
    p = t_two_sided(t, dof)
    return s.select(
        "n1", "n2", "mean1", "mean2", t.alias("t_statistic"), dof.cast("long").alias("df"),
        p.alias("p_value"), (p < ALPHA).alias("significant"),
    )


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of independence over all level pairs; Yates correction when dof = 1.

    Only pairs that occur are counted. A pair that doesn't adds its expected count
    to the statistic, and all expected counts add up to the number of rows.
    """
    both = df.select(col(a).alias("a"), col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = both.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows, columns = (pairs.groupBy(x).agg(F.sum("o").alias(f"n_{x}")) for x in "ab")
    of_rows = rows.agg(F.sum("n_a").alias("n"), F.count(F.lit(1)).alias("k_a"), F.sum(1 / F.col("n_a")).alias("inverse_a")).first()
    of_columns = columns.agg(F.count(F.lit(1)).alias("k_b"), F.sum(1 / F.col("n_b")).alias("inverse_b")).first()
    n, dof = F.lit(of_rows.n), F.lit((of_rows.k_a - 1) * (of_columns.k_b - 1))
    e = F.col("n_a") * F.col("n_b") / n
    found = pairs.join(rows, "a").join(columns, "b").agg(F.sum(F.pow(F.col("o") - e, 2) / e).alias("seen"), F.sum(e).alias("expected"), F.max(F.abs(F.col("o") - e)).alias("off"))
    # the four cells of a 2 x 2 table are all equally far from their expected counts
    corrected = F.pow(F.col("off") - F.least(F.lit(0.5), F.col("off")), 2) * n * F.lit(of_rows.inverse_a) * F.lit(of_columns.inverse_b)
    statistic = F.when(dof == 1, corrected).otherwise(F.col("seen") + F.greatest(n - F.col("expected"), F.lit(0.0)))
    stat = found.select(n.cast("long").alias("n"), statistic.alias("statistic"), F.when(n.isNotNull(), dof).cast("long").alias("dof"))
    p = chi2_upper(F.col("statistic"), F.col("dof"))
    return stat.select("n", "statistic", "dof", p.alias("p_value"), (p < ALPHA).alias("significant"))


def anova_test(df: DataFrame, columns: list[str]) -> DataFrame:
    """One-way F test with each column's values as one group."""
    long = melt_numeric(df, columns).where(F.col("value").isNotNull())
    groups = long.groupBy("column_name").agg(
        F.count("value").cast("double").alias("n"), F.avg("value").alias("m"), F.var_samp("value").alias("v")
    )
    k = len(columns)
    s = groups.agg(
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.col("m")).alias("total"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("sq"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).alias("ssw"),
    )
    ssb = F.col("sq") - F.col("total") * F.col("total") / F.col("N")
    d1, d2 = F.lit(k - 1).cast("double"), F.col("N") - k
    f = F.try_divide(ssb / d1, F.col("ssw") / d2)
    p = f_upper(f, d1, d2)
    return s.select(
        f.alias("f_statistic"), d1.cast("long").alias("df_between"), d2.cast("long").alias("df_within"),
        p.alias("p_value"), (p < ALPHA).alias("significant"),
    )


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value,
# lowest order first, as published with algorithm AS R94.
SW_LAST = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_SECOND_LAST = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_SMALL_GAMMA = (-2.273, 0.459)
SW_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_SMALL_LOGSD = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_LARGE_LOGSD = (-0.4803, -0.082676, 0.0030302)
# Sample size up to which the p-value approximation is calibrated.
SW_CALIBRATED_N = 5000


def _poly_expr(coefs, x: Column) -> Column:
    out = F.lit(0.0)
    for p, c in enumerate(coefs):
        out = out + F.lit(c) * F.pow(x, p)
    return out


def shapiro_wilk(df: DataFrame, columns: list[str]) -> DataFrame:
    """Shapiro-Wilk W and its p-value per column (columns with n <= 3 give no row).

    Values are counted, ranked by range-partitioned prefix sums and expanded to
    their sorted positions i; with m_i the expected normal order statistics,
    one aggregate collects sum(m_i^2), sum(m_i * x_(i)) over the middle
    positions and the four extreme order statistics, from which Royston's
    weights give W.
    """
    long = melt_numeric(df, columns).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "ord", "value").agg(F.count(F.lit(1)).alias("c"))
    n_col = counts.groupBy("column_name").agg(F.sum("c").alias("n"))
    ranked = prefix_sum(counts, ["column_name"], ["value"], "c", out="before").join(n_col, "column_name")
    ranked = ranked.where(F.col("n") > 3)
    pos = expand_positions(ranked, "before", "c")
    n = F.col("n").cast("double")
    m = normal_quantile((F.col("pos") - 0.375) / (n + 0.25))
    middle_lo = F.when(F.col("n") > 5, 3).otherwise(2)
    middle_hi = F.col("n") + 1 - middle_lo
    pos = pos.withColumn("m", m)
    m = F.col("m")
    agg = pos.groupBy("column_name", "ord", "n").agg(
        F.sum(m * m).alias("mm"),
        F.sum(F.when((F.col("pos") >= middle_lo) & (F.col("pos") <= middle_hi), m * F.col("value"))).alias("sm"),
        F.max(F.when(F.col("pos") == 1, F.col("value"))).alias("x1"),
        F.max(F.when(F.col("pos") == 2, F.col("value"))).alias("x2"),
        F.max(F.when(F.col("pos") == F.col("n") - 1, F.col("value"))).alias("xn1"),
        F.max(F.when(F.col("pos") == F.col("n"), F.col("value"))).alias("xn"),
    )
    ss = long.groupBy("column_name").agg((F.var_pop("value") * F.count("value")).alias("ss"))
    agg = agg.join(ss, "column_name")
    u = 1.0 / F.sqrt(n)
    # as columns, since the formulas below repeat them
    agg = agg.withColumns({"m_n": normal_quantile((n - 0.375) / (n + 0.25)), "m_n1": normal_quantile((n - 1 - 0.375) / (n + 0.25))})
    m_n, m_n1 = F.col("m_n"), F.col("m_n1")
    a_n = m_n / F.sqrt(F.col("mm")) + _poly_expr(SW_LAST, u)
    a_n1 = m_n1 / F.sqrt(F.col("mm")) + _poly_expr(SW_SECOND_LAST, u)
    big = F.col("n") > 5
    phi = F.when(
        big, (F.col("mm") - 2 * m_n * m_n - 2 * m_n1 * m_n1) / (1 - 2 * a_n * a_n - 2 * a_n1 * a_n1)
    ).otherwise((F.col("mm") - 2 * m_n * m_n) / (1 - 2 * a_n * a_n))
    ends = F.when(
        big, a_n * (F.col("xn") - F.col("x1")) + a_n1 * (F.col("xn1") - F.col("x2"))
    ).otherwise(a_n * (F.col("xn") - F.col("x1")))
    numerator = ends + F.coalesce(F.col("sm"), F.lit(0.0)) / F.sqrt(phi)
    w = F.least(F.lit(1.0), F.try_divide(numerator * numerator, F.col("ss")))
    out = agg.withColumn("w", w)
    w1 = F.log(1 - F.col("w"))
    gamma = _poly_expr(SW_SMALL_GAMMA, n)
    small_z = (-F.log(gamma - w1) - _poly_expr(SW_SMALL_MEAN, n)) / F.exp(_poly_expr(SW_SMALL_LOGSD, n))
    ln = F.log(n)
    large_z = (w1 - _poly_expr(SW_LARGE_MEAN, ln)) / F.exp(_poly_expr(SW_LARGE_LOGSD, ln))
    p = (
        F.when(F.col("w") >= 1.0, F.lit(1.0))
        .when((F.col("n") <= 11) & (w1 >= gamma), F.lit(0.0))
        .when(F.col("n") <= 11, normal_upper(small_z))
        .otherwise(normal_upper(large_z))
    )
    return out.orderBy("ord").select(
        "column_name", F.col("n").cast("long").alias("n"), F.col("w").alias("w_statistic"), p.alias("p_value"),
        (p > ALPHA).alias("is_normal"), (F.col("n") <= SW_CALIBRATED_N).alias("p_reliable"),
    )
