"""Time-series summaries: trend on position, moving averages, weekday pattern, forecasts.

A series is keyed (for example by store): each key's points are bounded by
the calendar (one per day), so per-key windows stay small even when there
are many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.distributions import t_two_sided


def daily_series(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``(key, day, value, position)``: exact repeated rows once, the day's value the
    mean of its non-null values, days without one dropped, positions 0..n-1 by day."""
    v = F.nanvl(col(value).cast("double"), F.lit(None).cast("double"))
    per_day = (
        df.distinct()
        .groupBy(col(key).alias(key), col(day).alias(day))
        .agg(F.avg(v).alias("value"))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy(key).orderBy(day)
    return per_day.withColumn("position", (F.row_number().over(w) - 1).cast("long"))


def trend_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value for zero correlation/slope with t on n-2 degrees of freedom."""
    n = n.cast("double")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    t = r * F.sqrt((n - 2) / (1 - r * r))
    return (
        F.when((n < 3) | r.isNull(), F.lit(None).cast("double"))
        .when(F.abs(r) == 1.0, F.lit(0.0))
        .otherwise(t_two_sided(t, n - 2))
    )


def series_summary(series: DataFrame, key: str, day: str = "day") -> DataFrame:
    """Per key: points, range, moments, least-squares trend on position with r2 and
    p-value, direction, weekday spread and the last 7-point mean."""
    n_w = Window.partitionBy(key)
    s = series.withColumn("_n", F.count(F.lit(1)).over(n_w))
    weekday_means = (
        s.groupBy(key, F.weekday(day).alias("_wd")).agg(F.avg("value").alias("_wm"))
        .groupBy(key).agg(F.stddev_samp("_wm").alias("_wstd"))
    )
    x, y = F.col("position").cast("double"), F.col("value")
    agg = s.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("std"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("_r"),
        F.avg(F.when(F.col("position") >= F.col("_n") - 7, y)).alias("_last7"),
    )
    out = agg.join(weekday_means, key)
    slope = F.col("slope")
    return out.select(
        key, F.col("points").cast("long").alias("points"), "first_day", "last_day", "mean", "std", "min", "max",
        "slope", "intercept",
        (F.col("_r") * F.col("_r")).alias("r2"),
        trend_p_value(F.col("_r"), F.col("points")).alias("p_value"),
        F.when(slope > 0, "increasing").when(slope < 0, "decreasing").when(slope == 0, "stable").alias("direction"),
        (F.abs(slope) > F.col("std") / F.col("points")).alias("strong_trend"),
        (F.col("points") < 30).alias("few_points"),
        F.when(F.col("points") >= 24, F.col("_wstd")).alias("weekday_std"),
        F.when(F.col("points") >= 7, F.col("_last7")).alias("moving_average_last"),
    )


def moving_average(series: DataFrame, key: str, window: int = 7) -> DataFrame:
    """Trailing mean over this and the previous window-1 positions; NULL until full."""
    w = Window.partitionBy(key).orderBy("position").rowsBetween(1 - window, 0)
    return series.withColumn(f"ma{window}", F.when(F.col("position") >= window - 1, F.avg("value").over(w)))


def weekly_seasonality(series: DataFrame, key: str, day: str = "day", min_points: int = 24) -> DataFrame:
    """Mean value per weekday (Monday = 0) for keys with at least ``min_points`` points."""
    n = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_points)
    return (
        series.join(n, key)
        .groupBy(key, F.weekday(day).alias("weekday"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("points"))
    )


def forecast_errors(series: DataFrame, key: str, horizon: int = 10, min_points: int = 10) -> DataFrame:
    """How far off ``linear_forecast`` would have been at every past position, per key and step ahead.

    Each line is fitted on the points before its first forecast alone, as a running
    regression; the values that came true stand beside it in the same window pass.
    """
    order = Window.partitionBy(key).orderBy("position")
    before, ahead = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, horizon - 1)
    x, y = F.col("position").cast("double"), F.col("value")
    fits = series.select(
        key, "position", F.regr_slope(y, x).over(before).alias("slope"), F.regr_intercept(y, x).over(before).alias("intercept"),
        F.collect_list("value").over(ahead).alias("actual"),
    ).where(F.col("position") >= min_points)
    steps = fits.select(key, "position", "slope", "intercept", F.posexplode("actual").alias("ahead", "value"))
    error = F.col("intercept") + F.col("slope") * (F.col("position") + F.col("ahead")) - F.col("value")
    return steps.groupBy(key, (F.col("ahead") + 1).cast("int").alias("step")).agg(
        F.count(error).alias("forecasts"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def linear_forecast(series: DataFrame, key: str, horizon: int = 10, min_points: int = 10) -> DataFrame:
    """Extend each key's least-squares line on position ``horizon`` steps ahead."""
    x, y = F.col("position").cast("double"), F.col("value")
    fit = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")
    ).where(F.col("n") >= min_points)
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    pos = F.col("n") - 1 + F.col("step")
    return steps.select(
        key, F.col("step").cast("int").alias("step"), pos.cast("long").alias("position"),
        (F.col("intercept") + F.col("slope") * pos).alias("forecast"),
    )


def iqr_anomalies(series: DataFrame, key: str, day: str = "day") -> DataFrame:
    """Points strictly outside their key's IQR fences (interpolated quartiles)."""
    q = series.groupBy(key).agg(F.percentile("value", [0.25, 0.75]).alias("_q"))
    q = q.select(
        key,
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("fence_low"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("fence_high"),
    )
    j = series.join(q, key)
    out = j.where((F.col("value") < F.col("fence_low")) | (F.col("value") > F.col("fence_high")))
    return out.select(
        key, day, "value", F.when(F.col("value") > F.col("fence_high"), "high").otherwise("low").alias("side"),
        "fence_low", "fence_high",
    )


def two_factor_regression(df: DataFrame, key: str, y: str, x1: str, x2: str) -> DataFrame:
    """Per key ordinary least squares of y on x1 and x2 with intercept, from
    centred second moments (one aggregate): coefficients solve the 2x2 normal
    equations; keys with fewer than 3 rows or a singular design give no row."""
    Y, X1, X2 = (F.nanvl(col(c).cast("double"), F.lit(None).cast("double")) for c in (y, x1, x2))
    rows = df.distinct().where(Y.isNotNull() & X1.isNotNull() & X2.isNotNull())
    Y, X1, X2 = (F.nanvl(col(c).cast("double"), F.lit(None).cast("double")) for c in (y, x1, x2))
    m = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(Y).alias("my"), F.avg(X1).alias("m1"), F.avg(X2).alias("m2"),
        F.covar_pop(X1, X1).alias("c11"), F.covar_pop(X2, X2).alias("c22"), F.covar_pop(X1, X2).alias("c12"),
        F.covar_pop(X1, Y).alias("c1y"), F.covar_pop(X2, Y).alias("c2y"), F.var_pop(Y).alias("cyy"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    scale = F.col("c11") * F.col("c22")
    b1 = (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det
    b2 = (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det
    fit = m.where((F.col("n") >= 3) & (det > 1e-12 * scale) & (scale > 0))
    fit = fit.withColumn("b1", b1).withColumn("b2", b2)
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    return fit.select(
        key, F.col("n").cast("long").alias("n"),
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_" + x1), F.col("b2").alias("coef_" + x2),
        F.when(F.col("cyy") > 0, explained / F.col("cyy")).alias("r2"),
    )
