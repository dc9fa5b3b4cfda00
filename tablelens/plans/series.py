"""Daily sales series jobs per store, and ordering of the customer sign-up dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import parse_date
from tablelens.operators import series
from tablelens.operators.ordering import row_positions
from tablelens.sources.tables import read_table

# Layouts accepted for customer sign-up dates when ordering by them.
SIGNUP_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss")


def store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_series(read_table(spark, base_dir, "daily_metrics"), "store_id", "day", "sales")


def time_series_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.series_summary(store_sales(spark, base_dir), "store_id")


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.moving_average(store_sales(spark, base_dir), "store_id", 7).select("store_id", "day", "value", "ma7")


def weekly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.weekly_seasonality(store_sales(spark, base_dir), "store_id")


def linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.linear_forecast(store_sales(spark, base_dir), "store_id", horizon=10)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors that the ten-step sales forecast would have made on every past day, per store and step."""
    return series.forecast_errors(store_sales(spark, base_dir), "store_id", horizon=10)


def store_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.iqr_anomalies(store_sales(spark, base_dir), "store_id")


def store_sales_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = series.two_factor_regression(read_table(spark, base_dir, "daily_metrics"), "store_id", "sales", "marketing_spend", "competitor_price")
    return fit.select("store_id", "n", "intercept", F.col("coef_marketing_spend").alias("coef_marketing"),
                      F.col("coef_competitor_price").alias("coef_competitor"), "r2")


def insight_trend(spark: SparkSession, base_dir: str, strong: float = 0.8, moderate: float = 0.5) -> DataFrame:
    """Stores whose sales trend explains enough variance: strong or moderate."""
    s = time_series_analysis(spark, base_dir)
    band = F.when(F.col("r2") >= strong, "strong").when(F.col("r2") >= moderate, "moderate")
    return s.select("store_id", band.alias("strength"), "direction", "r2", F.col("slope").alias("rate")).where(F.col("strength").isNotNull())


def order_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ordered by parsed sign-up time, numbered from 0."""
    df = read_table(spark, base_dir, "customer_records")
    parsed = df.select("record_id", parse_date(F.col("signup_date"), SIGNUP_FORMATS).alias("signup_ts")).where(F.col("signup_ts").isNotNull())
    return row_positions(parsed, ["signup_ts", "record_id"]).select("position", "record_id", "signup_ts")


# Reference SQL (DuckDB dialect) for the per-store series jobs, used by the tests.

_SERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_metrics),
v AS (
  SELECT store_id, day, avg(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS value
  FROM d GROUP BY store_id, day HAVING avg(CASE WHEN isnan(sales) THEN NULL ELSE sales END) IS NOT NULL
),
p AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY day) - 1 AS pos FROM v)
"""

LINEAR_FORECAST_SQL = _SERIES_SQL + """,
f AS (SELECT store_id, count(*) AS n, regr_slope(value, pos) AS slope, regr_intercept(value, pos) AS intercept
      FROM p GROUP BY store_id HAVING count(*) >= 10)
SELECT store_id, CAST(step AS INTEGER) AS step, n - 1 + step AS position, intercept + slope * (n - 1 + step) AS forecast
FROM f CROSS JOIN range(1, 11) t(step)
"""

FORECAST_BACKTEST_SQL = _SERIES_SQL + """,
f AS (SELECT m.store_id, m.pos AS m, regr_slope(h.value, h.pos) AS slope, regr_intercept(h.value, h.pos) AS intercept
      FROM p m JOIN p h ON h.store_id = m.store_id AND h.pos < m.pos WHERE m.pos >= 10 GROUP BY m.store_id, m.pos),
e AS (SELECT store_id, p.pos - m + 1 AS step, intercept + slope * p.pos - value AS error
      FROM f JOIN p USING (store_id) WHERE p.pos BETWEEN m AND m + 9)
SELECT store_id, CAST(step AS INTEGER) AS step, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS rmse
FROM e GROUP BY store_id, step
"""

MOVING_AVERAGE_SQL = _SERIES_SQL + """
SELECT store_id, day, value,
       CASE WHEN pos >= 6 THEN avg(value) OVER (PARTITION BY store_id ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7
FROM p
"""

WEEKLY_SEASONALITY_SQL = _SERIES_SQL + """
SELECT store_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday, avg(value) AS mean_value, count(*) AS points
FROM p WHERE store_id IN (SELECT store_id FROM p GROUP BY store_id HAVING count(*) >= 24)
GROUP BY store_id, weekday
"""

ORDER_SERIES_SQL = r"""
WITH p AS (
  SELECT record_id,
         coalesce(try_strptime(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS signup_ts
  FROM customer_records
)
SELECT row_number() OVER (ORDER BY signup_ts, record_id) - 1 AS position, record_id, signup_ts
FROM p WHERE signup_ts IS NOT NULL
"""

STORE_ANOMALY_DAYS_SQL = _SERIES_SQL + """,
q AS (SELECT store_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM p GROUP BY store_id)
SELECT store_id, day, value, CASE WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'low' END AS side,
       q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM p JOIN q USING (store_id)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

STORE_SALES_DRIVERS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM daily_metrics
), r AS (
  SELECT store_id, sales AS y, marketing_spend AS x1, competitor_price AS x2 FROM d
  WHERE sales IS NOT NULL AND NOT isnan(sales) AND marketing_spend IS NOT NULL AND NOT isnan(marketing_spend)
    AND competitor_price IS NOT NULL AND NOT isnan(competitor_price)
), m AS (
  SELECT store_id, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         covar_pop(x1, x1) AS c11, covar_pop(x2, x2) AS c22, covar_pop(x1, x2) AS c12,
         covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, var_pop(y) AS cyy
  FROM r GROUP BY store_id
), b AS (
  SELECT *, (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1, (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2
  FROM m WHERE n >= 3 AND c11 * c22 > 0 AND c11 * c22 - c12 * c12 > 1e-12 * c11 * c22
)
SELECT store_id, n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_marketing, b2 AS coef_competitor,
       CASE WHEN cyy > 0 THEN (b1 * c1y + b2 * c2y) / cyy END AS r2
FROM b
"""

INSIGHT_TREND_SQL = _SERIES_SQL + """,
t AS (SELECT store_id, regr_slope(value, pos) AS slope, corr(value, pos) AS r FROM p GROUP BY store_id)
SELECT store_id, CASE WHEN r * r >= 0.8 THEN 'strong' ELSE 'moderate' END AS strength,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction,
       r * r AS r2, slope AS rate
FROM t WHERE r * r >= 0.5
"""
