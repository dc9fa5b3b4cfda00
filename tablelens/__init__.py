"""tablelens: table understanding and preparation on Spark.

Operators take DataFrames and return DataFrames: cleaning steps, column
profiles, data-quality scores, correlations, hypothesis tests, time-series
summaries, models, anomaly detection, rule-based findings, chart-ready
aggregates and event monitoring, in batch or as Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Serialize this package's functions by value inside Python UDFs, so Spark's
    Python workers run them without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
