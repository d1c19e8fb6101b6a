"""aftershock: measure how a shock series moves public indicators, on Spark.

The library cleans raw extracts into dated series, aligns them on a calendar,
fills short gaps, scores each value's excess over a trailing or seasonal
baseline, and relates indicators through correlation and least squares.
Every step is a DataFrame operator keyed by series (jurisdiction, district,
industry, ...), so many series are processed at once.

Layout:
    functions/  column expressions (count text, dates, p-scores, distributions)
    sources/    reading extracts, the calendar spine, report and table sinks
    operators/  keyed DataFrame operators (periods, windows, excess, statistics)
    plans/      end-to-end reports and studies over the raw extracts
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks (Pandas UDFs,
    ``mapInPandas``) run on executors that do not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
