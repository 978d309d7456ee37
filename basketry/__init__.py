"""basketry: marketplace analytics as Spark DataFrame jobs.

Every job is a function over DataFrames (or over a folder of Parquet tables)
that handles all zones, stores, users and workers at once.  Sub-packages:

- ``sources``    reading, checking, ingesting and writing tables
- ``functions``  column expressions: local time, calendar, text cleaning, tiers
- ``operators``  reusable relational, statistical and model building blocks
- ``plans``      the analytics jobs themselves, one function per result table
- ``streaming``  Structured Streaming versions of the hourly order jobs
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers,
    so executors run grouped-map and batch functions without the package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_functions_by_value()
