"""hitlex: Spark jobs for ranked hit charts and the lyrics attached to them.

The library turns crawled chart pages, lyrics pages and analyser token rows into
structured chart entries, cleaned lyrics texts, linked token tables and the
reports built on them (word frequencies, rank shifts, vocabulary sizes, artist
grids and vote leaderboards).  Every job is a lazy Spark DataFrame plan.
"""

__version__ = "0.1.0"

try:
    # Ship this package's code by value with the Python UDFs that use it, so
    # executors run them without having the package installed.
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # older cloudpickle without by-value support
    pass
