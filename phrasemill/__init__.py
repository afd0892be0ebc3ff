"""phrasemill: phrase frequency tables from web crawls and search logs, on Spark.

The package turns web-archive records and search-log lines into ranked
frequency tables and the analyses built on them.  Everything is a function
from DataFrames to DataFrames, so each step composes with plain PySpark and
lets Catalyst plan the whole job.

Layout:

* ``sources``   – readers and writers: archive files, text lists, search logs,
                  count exports, and the parquet tables.
* ``functions`` – column expressions (text cleaning, splitting, URL and log
                  field parsing) plus the few Arrow UDFs that need Python
                  (HTTP/HTML scanning, entity decoding, URL resolution).
* ``operators`` – table operators: page extraction, phrase counting, the
                  search-log split, sketches, graphs, similarity, models.
* ``plans``     – end-to-end pipelines composed from the operators.
* ``streaming`` – the same pipelines as restartable Structured Streaming jobs.
* ``jobs``      – one ``(spark, folder) -> DataFrame`` entry per job, reading
                  the input tables from ``folder``.
"""

__version__ = "0.1.0"


def _pickle_udfs_by_value() -> None:
    """Serialize this package's UDFs by value, so Python workers on any
    executor can run them without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_udfs_by_value()
