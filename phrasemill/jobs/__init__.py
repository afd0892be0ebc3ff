"""Job entry points: ``job(spark, folder) -> DataFrame``.

Each job reads its input tables (parquet) from ``folder`` and returns its
result table.  Jobs set the session time zone to UTC, because every date in
the data is a UTC date.
"""
