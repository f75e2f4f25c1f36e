"""Runnable jobs.

Each job is a function ``(spark, root, **params) -> DataFrame`` that reads
the stored tables under ``root`` (``<root>/<table>.parquet``), runs one
query or maintenance job, and returns its result.  Parameters that a
deployment would pass explicitly (``now``, time ranges, symbols) default to
values derived from the tables themselves, so every job can be run against
any snapshot of the data.  Jobs that write tables or keep state do so under
a fresh folder below the session's ``spark.checkpoint.dir``.
"""
