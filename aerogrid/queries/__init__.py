"""Predefined queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds the input tables of :mod:`aerogrid.sources.tables` and is never written to.
A query that runs a job gives it a new folder under ``spark.checkpoint.dir`` and returns the
job's output. To choose the output paths, call :mod:`aerogrid.plans` or
:mod:`aerogrid.streaming` directly.

Queries never read the wall clock. Time-dependent queries take the time as an argument, defaulting
to :data:`AS_OF`, so results are reproducible.
"""

from datetime import datetime

AS_OF = datetime(2026, 3, 28, 12)
