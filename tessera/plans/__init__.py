"""Whole jobs over the project's tables.

Every public job function takes ``(spark, data_dir)`` (plus keyword parameters with
the documented defaults), reads the tables it needs from ``data_dir`` and returns
its result as a DataFrame.  Jobs that write tables write them
to a fresh run folder under ``spark.checkpoint.dir`` (or to an explicit ``out_dir``,
which must not exist yet: nothing is overwritten) and return the re-read table.  Module-level ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test-suite runs them in DuckDB as independent oracles.
"""
