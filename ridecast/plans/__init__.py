"""Batch jobs. Each takes a Spark session and a data directory, applies operators to tables and returns the result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent DuckDB queries,
which the tests use as a reference. ``inputs`` and ``tracked_training`` contain shared steps, not jobs.
"""
