"""Batch jobs.  Each ``run_*`` function takes ``(spark, tables_dir)`` and
reads the tables it needs from ``tables_dir``; the functions without the
prefix take DataFrames and return lazy plans."""
