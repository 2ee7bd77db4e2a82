"""Runnable jobs: each reads the platform tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base, **parameters)``. Where a job's result can be
stated in plain SQL, the module also carries that statement as a constant named
``<JOB>_SQL``; it is written for DuckDB over the same tables registered as
views under their own names, and the test-suite compares the two.
"""
