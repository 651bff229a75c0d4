"""Named jobs: each reads the tables it needs from a data folder and runs one report.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Where the result can
be stated in plain SQL, the module also holds that SQL as a constant (named
``<JOB>_SQL``) over tables registered under their own names; the test suite runs
it in DuckDB and compares.
"""
