"""Named jobs over the project tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily.  Jobs that
must also persist results have a companion ``*_job`` function taking an
output folder.  Module-level ``*_SQL`` constants restate a job's result in
plain SQL over the same tables; the test-suite runs them in DuckDB and
compares.
"""
