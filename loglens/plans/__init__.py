"""Named batch jobs over a folder of tables, each taking ``(spark, folder)``.

Each function reads the tables it needs from ``folder`` (one
``<name>.parquet`` per table) and returns the job's result as a DataFrame.
Modules hold, beside some jobs, a DuckDB SQL statement of the same result
used by the test suite as an independent check.
"""
