"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Input tables are never modified: a
query that runs a job gives it a new output directory under ``spark.checkpoint.dir`` and returns the
job's output. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
