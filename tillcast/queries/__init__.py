"""Predefined queries over a directory containing the shop's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql``
module with DuckDB reference SQL, and the tests compare their results.
"""
