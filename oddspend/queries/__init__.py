"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
SQL, which the tests use as a reference implementation.
"""
