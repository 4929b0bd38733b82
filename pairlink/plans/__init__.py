"""Batch jobs over a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. A job module's
``*_sql`` counterpart defines DuckDB reference queries; the tests verify that the results match.
"""
