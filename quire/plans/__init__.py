"""Prebuilt jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist output also take
``out`` (a directory) or ``namespace`` (a catalog schema); if omitted, they write to a new directory
under ``spark.checkpoint.dir``. Pass the same location again to resume or update.

Each ``*_sql`` module holds DuckDB SQL reference implementations that the tests compare the jobs against.
"""
