"""Batch jobs.

Every job is a function ``job(spark, data_dir, **options)`` that returns its result as a DataFrame.
Jobs that also write tables, models or CSV files take a ``work_dir``. Each ``*_sql`` module contains
DuckDB SQL reference implementations that the tests compare the corresponding jobs against.
"""
