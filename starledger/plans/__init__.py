"""Batch jobs for the sales warehouse.

Each job takes ``(spark, folder)``, where the folder contains the raw tables as Parquet or CSV, and
returns a DataFrame. Jobs that write tables also take an ``output`` folder, which defaults to
scratch space. Each ``*_sql`` module provides DuckDB reference queries for the corresponding jobs;
the tests compare their results.
"""
