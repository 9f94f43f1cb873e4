"""Queries over the customer-marketing tables, one function per report or job.

Each query function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables as ``<name>.parquet``, and returns a DataFrame.
"""
