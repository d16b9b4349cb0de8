"""Batch jobs and reports.

Each module defines functions over DataFrames or storage locations, followed by the ``(spark, data_dir)`` query entry
points that apply them to a data directory. Queries that write tables do so in a new working directory.
"""
