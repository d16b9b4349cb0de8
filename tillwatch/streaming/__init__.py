"""Structured Streaming jobs for the live feed.

Each ``start_*`` function takes a stream of raw messages and a ``Schedule``, and returns the running query. The
predefined queries that take ``(spark, data_dir)`` replay a stored feed through those same functions, stopping and
restarting the streams during the replay.
"""
