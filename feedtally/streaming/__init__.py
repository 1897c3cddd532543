"""Structured Streaming jobs.

Each job takes a stream and :class:`~feedtally.config.JobSettings`, runs, and returns its output table. Functions that
take ``(spark, data_dir)`` replay an archived table through a job with empty initial state. Each has a ``.sql`` file of
the same name containing a DuckDB reference query, and the tests compare the two results.
"""
