"""Batch jobs over the archived tables.

Most consist of two functions: a parameterized DataFrame transformation, and a CLI entry point that reads a data
directory. Jobs that write take an ``out_dir`` and return what they wrote. The ``.sql`` file named after each job
holds the equivalent DuckDB query, and the tests compare the two results.
"""
