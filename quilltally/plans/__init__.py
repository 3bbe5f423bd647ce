"""Batch jobs, organised by subject area.

A *job* takes ``(spark, source)`` and keyword options, and returns a DataFrame. Its underlying
transformations take and return DataFrames. A ``.sql`` file named after the job provides a reference
query in DuckDB SQL, and the tests compare the two results.
"""
