"""Runnable batch jobs.

A job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory in the shared scratch space.
A ``.sql`` file named after a job is its DuckDB reference query, which the tests compare against.
"""
