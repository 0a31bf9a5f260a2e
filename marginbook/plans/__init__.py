"""Batch jobs, grouped by business domain.

A job is a function of ``(spark, data_dir)`` that reads the source tables from a directory and
returns a DataFrame. Each is paired with a transformation that accepts DataFrames from any source.
"""
