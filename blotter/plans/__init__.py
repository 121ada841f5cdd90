"""Spark jobs, grouped by subject area.

A job is a function that takes DataFrames or paths and returns a DataFrame. Its ``run_NAME(spark, data_dir)`` entry point
runs it with standard arguments on a directory of tables and writes any output to a new scratch directory.
"""
