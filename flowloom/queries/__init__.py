"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory path and returns a DataFrame. Queries that run a job write to a new
workspace on shared storage and read the result back. ``sql/`` contains the equivalent plain SQL, used by the tests.
"""
