"""Reports and jobs, organized as one package per business domain.

Each is a function that takes a SparkSession and a directory of input tables and returns a
DataFrame; options are keyword arguments. Jobs that write additional reports take an
``output_dir``, and jobs that maintain tables take a ``store_dir``. Each package's ``sql`` module
provides equivalent DuckDB queries, which the tests use as a reference implementation.
"""
