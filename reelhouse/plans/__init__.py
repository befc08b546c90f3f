"""Batch jobs and reports for the movie catalogue.

Each job takes a SparkSession and the input data folder and returns a DataFrame. Jobs that write
data also accept an ``output`` folder, which defaults to a new folder on shared storage.
The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
