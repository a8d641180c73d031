"""Job entry points, each taking a SparkSession, a source data directory and optional settings.

Each subpackage contains the jobs for one domain, along with DuckDB reference queries that define
their expected output in plain SQL. The tests compare the jobs against these queries.
"""
