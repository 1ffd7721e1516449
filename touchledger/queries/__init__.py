"""Built-in reports, each taking a SparkSession and a directory of Parquet tables.

Each ``*_sql`` module holds DuckDB reference queries for the matching report module, written for
clarity rather than scale. The tests compare the results of the two implementations.
"""
