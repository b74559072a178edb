"""Predefined queries. Each takes a SparkSession and a folder of raw tables and returns a DataFrame.

Queries that write tables use a temporary lake. To persist the tables, run the underlying job against your own lake.

Each query module has a companion ``_sql`` module with reference implementations in plain DuckDB SQL, which are not
optimized for scale. The tests compare the query results against these references.
"""
