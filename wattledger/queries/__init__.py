"""Built-in queries. Each takes a SparkSession and a data directory of Parquet tables, and returns a DataFrame.

Queries that run a job use a :class:`~wattledger.queries.sandbox.Sandbox` and do not modify the
data directory. Each module's companion ``<module>_sql`` contains the equivalent DuckDB SQL.
"""
