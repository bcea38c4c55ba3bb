"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries use the fixed dates in ``dates`` and write any output to a new directory on shared storage.
To use other dates or paths, call the underlying jobs and operators directly.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. That SQL is written for
clarity rather than scale, and the tests use it as the reference implementation.
"""
