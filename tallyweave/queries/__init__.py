"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write output use a unique path under the shared folder. Each module has a companion `*_sql` module with
equivalent DuckDB SQL, independent of the library, that the tests use as a reference.
"""
