"""Predefined queries over a data folder. Each is a function that takes ``(spark, data_dir)``.

Queries that write tables or reports use a new folder under ``spark.checkpoint.dir`` and return the
written data. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the
tests use as a reference implementation.
"""
