"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

The tables are declared in :mod:`rankfactor.sources.tables`. Queries that save output write it to
a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL
queries, which the tests use as a reference.
"""
