"""Predefined queries and jobs that run against a *data directory*.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains the tables
declared in :mod:`textscreen.sources.tables`. Queries write any output to a new subdirectory of
the session's shared directory; call the jobs in :mod:`textscreen.plans` to set the output paths.

Each ``*_sql`` module is an independent DuckDB SQL reference implementation, used to verify the
results of the corresponding query module.
"""
