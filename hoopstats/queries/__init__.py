"""Predefined queries: functions of ``(spark, folder)`` that read a dataset folder and return a DataFrame.

The folder is never modified. Queries that demonstrate a job run it on a temporary warehouse in shared scratch
space and report the result. The files in ``sql`` define the expected query results in plain DuckDB SQL.
"""
