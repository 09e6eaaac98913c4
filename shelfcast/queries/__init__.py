"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the operators, jobs and streams on the tables in ``sources.tables.INPUT_TABLES``. Queries
that write output use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
reference DuckDB SQL for its sibling module's queries, as far as SQL can express them; the tests
check the query results against it.
"""
