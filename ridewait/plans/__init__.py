"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

A query connects tables to operators and jobs. If a job reads files or a topic, the query first
stages the table in that format in the shared workspace. Most queries have a reference SQL
definition alongside them, which the tests run on DuckDB.
"""
