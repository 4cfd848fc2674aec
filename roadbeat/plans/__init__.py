"""Predefined entry points that run jobs and reports on a directory of tables.

Every plan is a function of ``(spark, data_dir)`` that loads the tables, runs one job or report and returns its
result. Jobs write any output under the shared scratch directory. Where a result can be expressed in SQL, a DuckDB
reference query is defined next to the plan, and the tests check that both return the same result.
"""
