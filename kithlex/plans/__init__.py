"""Predefined reports over a directory of Parquet tables.

Every report is a function ``(spark, data_dir) -> DataFrame``. If a report can be expressed in plain SQL,
an equivalent DuckDB query named ``<REPORT_NAME>_SQL`` follows the function, and the tests compare their results.
Reports that run a full job use a new directory in the scratch space.
"""
