"""Predefined plans that run each operator and job against a directory of input tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans never write
to ``data_dir``: job tables are created in a new directory under ``spark.checkpoint.dir``. Plans
that can be expressed in SQL have a DuckDB reference query, and the tests compare the two results.
"""
