"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries that persist tables or models
write them to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL
reference implementations, and the tests compare the results of the two.
"""
