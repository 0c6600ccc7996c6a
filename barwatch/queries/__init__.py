"""Predefined queries over a directory of landed tables, each called as ``query(spark, data_dir)``.

Queries that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
