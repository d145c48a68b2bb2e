"""End-to-end jobs that read from a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent queries in DuckDB SQL.
"""
