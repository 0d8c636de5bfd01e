"""Built-in jobs that run on a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables do so under ``out``, which defaults to a new directory in ``spark.checkpoint.dir``.
Jobs that can be expressed in SQL have an accompanying DuckDB reference query that the tests compare against.
"""
