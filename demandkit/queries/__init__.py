"""Predefined queries over the standard warehouse tables.

Every query takes a SparkSession and the warehouse directory, and returns a DataFrame. Its other parameters have
defaults. Queries that write tables accept ``output_dir``, defaulting to a new directory under ``spark.checkpoint.dir``.

Most queries have a companion ``.sql`` file of the same name. It contains a simpler reference implementation in plain
DuckDB SQL, and the tests compare the results of the two.
"""
