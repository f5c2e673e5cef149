"""Predefined jobs that run on a directory of the shop's tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules define the same results in DuckDB SQL, as independent reference implementations that the
tests compare the jobs against.

The jobs in :mod:`clickyard.plans.upkeep` operate on an existing, caller-supplied table instead.
"""
