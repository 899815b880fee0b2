"""Predefined queries over a folder of input tables.

Every query takes ``(spark, folder)`` and returns a flat DataFrame. Queries that run a full job
write to a new folder under ``spark.checkpoint.dir``; call the job in ``ledgerloom.plans`` or
``ledgerloom.streaming`` directly to choose the output path. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as reference implementations.
"""
