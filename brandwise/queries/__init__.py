"""Preconfigured entry points for running each job against a directory of stored tables.

Each function takes ``(spark, sf_dir)``, where ``sf_dir`` contains the tables described by
:class:`brandwise.sources.tables.Tables`, and returns the job's result with the default settings.
Job outputs are written to a new workspace under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide DuckDB SQL equivalents of the deterministic queries; the tests compare the results.
"""
