"""End-to-end jobs: each reads its tables, applies operators, writes output, logs metrics and returns its result.

A job is called as ``job(spark, inputs, **options)``. ``inputs`` is a directory containing ``<table>.parquet``, or a
mapping from table names to paths. Jobs that write tables take an ``output`` directory, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
