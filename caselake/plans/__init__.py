"""Batch jobs.

Each module has DataFrame-to-DataFrame transformations, and entry points that take
``(spark, data_dir, ...)``, read their input tables from that directory and return the result.
Entry points that write output also take ``lake_dir``.
"""
