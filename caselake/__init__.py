"""A layered data lake and analysis toolkit for drug adverse-event reports, built on Spark.

``caselake.jobs`` lists the jobs, and ``python -m caselake`` runs them.
"""
