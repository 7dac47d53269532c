"""Models fitted to the current versions of the corpus reports.

A model is either trained by MLlib across the cluster, or fitted to a table of sufficient
statistics that Spark computes and whose size does not depend on the number of reports.
"""
