"""Runnable jobs: each takes a SparkSession and the folder holding the task
tables, runs one analysis end to end and returns its result DataFrame.

Jobs that produce a dataset, model, table or message folder also write it
below the session's shared work folder (``spark.checkpoint.dir``) and return
what was written, so a scheduled run and an interactive call behave the same.
"""
