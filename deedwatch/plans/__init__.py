"""Batch jobs and reports, one package per area.

Every job is a function of `(spark, data_dir, store_dir=None, ...)` that returns a DataFrame. It reads the
landed tables in `data_dir` through the store in `store_dir`, and commits its changes to that store.
"""
