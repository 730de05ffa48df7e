"""Batch jobs for the review site.

A job is a function of `(spark, data_dir)` that reads the raw tables in `data_dir` and returns a
DataFrame. Jobs that write tables take a `warehouse`, which defaults to an empty scratch warehouse.
"""
