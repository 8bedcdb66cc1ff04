"""Batch jobs.

Each module defines its jobs as DataFrame transformations, followed by ``(spark, data_dir)`` entry
points that run them with default settings on the tables in a directory.
"""
