"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults, so that a scheduler or a notebook can call it directly.
"""
