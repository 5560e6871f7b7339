"""Runnable jobs.

Every job takes a ``SparkSession`` and the folder holding the inventory
tables (``<folder>/<table>.parquet``), builds its plan from the operators,
and returns a DataFrame. Jobs that change tables write a new version folder
and return what they wrote.
"""
