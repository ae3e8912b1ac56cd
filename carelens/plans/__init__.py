"""End-to-end jobs: each reads the tables it needs from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
workload's defaults, so it can be scheduled as-is or composed.
"""
