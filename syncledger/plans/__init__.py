"""Jobs: each reads a snapshot folder, runs its operators and writes what it changes.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame of its
result, read back from where it was written so that callers never recompute the plan.
"""
