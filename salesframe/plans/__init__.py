"""Whole jobs: each reads source tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` first; further keyword arguments are
the job's parameters with the dashboard's usual defaults.
"""
