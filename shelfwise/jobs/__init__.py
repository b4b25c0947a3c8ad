"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads ``raw_<entity>.parquet`` (and ``source_objects.parquet``) below
``tables_dir``, does its work on Spark and returns a DataFrame. Jobs that
store tables write them into a fresh workspace below the session's shared
checkpoint folder.
"""
