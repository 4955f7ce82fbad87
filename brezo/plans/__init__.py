"""Runnable jobs bound to a folder of stored tables.

Each plan is ``plan(spark, data_dir) -> DataFrame``: it reads the tables it
needs from ``data_dir``, runs the library's operators, performs the job's
writes (under the session's checkpoint folder) and returns the result.
"""
