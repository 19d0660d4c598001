"""Batch jobs that write their results to storage.

Each job takes a session, an input folder and an output folder, and returns the written data or a summary report.
Without an output folder, it writes to a new scratch folder under ``spark.checkpoint.dir``.
``sql/`` contains the reference SQL for each job's result, where it can be expressed in SQL.
"""
