"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``. Reuse the same directory to resume or update a
run. If it is omitted, tables go to a scratch directory that lasts for the application's lifetime.

``sql/`` contains reference SQL for the jobs with exact results; the tests compare the two.
"""
