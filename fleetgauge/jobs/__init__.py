"""End-to-end jobs that run on a directory of exported tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist
their own tables also take ``work_dir``, where the tables are written and reused on the next run.
If it is omitted, they are written to a scratch directory that lasts for the lifetime of the application.
"""
