"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of landed Parquet tables.

Queries that write tables use a new scratch folder. To keep the output, call the underlying job
with your own output folder.
"""
