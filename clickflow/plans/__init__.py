"""End-to-end jobs.

Each job is a function of a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) that returns the job's result as a
DataFrame; jobs that write durable outputs return what they stored, read
back.  Beside each job sits SQL for DuckDB over the same tables,
stating what the job returns; the test suite compares the two.
"""
