"""Structured Streaming jobs over the ad-click topic.

Each job reads the topic (Kafka, or a folder of Parquet files with the
topic's schema), decodes clicks with the same expressions as the batch jobs
and keeps its results in tables that are idempotent per batch id, with the
query's progress in its own checkpoint folder.  Stopping and restarting a
job, or replaying a batch after a failure, leaves the results unchanged.
"""
