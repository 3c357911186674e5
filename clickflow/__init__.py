"""Clickstream and ad-click analytics on Spark.

Batch jobs rank product categories, find their most active sessions and
measure page conversion and dwell time over a shop's user-action log.
Streaming jobs count ad clicks per day, area, city and ad, rank each area's
top ads, follow a sliding click trend and ban users who click one ad too
often.  Every job is a DataFrame plan; sinks are idempotent per batch id so
that streams can be stopped, replayed and resumed.
"""

__version__ = "0.1.0"
