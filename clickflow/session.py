"""Session settings the jobs are designed for.

``configure`` applies them to a builder without overriding what the caller
or the cluster already set:

* adaptive execution with partition coalescing and skew-join splitting, so
  shuffle sizes follow the data and a hot key is split at run time;
* the RocksDB state store for stream state, which keeps large state off the
  JVM heap;
* UTC as the display zone (the jobs compute in UTC whatever the zone).
"""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Set the defaults (and ``overrides``, with dots written as underscores) on a builder."""
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder


def get_session(app_name: str = "clickflow") -> SparkSession:
    """A session with the defaults, unless one is already running."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return configure(SparkSession.builder.appName(app_name)).getOrCreate()
