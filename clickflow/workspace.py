"""Where jobs keep durable state: checkpoints, sink tables and databases.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that state survives the loss of any executor and
a restarted driver finds it again.  Only a local-mode session without that
setting gets a private temporary folder, as in tests.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set for local sessions if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="clickflow-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/clickflow/{job}/{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if the catalog lacks it, located under the shared folder.

    A catalog that outlives the session (a metastore) keeps using the
    database it already has; a session-scoped catalog gets a fresh location
    so that earlier sessions' files are never mistaken for its tables.
    """
    if not spark.catalog.databaseExists(database):
        location = f"{shared_dir(spark)}/clickflow/warehouse/{database}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database
