"""Batch readers for the action log, the ad-click topic archive and dimensions.

A table is a Parquet dataset named ``<name>.parquet`` under a base folder, or,
where the base is written ``database:<name>``, a table of that database in the
session catalog.  Columns are bound by name to the declared
schema; only the columns a plan uses are read, because the cast projection is
pruned by Catalyst before it reaches the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas

CATALOG_PREFIX = "database:"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, or the catalog's table, bound to its declared schema."""
    if base.startswith(CATALOG_PREFIX):
        return read_catalog_table(spark, base.removeprefix(CATALOG_PREFIX), name)
    return bind(spark.read.parquet(table_path(base, name)), schemas.TABLES[name])


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table of the session catalog bound to its declared schema."""
    return bind(spark.table(f"{database}.{name}"), schemas.TABLES[name])


def read_actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_visit_action")


def read_ad_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_log_lines")


def read_blacklist_seed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "blacklist_seed")
