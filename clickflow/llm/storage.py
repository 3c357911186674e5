"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame, SparkSession

from clickflow.workspace import run_dir


def written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written once under the shared folder and read back.

    Later steps read the files instead of repeating the work, and the files
    outlive any executor.
    """
    path = run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
