"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 12_000


def id_remainder(divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; splits documents into fixed folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def labels_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, text and 0/1 label of at most ``rows`` labelled documents, spread over all ids by hash.

    Rows without id or label are left out; a document labelled twice counts as
    1 if any of its labels does.  The ids are broadcast, as ``rows`` bounds them.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
