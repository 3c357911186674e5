"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id it is linked with, for every id in ``links`` (a, b).

    Every pass takes the smallest label among the neighbours and then the label
    of that label, so chains shorten by halves.  Passes end when no label
    changes; only that count reaches the driver.
    """
    spark = links.sparkSession
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(spark, edges, "links")
    labels = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    labels = written(spark, labels, "labels")
    while True:
        near = edges.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        nearest = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        upper = labels.select(F.col("a").alias("label"), F.col("label").alias("upper"))
        jumped = nearest.join(upper, "label").select("a", "old", F.least("label", "upper").alias("label"))
        passed = written(spark, jumped, "labels")
        if passed.where("old <> label").isEmpty():
            return passed.select(F.col("a").alias("doc_id"), F.col("label").alias("class_id"))
        labels = passed.drop("old")
