"""Vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import written


def embeddings_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def whole_vectors(embeddings: DataFrame, scale: int, *kept: str) -> DataFrame:
    """``kept`` columns and ``x``: floor(scale * component) of every usable vector, written once.

    Vectors that are null or empty, or hold a null, NaN or infinite component,
    are left out.
    """
    usable = "size(embedding) > 0 and forall(embedding, c -> c is not null and abs(c) < double('infinity'))"
    numbers = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")))
    return written(embeddings.sparkSession, embeddings.where(usable).select(*kept, numbers.alias("x")), "whole-vectors")


def shape_of(vectors: DataFrame) -> tuple[int, int]:
    """Number of vectors and their common length."""
    count, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors of {shortest} and of {longest} components cannot be compared")
    return count, longest or 0


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def lists(rows: np.ndarray) -> pa.Array:
    """A list per row of a matrix; NaN becomes null."""
    return pa.ListArray.from_arrays((np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32), pa.array(rows.ravel(), from_pandas=True))


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], type_name: str = "double") -> np.ndarray:
    """``measure`` of the rows, added up over all vectors.

    Tasks add up their own rows and Spark the tasks' results, so the driver
    gets one number per entry of the measure.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch))
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "value"])

    parts = vectors.select("x").mapInArrow(sums, f"place long, value {type_name}")
    rows = parts.groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])
